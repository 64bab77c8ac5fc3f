"""Token ids of whole texts by public vocabularies.

Neither kind of vocabulary used here joins a space to the end of the word before it.  So a text may be cut before every
space that follows a solid character, and its tokens are those of the parts, one after the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
import tiktoken

# The split pattern that the byte-level vocabularies of this size were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Code points that some splitting rule may take for white space; a space after one of them belongs to the same run.
_GAPS = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F,
         0x3000, 0xFEFF]
_GAP_AND_SPACE = [chr(gap) + " " for gap in _GAPS]
_CUT = re.compile("(?<=[^" + "".join(map(re.escape, map(chr, _GAPS))) + "]) ")
_LONG_GAP = re.compile(r"\s{5000}")
_AT_ONCE = 1 << 20


def space_parts(text: str) -> list[str]:
    """Cut ``text`` at every space that follows a solid character; these spaces are left out."""
    if text.startswith(" ") or any(pair in text for pair in _GAP_AND_SPACE):
        return _CUT.split(text)
    return text.split(" ")


def long_parts(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut where no token can span the cut."""
    start = 0
    while len(text) - start > _AT_ONCE and (cut := _CUT.search(text, start + _AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def bytes_of_symbols() -> dict[str, int]:
    """The byte behind every character that byte-level vocabularies are written in.

    Visible Latin-1 characters stand for themselves; the other bytes follow from code point 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """Byte-level BPE from the text of a vocabulary file in the tokenizers library's format.

    Strings of special tokens are plain text.  tiktoken encodes, which gives the same ids in a fraction of the time.  It
    cannot hold very long runs of white space; the tokenizers library encodes the parts that have one.
    """

    def __init__(self, file: str):
        special = {token["id"] for token in json.loads(file)["added_tokens"]}
        symbols = bytes_of_symbols()
        self.entries = {i: bytes(map(symbols.__getitem__, entry)) for entry, i in json.loads(file)["model"]["vocab"].items()
                        if i not in special}
        self.file, self.whole = file, None
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks={e: i for i, e in self.entries.items()},
                                      special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < 5000 or not _LONG_GAP.search(text):
            return self.fast.encode_ordinary(text)
        first, *later = space_parts(text)
        parts = [first, *(" " + part for part in later)]
        return [i for part in parts for i in (self._encode_gap(part) if _LONG_GAP.search(part) else self.fast.encode_ordinary(part))]

    def _encode_gap(self, part: str) -> list[int]:
        if self.whole is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_str(self.file)
            self.whole.encode_special_tokens = True
        return self.whole.encode(part, add_special_tokens=False).ids

    def ids(self, text: str) -> np.ndarray:
        """All token ids of a text, however long."""
        return np.concatenate([np.array(self.encode(part), "<u4") for part in long_parts(text)])


class PieceVocabulary:
    """Pieces from the bytes of a sentencepiece model that puts a space before every text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = self.processor.piece_to_id("▁")
        self.entries = {i: bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(len(self.processor)) for piece in [self.processor.id_to_piece(i)]}

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of every word with a space before it; an empty word is that space."""
        return [ids or [self.space] for ids in self.processor.encode(words, num_threads=1)]
