"""Token alignment and packing against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from billwise.llm import alignment, packing
from billwise.llm.tokenizing import ByteVocabulary, bytes_of_symbols, space_parts
from tests.llm.conftest import documents

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTE_FILE, PIECE_FILE = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
ODD_TEXTS = ["", " ", "  two  spaces ", "end\n", "\n start", "<|endoftext|> and <s>", "a▁b", "x" * 5000, " " * 6000 + "x", "naïve  café's 中文 🙂\x1c y",
             "tab\t x\r\n", "the cat the cat"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(str(BYTE_FILE))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=str(PIECE_FILE))


def test_ids_equal_those_of_the_tokenizers_library(tokenizers):
    vocabulary = ByteVocabulary(BYTE_FILE.read_text())
    for text in [*ODD_TEXTS, "word " * 300_000 + "\n end", " " * 1_500_000 + "x y"]:
        assert vocabulary.ids(text).tolist() == tokenizers[0].encode(text, add_special_tokens=False).ids
    assert space_parts("a  b\n c ") == ["a", " b\n c", ""]


def aligned(text, a, b):
    """Groups and links of one text, token by token."""
    symbols = bytes_of_symbols()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], [], [], []
    spans_a, spans_b = ([(end - len(t), end) for t, end in zip(ts, np.cumsum([len(t) for t in ts]))] for ts in (bytes_a, bytes_b))
    links = [(x, y) for x, (s, e) in zip(ids_a, spans_a) for y, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end)
                               for ids, spans in ((ids_a, spans_a), (ids_b, spans_b))))
        start = end
    return ids_a, ids_b, groups, links


def test_alignment_equals_brute_force(spark, odd_rows, tokenizers):
    rows = [r for r in odd_rows if len(r[1] or "") < 5000] + [(900 + i, t, "s") for i, t in enumerate(ODD_TEXTS) if len(t) < 3000]
    found = {i: aligned(t, *tokenizers) for i, t in enumerate(r[1] for r in rows)}
    counts = Counter(pair for *_, links in found.values() for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for (doc_id, *_), (a, b, groups, links) in zip(rows, found.values()))
    docs = documents(spark, rows)
    files = BYTE_FILE.read_text(), PIECE_FILE.read_bytes()
    assert Counter(map(tuple, alignment.align_tokens(docs, *files).collect())) == expected
    pairs = alignment.link_counts(docs, *files).collect()
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs} == {p: (n, n == highest[p[0]]) for p, n in counts.items()}
    assert len(pairs) == len(counts)
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize(("size", "most_open"), [(2048, 512), (64, 3)])
def test_packed_documents_come_back(spark, odd_rows, tokenizers, size, most_open):
    rows = [*odd_rows, *((900 + i, t, "s") for i, t in enumerate(ODD_TEXTS))]
    packed = packing.pack_documents(documents(spark, rows), BYTE_FILE.read_text(), size=size, most_open=most_open).collect()
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizers[0].encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(ids) % size or size, len(ids), size)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[doc_id, piece, start, end - start, crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, crc32(r.ids)) for r in packed) == expected
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= size
    assert len(filled) <= 1.02 * sum(filled.values()) / size + 3
    assert packing.pack_documents(documents(spark, rows).limit(0), BYTE_FILE.read_text()).count() == 0
