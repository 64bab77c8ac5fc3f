"""Remove passages that an earlier document already has, by an exact index of all phrases.

The index holds every phrase of ``phrase_words`` consecutive words in the corpus, in blocks by phrase hash, and each block
knows the first document that holds a phrase.  In every document, neighbouring phrases that an earlier document has too
are merged into one span, so no repeated phrase is lost between two spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import WordHashes, map_texts, texts_of, window_hashes
from billwise.session import run_folder
from billwise.sources.scratch import stored

_BLOCK_MULTIPLIER = 0xC2B2AE3D27D4EB4F
_BYTES_PER_WORD = 6


def phrases_of(texts: list[bytes], hashes: WordHashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases of ``texts``: the text's position in the list, a hash, and a second hash that picks the block."""
    words = [t.split() for t in texts]
    lengths = [len(w) for w in words]
    of_word = hashes.of(list(chain.from_iterable(words)))
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    n = max(0, len(text) - length + 1)
    inside = text[:n] == text[len(text) - n:]
    return (text[:n][inside], window_hashes(of_word, length)[inside],
            window_hashes(of_word, length, _BLOCK_MULTIPLIER)[inside])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    return starts, np.diff(starts, append=len(values))


def packed(keys: np.ndarray, ids: np.ndarray, phrases: np.ndarray) -> dict[str, list]:
    """One row for each key: the ids in it, how many phrases each id has there, and these phrases."""
    order = np.lexsort((ids, keys))
    keys, ids, phrases = keys[order], ids[order], phrases[order]
    rows: dict[str, list] = {"key": [], "ids": [], "counts": [], "phrases": []}
    for start, n in zip(*runs(keys)):
        own = ids[start:start + n]
        begins, counts = runs(own)
        rows["key"].append(int(keys[start]))
        rows["ids"].append(own[begins].tobytes())
        rows["counts"].append(counts.astype(np.int32).tobytes())
        rows["phrases"].append(phrases[start:start + n].tobytes())
    return rows


def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The id and the hash of every phrase in ``rows``."""
    ids, counts, phrases = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
                            for name, kind in (("ids", np.int64), ("counts", np.int32), ("phrases", np.uint64)))
    return np.repeat(ids, counts), phrases


def index_phrases(docs: DataFrame, length: int, blocks: int) -> DataFrame:
    """Each slice's phrases by block (``key``), with the documents that hold them.

    A phrase that several documents of a slice hold goes to its block once, for the first of them.  The
    others are known to repeat it; they travel as ``known`` rows.  So a phrase that a third of all
    documents hold is no hot key.
    """
    def make() -> Callable[[pa.RecordBatch], dict]:
        hashes = WordHashes()

        def index(batch: pa.RecordBatch) -> dict:
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            text, phrase, other = phrases_of(texts_of(batch), hashes, length)
            _, first, group = np.unique(phrase, return_index=True, return_inverse=True)
            known = ids[text] > ids[text[first]][group]
            block = (other % np.uint64(blocks)).astype(np.int64)
            new, old = (packed(block[rows], ids[text[rows]], phrase[rows]) for rows in (first, known))
            return {"known": pa.array([False] * len(new["key"]) + [True] * len(old["key"]), pa.bool_()),
                    "key": pa.array(new["key"] + old["key"], pa.int64()),
                    **{k: pa.array(new[k] + old[k], pa.binary()) for k in ("ids", "counts", "phrases")}}
        return index
    return map_texts(docs, make, "known boolean, key long, ids binary, counts binary, phrases binary")


def repeated_phrases(block: pa.Table, groups: int) -> pa.Table:
    """The phrases of one block that an earlier document holds, packed by group of documents."""
    known = block.column("known")
    ids, phrases = unpacked(block.filter(pc.invert(known)))
    order = np.argsort(phrases)
    ids, phrases = ids[order], phrases[order]
    starts, counts = runs(phrases)
    later = ids > np.repeat(np.minimum.reduceat(ids, starts), counts) if len(ids) else np.empty(0, bool)
    known_ids, known_phrases = unpacked(block.filter(known))
    ids, phrases = np.concatenate([ids[later], known_ids]), np.concatenate([phrases[later], known_phrases])
    rows = packed(ids % groups, ids, phrases)
    return pa.table({"key": pa.array(rows["key"], pa.int64()), **{k: pa.array(rows[k], pa.binary()) for k in ("ids", "counts", "phrases")}})


def phrases_by_document(group: pa.Table) -> pa.Table:
    """One row for each document of a group: its repeated phrases from all blocks."""
    ids, phrases = unpacked(group)
    rows = packed(ids, ids, phrases)
    return pa.table({"doc_id": pa.array(rows["key"], pa.int64()), "phrases": pa.array(rows["phrases"], pa.binary())})


def factors(repeated: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Word spans (start, end) of the greedy parse; ``repeated`` says which phrases an earlier document has."""
    found: list[tuple[int, int]] = []
    starts, counts = runs(repeated)
    for start, n in zip(starts, counts):
        if repeated[start]:
            end = int(start + n - 1 + length)
            if found and start <= found[-1][1]:  # the factors touch or overlap at their boundary
                found[-1] = (found[-1][0], end)
            else:
                found.append((int(start), end))
    return found


def repeated_spans(docs: DataFrame, phrase_words: int = 13, block_phrases: int = 1 << 21) -> DataFrame:
    """Find and cut what an earlier document already says.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (start and end
    of each duplicate span in words, end exclusive), ``kept_text`` (the other words, joined by one
    space) and ``kept_sha256``.  A word goes if it lies in a phrase of ``phrase_words`` words that also
    occurs in a document with a smaller ``doc_id``; phrases are judged on the texts as given.  NULL, empty
    and short texts lose nothing.  Rows without a ``doc_id`` lose nothing and are no reference;
    rows that share a ``doc_id`` are no reference for each other.  Other columns are not used.

    ``block_phrases`` bounds the part of the index that one task holds.  The number of blocks follows
    the size of the texts, and so does the length of the hashes that tell phrases apart, because each
    block is picked by a second hash.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (_BYTES_PER_WORD * block_phrases) + 1
    rows = "key long, ids binary, counts binary, phrases binary"
    repeated = (index_phrases(docs.where("doc_id IS NOT NULL"), phrase_words, blocks)
                .groupBy("key").applyInArrow(lambda block: repeated_phrases(block, blocks), rows)
                .groupBy("key").applyInArrow(phrases_by_document, "doc_id long, phrases binary"))
    repeated = stored(repeated, f"{run_folder(spark, 'repeated-spans')}/repeated")

    def make() -> Callable[[pa.RecordBatch], dict]:
        hashes = WordHashes()

        def parse(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "spans": [], "kept_text": [], "kept_sha256": []}
            for text, seen in zip(texts_of(batch), batch.column("phrases").to_pylist()):
                words = text.split()
                spans = []
                if seen:
                    phrases = window_hashes(hashes.of(words), phrase_words)
                    spans = factors(np.isin(phrases, np.frombuffer(seen, np.uint64)), phrase_words)
                kept = words
                if spans:
                    edges = [0, *chain.from_iterable(spans), len(words)]
                    kept = list(chain.from_iterable(words[a:b] for a, b in zip(edges[::2], edges[1::2])))
                joined = b" ".join(kept)
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["spans"].append([{"start": a, "end": b} for a, b in spans])
                out["kept_text"].append(joined.decode())
                out["kept_sha256"].append(hashlib.sha256(joined).hexdigest())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return {"doc_id": batch.column("doc_id"), "n_words": pa.array(out["n_words"], pa.int64()),
                    "n_removed": pa.array(out["n_removed"], pa.int64()), "spans": pa.array(out["spans"], span),
                    "kept_text": pa.array(out["kept_text"], pa.string()), "kept_sha256": out["kept_sha256"]}
        return parse
    return map_texts(docs.join(repeated, "doc_id", "left"), make,
                     "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
                     "kept_text string, kept_sha256 string")
