"""Align the tokens of two vocabularies, and count how many documents link each pair of token ids.

Each slice of documents leaves one run: its links as pairs of ids, every pair once, with the number of documents that have
it.  The runs are compressed with zstd and dealt out by the first vocabulary's id.  Spark's sort merges each part on a heap,
spilling what memory cannot hold.  In this order all links of an id stand together, so one pass yields every pair's
count and every id's highest; both go straight back to the slices, which add them up for their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import in_slices
from billwise.llm.tokenizing import ByteVocabulary, PieceVocabulary, space_parts
from billwise.session import run_folder
from billwise.sources.scratch import stored

_RUN = ("slice long, a array<int>, b array<int>, documents array<int>, doc_ids binary, no_id binary, totals binary, digests binary, "
        "n_pairs binary, pairs binary, times binary")


def ends_of(tokens: list[list[int]], entries: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """All ids of ``tokens`` in a row, where each ends in bytes, and the bytes."""
    ids = np.fromiter(chain.from_iterable(tokens), np.int64)
    written = list(map(entries.__getitem__, ids.tolist()))
    return ids, np.cumsum(np.fromiter(map(len, written), np.int64, len(written))), b"".join(written)


class Words:
    """The aligned tokens of all different words of a slice.  Each word has a space before it, which both vocabularies keep with it.

    ``links[first[w]:first[w + 1]]`` are the id pairs of word ``w``, ``a << 32 | b``, and ``groups[w]`` its groups as text.
    ``spelled`` is false for a word that a vocabulary cannot spell.
    """

    def __init__(self, words: list[str], a: ByteVocabulary, b: PieceVocabulary):
        expected = [b" " + w.encode() for w in words]
        tokens = [[a.encode(" " + w) for w in words], b.encode(words)]
        self.spelled = np.ones(len(words), bool)
        if any(b"".join(map(v.entries.__getitem__, chain.from_iterable(t))) != b"".join(expected) for v, t in zip((a, b), tokens)):
            for i, text in enumerate(expected):
                self.spelled[i] = all(b"".join(map(v.entries.__getitem__, t[i])) == text for v, t in zip((a, b), tokens))
            tokens = [[ids if ok else [] for ids, ok in zip(t, self.spelled)] for t in tokens]
            expected = [text if ok else b"" for text, ok in zip(expected, self.spelled)]
        self.n_a, self.n_b = (np.array([len(ids) for ids in t], np.int64) for t in tokens)
        (ids_a, ends_a, _), (ids_b, ends_b, _) = (ends_of(t, v.entries) for v, t in zip((a, b), tokens))
        word_ends = np.cumsum([len(text) for text in expected])
        # Between two neighbouring ends of any token lies exactly one overlap of two tokens.
        cuts, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        self.links = ids_a[np.searchsorted(ends_a, cuts)] << 32 | ids_b[np.searchsorted(ends_b, cuts)]
        self.first = np.concatenate([[0], np.searchsorted(cuts, word_ends, "right")])
        self.n_groups = np.diff(np.searchsorted(shared, word_ends, "right"), prepend=0)
        groups = [f"{x}|{y}" for x, y in zip(self._joined(ids_a, ends_a, shared), self._joined(ids_b, ends_b, shared))]
        last = np.cumsum(self.n_groups).tolist()
        self.groups = [";".join(groups[i:j]) for i, j in zip([0, *last], last)]

    @staticmethod
    def _joined(ids: np.ndarray, ends: np.ndarray, shared: np.ndarray) -> list[str]:
        """The ids of every group, joined by commas."""
        texts, last = list(map(str, ids.tolist())), np.searchsorted(ends, shared, "right").tolist()
        return [texts[i] if j == i + 1 else ",".join(texts[i:j]) for i, j in zip([0, *last], last)]


def totals_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def run_of(doc_ids: list[int | None], texts: list[str | None], a: ByteVocabulary, b: PieceVocabulary) -> dict[str, object]:
    """One slice's run: its pairs of linked ids, and for each document its totals and which pairs it has how often."""
    parts = [space_parts(t) if t else [] for t in texts]
    number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
    words = Words(list(number), a, b)
    codes = [np.fromiter(map(number.__getitem__, p), np.int64, len(p)) for p in parts]
    codes = [c if words.spelled[c].all() else c[:0] for c in codes]
    digests = [hashlib.sha256(";".join(map(words.groups.__getitem__, c.tolist())).encode()).hexdigest() if len(c) else "" for c in codes]
    doc = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    code = np.concatenate([*codes, np.empty(0, np.int64)])
    n_links = np.diff(words.first)
    totals = np.stack([np.bincount(doc, weights=n[code], minlength=len(codes)).astype(np.int64)
                       for n in (words.n_a, words.n_b, words.n_groups, n_links)], 1)
    # Words of each document, then their pairs: each step counts repeats once.
    word_of_doc, times = totals_by(doc * len(number) + code, np.ones(len(code), np.int64))
    doc, code = np.divmod(word_of_doc, max(len(number), 1))
    own = n_links[code]
    at = np.arange(own.sum()) + np.repeat(words.first[code] - (np.cumsum(own) - own), own)
    pairs, pair = np.unique(words.links, return_inverse=True)
    pair_of_doc, times = totals_by(np.repeat(doc, own) * max(len(pairs), 1) + pair[at], np.repeat(times, own))
    doc, pair = np.divmod(pair_of_doc, max(len(pairs), 1))
    documents = np.bincount(pair, minlength=len(pairs))
    # A word that only unspelled texts have leaves pairs without a document.
    used = documents > 0
    pair = (np.cumsum(used) - 1)[pair] if len(pairs) else pair
    return {"a": (pairs[used] >> 32).astype(np.int32), "b": (pairs[used] & 0xFFFFFFFF).astype(np.int32),
            "documents": documents[used].astype(np.int32), "doc_ids": np.array([i or 0 for i in doc_ids], np.int64).tobytes(),
            "no_id": np.array([i is None for i in doc_ids]).tobytes(), "totals": totals.tobytes(),
            "digests": ",".join(digests).encode(), "n_pairs": np.bincount(doc, minlength=len(codes)).tobytes(),
            "pairs": pair.astype(np.int32).tobytes(), "times": times.astype(np.int32).tobytes()}


def scores_of(run: dict, place: np.ndarray, count: np.ndarray, best: np.ndarray) -> dict[str, object]:
    """The result rows of one slice, from the corpus-wide counts of its pairs."""
    order = np.argsort(place)
    count, best = count[order], best[order]
    pair, times = (np.frombuffer(run[name], np.int32) for name in ("pairs", "times"))
    n_pairs, totals = np.frombuffer(run["n_pairs"], np.int64), np.frombuffer(run["totals"], np.int64).reshape(-1, 4)
    ends = np.cumsum(n_pairs)
    sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[pair])])[ends], prepend=0) for values in (best, count)]
    return {"doc_id": pa.array(np.frombuffer(run["doc_ids"], np.int64), mask=np.frombuffer(run["no_id"], bool)),
            **dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals.T)), "n_best": sums[0], "count_sum": sums[1],
            "groups_sha256": run["digests"].decode().split(",")}


def store_runs(docs: DataFrame, a_file: str, b_model: bytes, slice_bytes: int = 4 << 20) -> DataFrame:
    """One run for every slice of ``docs``, as a table on shared storage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteVocabulary(a_file), PieceVocabulary(b_model)
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(in_slices(batches, slice_bytes=slice_bytes)):
            found = run_of(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), a, b)
            yield pa.RecordBatch.from_pydict({"slice": [first + i], **{k: [v] for k, v in found.items()}})
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _RUN),
                  f"{run_folder(docs.sparkSession, 'token-alignment')}/runs", compression="zstd")


def merged_counts(runs: DataFrame) -> DataFrame:
    """Every run's pairs with their corpus-wide ``count`` of documents, and whether it is the highest of the id ``a``."""
    rows = runs.select("slice", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select("slice", "place", "pair.*")
    counted = rows.repartition("a").withColumn("count", F.sum("documents").over(Window.partitionBy("a", "b")))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def link_counts(docs: DataFrame, a_file: str, b_model: bytes) -> DataFrame:
    """All linked id pairs of a corpus: ``a``, ``b``, the ``count`` of documents that link them, and ``best`` where it is a's highest."""
    return merged_counts(store_runs(docs, a_file, b_model)).select("a", "b", "count", "best").distinct()


def align_tokens(docs: DataFrame, a_file: str, b_model: bytes) -> DataFrame:
    """Align every text of ``docs`` (``doc_id``, ``text``) in a byte-level vocabulary A and a sentencepiece vocabulary B.

    Both encode the text after one space.  Places where tokens of both end cut them into groups; a link is an A and a B token
    that share bytes.  Returns one row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair of ids no other pair with that A id exceeds in documents), ``count_sum`` (the pair's count of documents, summed
    over links) and ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    Texts that are NULL, empty or that a vocabulary cannot spell byte by byte have zeros and an empty digest.  Repeated rows count
    as documents of their own; rows may lack a ``doc_id``; other columns are not used.
    """
    runs = store_runs(docs, a_file, b_model)
    counts = merged_counts(runs).select("slice", "place", "count", F.col("best").cast("bigint").alias("best"))

    def score(run: pa.Table, counted: pa.Table) -> pa.Table:
        place, count, best = (counted.column(name).to_numpy() for name in ("place", "count", "best"))
        return pa.table(scores_of(run.to_pylist()[0], place, count, best))
    return (runs.drop("a", "b", "documents").groupBy("slice").cogroup(counts.groupBy("slice"))
            .applyInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                 "groups_sha256 string"))
