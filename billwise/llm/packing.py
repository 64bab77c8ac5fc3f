"""Pack token ids of documents into sequences of equal length, by bounded-space best fit.

Every task packs its own documents as they come.  It keeps a fixed number of sequences open, in a bitset keyed by free
space: the lowest bit that is high enough names the sequence that a piece fits best.  When too many are open, the fullest
closes.  What a task still has open at its end is packed once more, longest pieces first, together with that of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import in_slices
from billwise.llm.tokenizing import ByteVocabulary
from billwise.session import run_folder
from billwise.sources.scratch import stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_())])
_REPACKED = 1 << 62  # sets the numbers of sequences that were packed again apart from the others
_ROWS_AT_ONCE = 2000


class OpenSequences:
    """The open sequences of one task.  Bit ``f`` of ``free`` is set while a sequence with ``f`` free tokens is open."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.free, self.count = 0, 0
        self.by_free: list[list[tuple[int, list]]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> tuple[int, list]:
        """One open sequence with exactly ``free`` free tokens, which counts as closed from now on."""
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.count -= 1
        return found

    def place(self, piece: tuple, length: int) -> list[tuple[int, list]]:
        """Put a piece where the least space is left over; returns the sequences that close."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number, pieces = self._take(free)
        else:
            free, number, pieces = self.size, self.next_id, []
            self.next_id += 1
        pieces.append((*piece, self.size - free))
        free -= length
        if not free:
            return [(number, pieces)]
        self.by_free[free].append((number, pieces))
        self.free |= 1 << free
        self.count += 1
        return [self._take((self.free & -self.free).bit_length() - 1)] if self.count > self.most else []

    def rest(self) -> list[tuple[int, list]]:
        return [sequence for same in self.by_free for sequence in same]


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Number, start and ids of a document's pieces.  All but the first are ``size`` long."""
    starts = [0, *range(len(ids) % size or size, len(ids), size)]
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        yield number, start, ids[start:end].tobytes()


def placed(pieces: Iterator[tuple], size: int, most_open: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """Best fit over a stream of pieces (doc_id, piece, start, length, ids); closed sequences come out as they close."""
    bins, rows = OpenSequences(size, most_open, first_id), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
    for piece in pieces:
        for number, content in bins.place(piece, piece[3]):
            rows += [(*p[:5], number, p[5], True) for p in content]
        if len(rows) >= _ROWS_AT_ONCE:
            yield batch()
            rows = []
    rows += [(*p[:5], number, p[5], False) for number, content in bins.rest() for p in content]
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 0, size: int = 2048, most_open: int = 512,
                   tokens_of_task: int = 1 << 23) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    ``vocabulary`` is the text of a byte-level vocabulary file.  A document is its text's ids and the id ``end``; NULL and empty
    texts are ``end`` alone.  Only documents longer than a sequence are cut, into full sequences and a shorter first
    piece.  Returns one row a piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``, ``ids``
    (unsigned 32-bit, little-endian), ``sequence_id`` and ``offset`` in that sequence.  Repeated rows and rows without a
    ``doc_id`` are packed like any other; other columns are not used; no rows give no sequences.

    A task holds ``most_open`` sequences at most, however long its input.  What is left open is packed again in tasks of
    about ``tokens_of_task`` tokens, which can keep as many sequences open as that fills twice.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ByteVocabulary(vocabulary)

        def pieces() -> Iterator[tuple]:
            for batch in in_slices(batches, slice_bytes=1 << 20):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    for number, start, ids in cut(np.append(words.ids(text or ""), np.uint32(end)).astype("<u4"), size):
                        yield doc_id, number, start, len(ids) // 4, ids
        yield from placed(pieces(), size, most_open, TaskContext.get().partitionId() << 32)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from placed(pieces, size, 2 * tokens_of_task // size, _REPACKED | TaskContext.get().partitionId() << 32)

    columns = f"{PIECES}, sequence_id long, offset long, closed boolean"
    first = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, columns), f"{run_folder(spark, 'packing')}/first")
    left = first.where("NOT closed").select("doc_id", "piece", "start", "length", "ids")
    tasks = (left.agg(F.sum("length")).first()[0] or 0) // tokens_of_task + 1
    # Sorted by every column, so that a repeated task packs alike.
    again = (left.repartition(tasks, "doc_id", "piece", "start", "length")
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "start", "ids").mapInArrow(pack_again, columns))
    return first.where("closed").unionByName(again).drop("closed")
