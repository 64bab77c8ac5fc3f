"""Words and shingle hashes of whole texts, computed on Arrow batches.

A word is a run of bytes other than space and the control characters tab to carriage return.
``bytes.split()`` cuts at exactly these, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^ \t-\r]+"
_REMEMBERED_WORDS = 1 << 20


def word_count(text):
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def carried(docs: DataFrame, carry: Sequence[str]) -> list[Column]:
    """The columns that ``carry`` names as one struct ``document``, whatever they are called; nothing if there are none."""
    return [F.struct(*[docs[f"`{name.replace('`', '``')}`"].alias(name) for name in carry]).alias("document")] if carry else []


def free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, followed by as many underscores as it takes to differ from ``taken``, in any case."""
    taken = {t.lower() for t in taken}
    while name.lower() in taken:
        name += "_"
    return name


def text_column(batch: pa.RecordBatch, place: int | None = None) -> pa.Array:
    """The column ``text``, or the value at ``place`` in the struct ``document``."""
    return batch.column("text") if place is None else pc.struct_field(batch.column("document"), [place])


def texts_of(batch: pa.RecordBatch, place: int | None = None) -> list[bytes]:
    """The texts as UTF-8 bytes, empty for NULL."""
    return [t or b"" for t in text_column(batch, place).cast(pa.large_binary()).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = 4 << 20, place: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``slice_bytes`` of text, which bounds what a task unpacks at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(text_column(batch, place)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        starts = [0, *np.flatnonzero(np.diff(part)) + 1, batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, slice_bytes: int = 4 << 20,
              place: int | None = None) -> DataFrame:
    """Apply a function to slices of ``df``, which has a ``text`` column, or a text at ``place`` in its struct ``document``.

    ``make`` runs once in each task and returns the function.  That turns a slice into the result's
    columns by name; what ``make`` prepares is kept for the whole task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in in_slices(batches, slice_bytes, place):
            columns = function(batch)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c)
                                              for c in columns.values()], names=list(columns))
    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """XXH64 of each word, remembered because few words make up most of a text."""

    def __init__(self, seed: int = 0):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, count=len(words))


def window_hashes(words: np.ndarray, length: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    out = words[:n].copy()
    for i in range(1, length):
        out *= np.uint64(multiplier)
        out += words[i:i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out
