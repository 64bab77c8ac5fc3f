"""Write token sequences in training order, as fixed-stride binary shards.

Texts become token ids, packed into sequences of equal length.  A keyed Feistel permutation with
cycle-walking gives every sequence a slot in the training order.  It is a bijection on any number of
sequences, needs no table and no sort key, and can be worked out again from the key alone.  Range partitions
then write runs of slots, each to its own file.  A slot's file and byte offset follow from its number, so a
reader goes through the files in sequence and can resume anywhere.
"""

from __future__ import annotations

import base64
import re
import sys
import uuid
from array import array
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import in_slices
from billwise.session import run_folder
from billwise.sources.scratch import stored

# The split pattern that the byte-level vocabularies of this size were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_TYPE = np.dtype("<u2")
# The tokenizer cannot match a run of white space of several hundred thousand characters.
_LONG_GAP = re.compile(r"(\s{5000})")


class Tokenizer:
    """Byte-level BPE from a file of ranks; the number after the last rank ends a document."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.end = len(ranks)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's token ids as two-byte numbers.

        White space is encoded 5,000 characters at a time where a run is that long; it still decodes to the same text.
        """
        parts = _LONG_GAP.split(text) if len(text) >= 5000 else [text]
        ids = array("H")
        for part in parts:
            ids.extend(array("H", self.encoding.encode_ordinary(part)))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


def pack(docs: DataFrame, ranks_file: bytes, length: int) -> DataFrame:
    """Token sequences of equal length: ``part``, ``place`` in it, ``n_tokens`` and ``tokens``.

    Documents follow each other, each closed by the end token, and run on into the next sequence.  The last
    sequence of a task is filled up with end tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks_file)
        end = np.array([tokenizer.end], TOKEN_TYPE).tobytes()
        stride, part, place, rest = length * TOKEN_TYPE.itemsize, TaskContext.get().partitionId(), 0, b""

        def sequences(data: bytes, used: int | None = None) -> pa.RecordBatch:
            nonlocal place
            cut = [data[i:i + stride] for i in range(0, len(data), stride)]
            places = range(place, place := place + len(cut))
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(cut), pa.int32()), pa.array(places, pa.int64()),
                 pa.array([length if used is None else used] * len(cut), pa.int32()), pa.array(cut, pa.binary())],
                names=["part", "place", "n_tokens", "tokens"])

        for batch in in_slices(batches):
            data = rest + b"".join(tokenizer.encode(t) + end for t in batch.column("text").to_pylist() if t)
            whole = len(data) // stride * stride
            yield sequences(data[:whole])
            rest = data[whole:]
        if rest:
            yield sequences(rest + end * (length - len(rest) // TOKEN_TYPE.itemsize), len(rest) // TOKEN_TYPE.itemsize)
    return docs.select("text").mapInArrow(run, "part int, place long, n_tokens int, tokens binary")


def training_slots(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """Permute ``numbers`` within 0 to ``total`` - 1 by a keyed Feistel network with cycle-walking."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(rounds):
            mixed = (right + np.uint64((key * (2 * i + 3) + i) % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        return left << half | right

    out = permute(numbers.astype(np.uint64))
    while (outside := out >= total).any():  # the network's range is at most four times the total
        out[outside] = permute(out[outside])
    return out.astype(np.int64)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:06d}.bin"


def write_shards(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows of whole shards, sorted by ``slot``, to one file a shard, and report every sequence.

    A file appears under its name only when it is complete, so a repeated task replaces it with the same
    bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        system.create_dir(base)
        shard, out, unfinished = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                system.move(unfinished, shard_path(base, shard))

        for batch in batches:
            for own, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens").to_pylist()):
                if own != shard:
                    finish()
                    shard, unfinished = own, f"{base}/.{uuid.uuid4().hex}"
                    out = system.open_output_stream(unfinished)
                out.write(tokens)
            sums = pa.array([crc32(t) for t in batch.column("tokens").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("slot", "shard", "byte_offset", "n_tokens")), sums],
                                             names=["slot", "shard", "byte_offset", "n_tokens", "tokens_crc32"])
        finish()
    return rows.mapInArrow(run, "slot long, shard int, byte_offset long, n_tokens int, tokens_crc32 long")


def materialise(docs: DataFrame, ranks_path: str, folder: str, length: int = 1024, key: int = 20240229,
                shard_sequences: int = 8192, waves: int = 4) -> DataFrame:
    """Tokenise all texts and write them to ``folder`` in training order.

    ``ranks_path`` names a byte-level vocabulary of fewer than 65,536 tokens as lines of base64 token and rank.
    ``folder`` is new and on storage that all executors share.  Returns one row a sequence: ``slot``
    (gapless from 0), ``shard``, ``byte_offset`` in the shard's file, ``n_tokens`` before the filling, and
    ``tokens_crc32``.  NULL and empty texts add nothing, repeated rows are written again, and only the
    column ``text`` is used.  An empty table writes no file.

    Slots are written in ``waves`` of equal size, because only one wave's rows are shuffled at a time.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "training-order")
    packed = stored(pack(docs, Path(ranks_path).read_bytes(), length), f"{work}/packed")
    counts = {r["part"]: r["count"] for r in packed.groupBy("part").count().orderBy("part").collect()}  # one row a task
    total, first, starts = sum(counts.values()), 0, []
    for part, n in counts.items():
        starts.append((part, first))
        first += n

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(training_slots(number.to_numpy(), total, key))

    offsets = F.broadcast(spark.createDataFrame(starts, "part int, first long"))
    rows = (packed.join(offsets, "part").withColumn("slot", slot_of(F.col("first") + F.col("place")))
            .select("slot", F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"),
                    (F.col("slot") % shard_sequences * (length * TOKEN_TYPE.itemsize)).alias("byte_offset"), "n_tokens", "tokens"))
    shards = -(-total // shard_sequences)
    written = []
    for wave in range(waves):
        low, high = shards * wave // waves, shards * (wave + 1) // waves
        if low < high or not (written or shards):
            own = rows.where(F.col("shard").between(low, high - 1))
            written.append(stored(write_shards(own.repartitionByRange(max(1, high - low), "shard").sortWithinPartitions("slot"),
                                               folder), f"{work}/wave-{wave}"))
    out = written[0]
    for other in written[1:]:
        out = out.unionByName(other)
    return out


def read_sequences(folder: str, start: int, count: int, length: int = 1024, shard_sequences: int = 8192) -> np.ndarray:
    """Read ``count`` sequences from slot ``start`` on, from shards on a local or mounted path."""
    parts = []
    while count > 0:
        shard, place = divmod(start, shard_sequences)
        n = min(count, shard_sequences - place)
        tokens = np.fromfile(shard_path(folder, shard), TOKEN_TYPE, n * length, offset=place * length * TOKEN_TYPE.itemsize)
        if not len(tokens):
            break
        parts.append(tokens.reshape(-1, length))
        start, count = start + n, count - n
    return np.concatenate(parts) if parts else np.empty((0, length), TOKEN_TYPE)
