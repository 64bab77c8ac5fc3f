"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is contained in a document if enough of its word shingles occur there.  Of an item with ``n``
shingles at most ``(1 - containment) * n`` may be missing, so at least one of its ``that + 1`` smallest
shingle hashes is present.  These smallest hashes are the item's MinHash sketch.  Items are partitioned by
size, and a partition's largest size sets the length of its sketches.  A document is looked up by all its
shingles, however long it is, and no contained item is missed.  Each find is then verified on the shingles
themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import WordHashes, carried, map_texts, texts_of, window_hashes

_HITS = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
_HITS_DDL = "array<struct<item_id: bigint, containment: double>>"
_ROUNDING = 1e-9


@dataclass
class Index:
    """Sketches of a block of items: sorted hashes, the item each belongs to, and the items' shingles."""

    sketch: np.ndarray
    owner: np.ndarray
    ids: list[int | None]
    shingles: list[frozenset[bytes]]


def shingles_of(text: bytes, length: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(b" ".join, zip(*(words[i:] for i in range(length))))


def build_index(items: list[tuple[int | None, str | None]], length: int, containment: float) -> Index:
    """Partition items by size (powers of two) and keep each one's smallest shingle hashes."""
    ids, shingles, pairs = [], [], []
    hashes = WordHashes()
    for item_id, text in items:
        own = frozenset(shingles_of((text or "").encode(), length))
        largest = (1 << len(own).bit_length()) - 1  # of the item's size partition
        sketch = np.unique(window_hashes(hashes.of((text or "").encode().lower().split()), length))
        for value in sketch[:largest - ceil(containment * largest - _ROUNDING) + 1]:
            pairs.append((value, len(ids)))
        ids.append(item_id)
        shingles.append(own)
    pairs.sort()
    return Index(np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs], np.int64), ids, shingles)


def search(texts: list[bytes], index: Index, hashes: WordHashes, length: int, containment: float) -> list[list[dict]]:
    """The items that each text contains."""
    found: list[list[dict]] = [[] for _ in texts]
    words = [t.lower().split() for t in texts]
    of_text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    seen = window_hashes(hashes.of(list(chain.from_iterable(words))), length)
    hits = np.flatnonzero(np.isin(seen, index.sketch))
    candidates: dict[int, set[int]] = defaultdict(set)
    for hit in hits:
        first, last = np.searchsorted(index.sketch, seen[hit], "left"), np.searchsorted(index.sketch, seen[hit], "right")
        candidates[int(of_text[hit])].update(index.owner[first:last].tolist())
    for text, items in candidates.items():
        own = set(shingles_of(texts[text], length))
        for item in sorted(items):
            wanted = index.shingles[item]
            share = len(wanted & own) / len(wanted)
            if share >= containment - _ROUNDING:
                found[text].append({"item_id": index.ids[item], "containment": share})
    return found


def contained_items(docs: DataFrame, benchmark: DataFrame, carry: Sequence[str] = (), shingle_words: int = 5,
                    containment: float = 0.8, block_bytes: int = 16 << 20) -> DataFrame:
    """Add to every document the benchmark items that it contains.

    Returns one row per row of ``docs``: ``doc_id``, ``hits`` (a list of ``item_id`` and ``containment``, empty
    for a clean document) and, if ``carry`` names columns, a struct ``document`` with them.  An item is
    contained if at least ``containment`` of its distinct shingles of ``shingle_words`` words, A-Z in lower
    case, occur in the document.  An item with fewer words is a single shingle of all of them.  NULL texts and texts
    without a word match nothing.  Repeated rows and items are reported one by one.

    Benchmarks are searched in blocks of ``block_bytes`` of text.  A block is sent to every task; however
    many blocks there are, the documents are read once and not shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, -1))
    items = items.withColumn("block", F.floor(F.coalesce(so_far, F.lit(0)) / block_bytes))
    out = docs.select(F.col("doc_id").cast("bigint"), F.col("text"), F.array().cast(_HITS_DDL).alias("hits"),
                      *carried(docs, carry))
    schema = out.schema
    for (block,) in items.select("block").distinct().orderBy("block").collect():
        by_length: dict[int, list] = defaultdict(list)
        for r in items.where(F.col("block") == block).collect():
            by_length[min(len(r["text"].encode().split()), shingle_words)].append((r["item_id"], r["text"]))
        indexes = {n: build_index(own, n, containment) for n, own in by_length.items() if n}

        def make(indexes: dict[int, Index] = indexes) -> Callable[[pa.RecordBatch], dict]:
            hashes = WordHashes()

            def run(batch: pa.RecordBatch) -> dict:
                texts = texts_of(batch)
                new = [search(texts, index, hashes, n, containment) for n, index in indexes.items()]
                hits = pa.array([list(chain(*found)) for found in zip(batch.column("hits").to_pylist(), *new)], _HITS)
                return {c: hits if c == "hits" else batch.column(c) for c in batch.schema.names}
            return run
        out = map_texts(out, make, schema)
    return out.drop("text")
