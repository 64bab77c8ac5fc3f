"""Audit how the sources of a language differ in their terms.

Terms are sorted as pointers to their starts in the Arrow buffer that holds the texts.  The sort is a multikey quicksort whose keys are
seven bytes each: it orders the pointers by the next seven bytes, then goes on inside every run of equal ones until their
terms end.  Equal neighbours then give a slice's term counts by source and the number of documents.  Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import in_slices
from billwise.session import run_folder
from billwise.sources.scratch import stored

_KEY_BYTES = 7
_TERM_BYTE = np.zeros(256, bool)
_TERM_BYTE[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
SCALE = 1_000_000_000


def term_pointers(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased buffer of all texts, and start, length and text number of every term in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = _TERM_BYTE[data]
    # A term also ends where its text does.
    after = np.concatenate([[False], inside])
    begins = offsets[:-1][offsets[:-1] < len(data)]
    after[begins] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    last = np.concatenate([inside[1:], [False]])
    last[begins[begins > 0] - 1] = False
    ends = np.flatnonzero(inside & ~last) + 1
    return np.concatenate([_LOWER[data], np.zeros(8, np.uint8)]), starts, ends - starts, np.searchsorted(offsets, starts, "right") - 1


def sorted_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all terms, and for each place in it whether the term differs from the one before.

    Equal terms stay in the order of their pointers.
    """
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    order, differs = np.arange(len(starts)), np.zeros(len(starts), bool)
    places, runs, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0  # places in the order that are not settled yet
    while len(places):
        pointers = order[places]
        left = lengths[pointers] - depth
        # The term's next seven bytes, zeros after its end, and a last one that is set if the term goes on.
        blank = (8 - np.minimum(left, _KEY_BYTES)).astype(np.uint64) * np.uint64(8)
        keys = np.ascontiguousarray(eight[starts[pointers] + depth]).view(">u8").ravel().astype(np.uint64)
        keys = (keys >> blank << blank) | (left > _KEY_BYTES).astype(np.uint64)
        by_key = np.lexsort((keys, runs)) if depth else np.argsort(keys, kind="stable")
        order[places] = pointers[by_key]
        keys, runs, left = keys[by_key], runs[by_key], left[by_key]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])])
        differs[places] |= new
        runs = np.cumsum(new)
        going_on = (left > _KEY_BYTES) & (np.bincount(runs)[runs] > 1)
        places, runs, depth = places[going_on], runs[going_on], depth + _KEY_BYTES
    return order, differs


def slice_counts(batch: pa.RecordBatch) -> dict[str, object]:
    """Occurrences and documents of every term by group (``lang``, ``source``); each group also has a row without a term."""
    groups: dict[tuple[str, str], int] = {}
    group = np.array([groups.setdefault(g, len(groups)) for g in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())], np.int64)
    data, starts, lengths, text = term_pointers(batch.column("text").cast(pa.large_binary()))
    order, differs = sorted_terms(data, starts, lengths)
    text = text[order]
    term = np.cumsum(differs) - 1
    by_group = np.argsort(term * len(groups) + group[text], kind="stable")
    key, text, order = (term * len(groups) + group[text])[by_group], text[by_group], order[by_group]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    new_text = new_key | np.concatenate([[True], text[1:] != text[:-1]])[:len(key)]
    first = np.flatnonzero(new_key)
    count = np.diff(first, append=len(key))
    documents = np.add.reduceat(new_text.astype(np.int64), first) if len(first) else count
    raw = data.tobytes()
    terms = [raw[s:s + n].decode() for s, n in zip(starts[order[first]].tolist(), lengths[order[first]].tolist())]
    names, none = list(groups), [0] * len(groups)
    own = [names[g] for g in (key[first] % max(len(groups), 1)).tolist()] + names
    return {"lang": [lang for lang, _ in own], "source": [source for _, source in own],
            "term": pa.array([*terms, *[None] * len(groups)], pa.string()),
            "count": [*count.tolist(), *none], "documents": [*documents.tolist(), *none]}


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` of occurrences and of ``documents``; each group also has a row without a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_pydict(slice_counts(batch))
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return (rows.mapInArrow(run, "lang string, source string, term string, count long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def smoothed(count: str, total: str, terms: str) -> Column:
    """The share of ``count`` + 2 in ``total`` + 2 x ``terms``, in billionths and from 1 up, with exact whole numbers."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 2)) div ({total} + 2 * {terms})")


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def block_divergence(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every two sources over the terms of one block.

    ``sources`` lists all sources of the language with their share of an absent term; ``shares`` has the others.
    """
    names, absent = sources.column("source").to_pylist(), sources.column("absent").to_numpy()
    place = {name: i for i, name in enumerate(names)}
    _, term = np.unique(np.array(shares.column("term").to_pylist(), object), return_inverse=True)
    table = np.tile(absent, (term.max() + 1 if len(term) else 0, 1))
    table[term, [place[s] for s in shares.column("source").to_pylist()]] = shares.column("p").to_numpy()
    values = np.concatenate([gap(table, table[:, i:i + 1]).sum(0) for i in range(len(names))])
    return pa.table({"lang": [sources.column("lang")[0].as_py()] * len(names) ** 2, "source": np.repeat(names, len(names)).tolist(),
                     "item": names * len(names), "value": pa.array(values, pa.int64())})


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, block_terms: int = 2048) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL in any of them is the empty string, repeated rows count as documents of their own,
    and other columns are not used.  A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.  A
    language keeps the terms of at least ``min_documents`` of its documents.  Shares are smoothed, so that an absent term has one too.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (1 is the highest value, ties go by item).  Part ``pair`` has every other
    source of the language with their divergence; part ``term`` has the ``top_terms`` terms that a source uses more than its
    language does.  A language without kept terms has pairs of value 0.  No rows give no result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-divergence")
    counts = stored(term_counts(docs), f"{folder}/counts")
    frequent = (counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
                .where(F.col("documents") >= min_documents).drop("documents"))
    kept = stored(counts.drop("documents").join(frequent, ["lang", "term"]), f"{folder}/kept")
    # One row a source: as many as the result has for a single source of the language, and fewer than its pairs.
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (counts.where("term IS NULL").select("lang", "source").join(terms, "lang", "left").join(totals, ["lang", "source"], "left")
              .na.fill(0, ["terms", "lang_total", "total"]))
    shares = (kept.join(groups, ["lang", "source"])
              .select("lang", "source", "term", smoothed("count", "total", "terms").alias("p"), smoothed("lang_count", "lang_total", "terms").alias("q"),
                      F.pmod(F.xxhash64("term"), F.expr(f"terms div {block_terms} + 1")).alias("block")))
    blocks = groups.select("lang", "source", F.when(F.col("terms") > 0, smoothed("0", "total", "terms")).otherwise(1).alias("absent"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"terms div {block_terms}"))).alias("block"))
    pairs = (shares.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block"))
             .applyInArrow(lambda own, sources: block_divergence(own, sources), "lang string, source string, item string, value long")
             .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    tops = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(tops.withColumn("part", F.lit("term")).select(*columns)))
