"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times.  The whole part is certain;
the rest is a probability.  Two documents of a source meet, and words move from one to the other, in a
random direction, until one document's probability is 0 or 1.  The other goes on to the next meeting.
No meeting changes the expected number of words of the source, and none changes a document's own chance.  Each
leaf of a tree settles its own documents and passes on at most one open document a source; the open
ones meet further up, and the last one of each source goes to the nearer side.  A source therefore misses
its target by half a document at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.text import carried, word_count
from billwise.session import run_folder
from billwise.sources.scratch import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_FAN_IN = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target size of each source, from a table of ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the weights in turn.  A target stops at
    ``most_copies`` times its source's size, and the others share what is left over by weight.  With
    the sources ordered by where they stop, the final share per weight is the largest that any prefix
    of stopped sources leaves for the rest.  The table has one row a source, so its windows are small.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_stops_at", "_place")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return (sizes.withColumn("_place", place)
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.col("_place") - 1) % len(weights) + 1).cast("double"))
            .withColumn("_limit", F.col("source_size") * float(most_copies))
            .withColumn("_stops_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_share", (F.sum("source_size").over(everything) - F.sum("_limit").over(by_limit) + F.col("_limit"))
                        / (F.sum("_weight").over(everything) - F.sum("_weight").over(by_limit) + F.col("_weight")))
            .select("source", "source_size",
                    F.least(F.col("_limit"), F.col("_weight") * F.max("_share").over(everything)).alias("target")))


def meet(size_a: int, part_a: float, size_b: int, part_b: float, draw: float) -> tuple[float, float]:
    """Move words between two open documents until one of them is settled."""
    to_a = min(size_a * (1 - part_a), size_b * part_b)
    to_b = min(size_a * part_a, size_b * (1 - part_b))
    if draw * (to_a + to_b) < to_b:
        part_a, part_b = ((1.0, part_b - to_a / size_b) if size_a * (1 - part_a) <= size_b * part_b
                          else (part_a + to_a / size_a, 0.0))
    else:
        part_a, part_b = ((0.0, part_b + to_b / size_b) if size_a * part_a <= size_b * (1 - part_b)
                          else (part_a - to_b / size_a, 1.0))
    return part_a, part_b


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the open documents of each node and source meet in the order given, holding one at a time."""
    held: pa.RecordBatch | None = None
    held_key, held_size, held_part = None, 0, 0.0

    def with_parts(batch: pa.RecordBatch, parts: list[float]) -> pa.RecordBatch:
        return batch.set_column(batch.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("node", "source", "size", "part", "draw"))
        parts = batch.column("part").to_pylist()
        open_row = None  # where in this batch the open document is; None: it is held from before
        for i, (node, source, size, part, draw) in enumerate(zip(*columns)):
            if not (size and 0 < part < 1):
                continue
            if held_key == (node, source) and 0 < held_part < 1:
                held_part, parts[i] = meet(held_size, held_part, size, part, draw)
                if open_row is not None:
                    parts[open_row] = held_part
                if 0 < held_part < 1:
                    continue
            if open_row is None and held is not None:
                yield with_parts(held, [held_part])
                held = None
            open_row, held_key, held_size, held_part = i, (node, source), size, parts[i]
        if open_row is None:
            yield with_parts(batch, parts)
        else:
            done = with_parts(batch, parts)
            held = done.slice(open_row, 1)
            yield done.slice(0, open_row)
            yield done.slice(open_row + 1)
    if held is not None:
        yield with_parts(held, [held_part])


def mix_sources(docs: DataFrame, carry: Sequence[str] = (), seed: int = 17, leaf_rows: int = 20_000) -> DataFrame:
    """Decide how often each document is taken, so that every source's words come near its target.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to 3), and a struct ``document`` with the columns named in ``carry``, under whatever
    names they have.  A text of no words (NULL, empty, blank) gets the whole copies only.  A NULL
    ``source`` is a source of its own.  Repeated rows, and rows without a ``doc_id``, are decided one by
    one.  The same table always gives the same totals, and the same copies where ``doc_id`` is unique.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                       *carried(docs, carry))
    if not carry:
        rows = stored(rows, f"{folder}/sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")),
                     f"{folder}/sources")
    nodes = (sources.agg(F.sum("n")).first()[0] or 0) // leaf_rows + 1
    targets = source_targets(sources.drop("n")).withColumnRenamed("source", "_source")
    wanted = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    keys = ("doc_id", "size", "source")
    level = (rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .select(*rows.columns, "source_size", "target", F.floor(wanted).cast("int").alias("whole"),
                     (wanted - F.floor(wanted)).alias("part"),
                     F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(nodes)).alias("node"),
                     (F.pmod(F.xxhash64(*keys, F.lit(seed + 1)), F.lit(1 << 52)) / float(1 << 52)).alias("draw")))
    schema, settled, height = level.schema, [], 0
    is_open = "size > 0 AND part > 0 AND part < 1"
    while True:
        met = stored(level.repartition("node").sortWithinPartitions("node", "source", "draw", "doc_id")
                     .mapInArrow(settle, schema), f"{folder}/level-{height}")
        if nodes == 1:
            settled.append(met)
            break
        settled.append(met.where(f"NOT ({is_open})"))
        nodes, height = (nodes - 1) // _FAN_IN + 1, height + 1
        level = met.where(is_open).withColumn("node", F.pmod("node", F.lit(nodes)))
    out = settled[0]
    for other in settled[1:]:
        out = out.unionByName(other)
    taken_again = (F.col("part") >= 0.5) & (F.col("size") > 0)  # exactly 0 or 1 but for the last document of a source
    copies = F.col("whole") + taken_again.cast("int")
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"), *(["document"] if carry else []))
