"""Consecutive numbering of rows, globally or within groups, without one hot task.

A global ``row_number()`` with no partition runs in a single task, and a
window per group puts a hot group in one task.  These helpers keep the work
spread: a range-partitioned sort numbers rows per partition and adds each
partition's running offset; group numbering splits every group into id
ranges of bounded size and adds each range's running offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], start: int | Column = 1,
                name: str = "row_id") -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order``, which must be total.

    The sorted rows are checkpointed to the shared checkpoint folder so that
    the positions are fixed before offsets are computed from them; a lost
    executor then recomputes nothing inconsistent.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    counts = (sorted_rows.groupBy(part.alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # One row per partition of the sort: a size bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (sorted_rows.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + position).cast("bigint"))
            .drop("_part", "_offset", "_mono"))


def number_within_groups(df: DataFrame, group: str, order: str, name: str,
                         range_width: int = 1 << 20) -> DataFrame:
    """Add ``name`` = 1..n within each ``group`` in ascending ``order`` (a unique long).

    Each group is cut into ranges of ``range_width`` consecutive order values,
    so no task numbers more than ``range_width`` rows even when one group
    holds a third of the table.  A small table of per-range counts gives
    each range its running offset within the group.
    """
    rng = F.floor(F.col(order) / F.lit(range_width)).cast("bigint")
    ranged = df.withColumn("_range", rng)
    offsets = (ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_range").alias("_from"),
                       F.coalesce(F.sum("_n").over(
                           Window.partitionBy(group).orderBy("_range")
                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")))
    w = Window.partitionBy(group, "_range").orderBy(F.col(order))
    ranked = ranged.withColumn("_rank", F.row_number().over(w))
    return (ranked.join(offsets, ranked[group].eqNullSafe(offsets["_group"])
                        & (ranked["_range"] == offsets["_from"]))
            .select(*[ranked[c] for c in df.columns],
                    (F.col("_offset") + F.col("_rank")).cast("int").alias(name)))
