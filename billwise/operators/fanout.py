"""Joins in which one key has many rows on both sides, so that far more rows come out than go in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import run_folder
from billwise.sources.scratch import stored


def pair_counts(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """How many rows each key has on either side (``key``, ``left_rows``, ``right_rows``), for keys on both."""
    count = lambda df, key, name: df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias(name))
    return count(left, left_key, "left_rows").join(count(right, right_key, "right_rows"), "key")


def join_in_cells(left: DataFrame, left_key: str, left_id: str, right: DataFrame, right_key: str, right_id: str,
                  counts: DataFrame, side: int = 512, rows_per_task: int = 1 << 18) -> DataFrame:
    """Inner join on the keys, spread by the number of rows that come out.

    Spark sizes the tasks of a join by what they read.  A key with e rows on the left and c on the right reads e + c rows and gives
    e x c, all in one task.  Here the pairs of such a key are cut into cells of about ``side`` x ``side``: each side's rows are dealt
    into parts by a hash of their id, and repeated for every part of the other side, which adds one row for ``side`` rows of output.
    Keys below ``side`` rows on both sides are one cell.  The number of tasks follows from ``counts`` (see :func:`pair_counts`), which
    may be too high or too low without changing the result.
    """
    folder = run_folder(left.sparkSession, "pair-counts")
    counts = stored(counts, f"{folder}/counts")
    total = counts.agg(F.sum(F.col("left_rows").cast("double") * F.col("right_rows"))).first()[0] or 0
    tasks = min(int(total // rows_per_task) + 1, 100_000)
    # Stored, so that Spark knows how few keys these are and does not shuffle both sides by key to look them up.
    parts = stored(counts.where((F.col("left_rows") > side) | (F.col("right_rows") > side))
                   .select(F.col("key").alias("_hot"), F.ceil(F.col("left_rows") / side).alias("_left_parts"),
                           F.ceil(F.col("right_rows") / side).alias("_right_parts")), f"{folder}/parts")

    def dealt(df: DataFrame, key: str, row_id: str, own: str, other: str) -> DataFrame:
        count = lambda name: F.coalesce(F.col(f"_{name}_parts"), F.lit(1))
        return (df.join(parts, F.col(key) == F.col("_hot"), "left")
                .select(*[df[c] for c in df.columns], F.pmod(F.xxhash64(row_id), count(own)).alias(f"_{own}"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), count(other) - 1)).alias(f"_{other}"))
                .select(*df.columns, F.col("_left").alias(f"_{own}_row"), F.col("_right").alias(f"_{own}_column"))
                .repartition(tasks, key, f"_{own}_row", f"_{own}_column"))

    a, b = dealt(left, left_key, left_id, "left", "right"), dealt(right, right_key, right_id, "right", "left")
    return a.join(b, (a[left_key] == b[right_key]) & (a["_left_row"] == b["_right_row"])
                  & (a["_left_column"] == b["_right_column"])).select(*left.columns, *right.columns)
