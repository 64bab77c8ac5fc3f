"""The raw layer of stamped snapshots and the validated clean layer.

Raw tables are Parquet partitioned by ``date_of_upload``.  A snapshot is
written with dynamic partition overwrite, so a retry with the same stamp
replaces only its own partition and earlier snapshots are never touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.schemas import ARRIVAL, KEYS, REQUIRED
from billwise.functions.billing import whole_number

STAMP = "date_of_upload"


def stamp_upload(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Give every row the run's single upload time, truncated to the second."""
    return df.withColumn(STAMP, F.lit(as_of.replace(microsecond=0)).cast("timestamp_ntz"))


def to_raw_types(name: str, df: DataFrame) -> DataFrame:
    """Coerce a clean table to the raw layer's types: the birth-year ``age`` becomes int."""
    if name == "subscriber":
        return df.withColumn("age", whole_number(F.col("age"), "int"))
    return df


def clean_rows(df: DataFrame) -> DataFrame:
    """A table as the clean layer holds it: no arrival stamp, exact copies once."""
    return df.drop(ARRIVAL).distinct()


def latest_stamp(raw: DataFrame) -> F.Column:
    """The newest non-NULL upload stamp, as a scalar subquery."""
    return raw.where(F.col(STAMP).isNotNull()).select(F.max(STAMP)).scalar()


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """All rows of the newest upload; NULL stamps never qualify."""
    return raw.where(F.col(STAMP) == latest_stamp(raw))


def upload_ranks(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL stamps with their order, newest first.

    There is one row per upload, a handful however large each snapshot is.  Callers broadcast it: a shuffle by stamp
    would put a whole upload into one task.
    """
    stamps = raw.where(F.col(STAMP).isNotNull()).select(STAMP).distinct()
    return stamps.select(STAMP, F.row_number().over(Window.orderBy(F.desc(STAMP))).alias("_newest"),
                         F.row_number().over(Window.orderBy(STAMP)).alias("_seq"))


def with_upload_in_force(df: DataFrame, at: str, raw: DataFrame) -> DataFrame:
    """Add ``upload``: the newest upload stamp of ``raw`` that is not after ``at``, or the earliest one if all are.

    Each upload is in force until the next.  These spans are cut into days, so that the join has the day as its key.
    """
    stamps = raw.where(F.col(STAMP).isNotNull())
    in_order = Window.orderBy("upload")
    spans = (stamps.select(F.col(STAMP).alias("upload")).distinct()
             .select("upload", F.lead("upload").over(in_order).alias("_until"), (F.row_number().over(in_order) == 1).alias("_earliest")))
    days = spans.select("*", F.explode(F.sequence(F.to_date("upload"), F.to_date(F.coalesce("_until", "upload")),
                                                  F.expr("INTERVAL 1 DAY"))).alias("_day"))
    first, last = (stamps.select(F.to_date(end(STAMP))).scalar() for end in (F.min, F.max))
    in_force = ((F.least(F.greatest(F.to_date(at), first), last) == F.col("_day"))
                & (F.col("_earliest") | (F.col(at) >= F.col("upload"))) & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))))
    # One row a day and one an upload: the calendar bounds it, not the data.
    return df.join(F.broadcast(days), in_force, "left").drop("_until", "_earliest", "_day")


def snapshot_changes(raw: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customers added, removed or changed between the two newest uploads.

    ``changed_columns`` lists the differing columns in table order.
    """
    ranks = upload_ranks(raw).where(F.col("_newest") <= 2)
    rows = raw.join(F.broadcast(ranks), STAMP).distinct()
    cols = [c for c in raw.columns if c != STAMP]
    old = rows.where(F.col("_newest") == 2).select(*[F.col(c).alias(f"o_{c}") for c in cols])
    new = rows.where(F.col("_newest") == 1).select(*[F.col(c).alias(f"n_{c}") for c in cols])
    both = old.join(new, old[f"o_{key}"] == new[f"n_{key}"], "full")
    diffs = F.filter(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                               for c in cols]), lambda x: x.isNotNull())
    change = (F.when(F.col(f"o_{key}").isNull(), F.lit("added"))
              .when(F.col(f"n_{key}").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (both.select(F.coalesce(F.col(f"n_{key}"), F.col(f"o_{key}")).alias(key),
                        change.alias("change_type"),
                        F.when(change == "changed", diffs).otherwise(empty).alias("changed_columns"))
            .where(F.col("change_type").isNotNull()))


def snapshot_history(raw: DataFrame, key: str = "customer_id",
                     keep: tuple[str, ...] = ("status", "email", "termination_date")) -> DataFrame:
    """Versioned history (type-2 rows) of each key from its snapshots.

    A version is a maximal run of consecutive uploads with identical values.
    Windows are per key, and each key has at most one row per upload.
    """
    ranks = upload_ranks(raw)
    cols = [c for c in raw.columns if c != STAMP]
    rows = raw.where(F.col(STAMP).isNotNull()).distinct().join(F.broadcast(ranks), STAMP)
    w = Window.partitionBy(key).orderBy("_seq")
    prev_body = F.lag(F.struct(*cols)).over(w)
    prev_seq = F.lag("_seq").over(w)
    starts = rows.withColumn("_new", prev_seq.isNull() | (prev_seq != F.col("_seq") - 1)
                             | ~prev_body.eqNullSafe(F.struct(*cols)))
    versions = starts.withColumn("_version", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (versions.groupBy(key, "_version")
            .agg(F.min("_seq").alias("_first"), F.max("_seq").alias("_last"),
                 *[F.first(c).alias(c) for c in keep]))
    seq = ranks.select(F.col("_seq").alias("_s"), F.col(STAMP).alias("_stamp"))
    start = seq.select(F.col("_s").alias("_fs"), F.col("_stamp").alias("valid_from"))
    end = seq.select(F.col("_s").alias("_ts"), F.col("_stamp").alias("valid_to"))
    return (runs.join(F.broadcast(start), F.col("_first") == F.col("_fs"))
            .join(F.broadcast(end), F.col("_last") + 1 == F.col("_ts"), "left")
            .select(key, "valid_from", "valid_to", *keep))


def judge_for_load(name: str, rows: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """A table's distinct rows with ``reason``: empty when accepted, else why it is rejected.

    A row is rejected when a required column is NULL, when its key is
    carried by two or more differing rows (all are rejected), or when a
    foreign key has no accepted parent.  ``parents`` lists (column, parent
    table, parent key).
    """
    key = KEYS[name]
    shared = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
              .select(F.col(key).alias("_dup")))
    checked = rows.join(shared, rows[key].eqNullSafe(F.col("_dup")), "left")
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED[name]]
    reasons.append(F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key")))
    for column, parent, parent_key in parents:
        flag = f"_has_{column}"
        keys = parent.select(F.col(parent_key).alias(flag)).distinct()
        checked = checked.join(keys, F.col(column) == F.col(flag), "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan:{column}")))
    reason = F.concat_ws(",", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    return checked.withColumn("reason", reason).select(*rows.columns, "reason")


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, rejected rows with it)."""
    return judged.where(F.col("reason") == "").drop("reason"), judged.where(F.col("reason") != "")


def validate_for_load(name: str, rows: DataFrame,
                      parents: list[tuple[str, DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Split a table's distinct rows into (accepted, rejected with ``reason``)."""
    return split_judged(judge_for_load(name, rows, parents))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
