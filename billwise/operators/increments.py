"""Incremental loads of the hourly fact feeds into the clean layer, exactly once.

All jobs that write a clean table share its layout: each batch is a ``load_batch`` partition, written with dynamic
partition overwrite.  The first fill of a layer, every hourly load, every micro-batch of a stream and a restore have labels of
their own, so none replaces the rows of another.  Ids already stored are read from every *other* partition, so replaying
a micro-batch rewrites its partition with the same rows, and no id is stored twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwise.operators.arrivals import earliest_arrival
from billwise.schemas import ARRIVAL, CLEAN
from billwise.session import run_folder
from billwise.sources.scratch import stored

BATCH = "load_batch"
BOOTSTRAP, RESTORED = "bootstrap", "restored"


def new_label(kind: str) -> str:
    """A batch label that no other run has."""
    return f"{kind}-{uuid.uuid4().hex}"


def of_batch(batch_id: int | str) -> Column:
    return F.col(BATCH).cast("string").eqNullSafe(str(batch_id))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table with ``schema`` and the batch label of every row; empty when nothing is stored yet."""
    schema = T.StructType([f for f in schema.fields if f.name != BATCH] + [T.StructField(BATCH, T.StringType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def clean_table(spark: SparkSession, clean_root: str, name: str) -> DataFrame:
    """One of the six clean tables as it is stored, with the batch label of every row."""
    if name == "product":
        return current_products(spark, clean_root).drop("source_file", "delivered_at")
    return read_stored(spark, f"{clean_root}/{name}", CLEAN[name])


def current_products(spark: SparkSession, clean_root: str) -> DataFrame:
    """The catalogue as the newest file left every product, with ``source_file`` and ``delivered_at`` where a file set it.

    Catalogue files add versions of products and never rewrite stored ones, so a replayed file changes nothing.
    """
    versions = read_stored(spark, f"{clean_root}/product", T.StructType([
        *CLEAN["product"].fields, T.StructField("source_file", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType())]))
    newest = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("delivered_at"), F.desc_nulls_last("source_file"))
    return versions.withColumn("_version", F.row_number().over(newest)).where("_version = 1").drop("_version")


def present(big_keys: DataFrame, key: str, small: DataFrame, small_key: str) -> DataFrame:
    """The rows of ``big_keys`` whose ``key`` occurs in ``small[small_key]``, as ``_k``.

    The semi join keeps the large side on the probe side, so adaptive
    execution can broadcast the small side (a batch's keys) once it has
    measured it, and the large table is scanned, never shuffled.  Without
    a broadcast it is an ordinary sort-merge semi join.  The result is used
    only in semi and anti joins, so repeated keys need no distinct.
    """
    wanted = small.select(F.col(small_key).alias("_k")).where(F.col("_k").isNotNull())
    return big_keys.select(F.col(key).alias("_k")).join(wanted, "_k", "left_semi")


def in_key_range(stored: DataFrame, key: str, batch: DataFrame) -> DataFrame:
    """The stored rows whose ``key`` lies between the batch's smallest and largest.

    The two bounds are worked out first, so that they reach the Parquet scan, which skips files and row groups outside them.  Ids grow with time, so a small
    batch reads little of a long history.
    """
    lowest, highest = batch.agg(F.min(key), F.max(key)).first()
    return stored.where(F.col(key).between(lowest, highest) if lowest is not None else F.lit(False))


def new_arrivals(batch: DataFrame, key: str, stored: DataFrame, batch_id: int | str) -> DataFrame:
    """The batch's earliest row per id, minus ids stored by other batches."""
    stored_keys = in_key_range(stored.where(~of_batch(batch_id)), key, batch).select(key)
    first = earliest_arrival(batch, key)
    already = present(stored_keys, key, first, key)
    return first.join(already, first[key] == already["_k"], "left_anti")


def split_orphans(rows: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``fk`` has a parent, rows whose ``fk`` has none).

    The keys without a parent are found first, each once, and stored.  They are few as a rule, so Spark sends them to all
    tasks, and the rows are not gathered by ``fk``: a parent with very many rows would fill a task.
    """
    keys = rows.select(fk).distinct()
    found = present(parent, parent_key, keys, fk)
    missing = stored(keys.join(found, F.col(fk) == F.col("_k"), "left_anti").select(F.col(fk).alias("_missing")),
                     f"{run_folder(rows.sparkSession, 'missing-parents')}/keys")
    orphan = F.col(fk).eqNullSafe(F.col("_missing"))
    return rows.join(missing, orphan, "left_anti"), rows.join(missing, orphan, "left_semi")


def unseen(rows: DataFrame, key: str, stored: DataFrame, batch_id: int | str) -> DataFrame:
    """The rows whose ``key`` no other batch has stored."""
    seen = present(stored.where(~of_batch(batch_id)), key, rows, key)
    return rows.join(seen, rows[key] == seen["_k"], "left_anti")


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write (or rewrite) one batch's partition of a clean or quarantine table."""
    (df.drop(ARRIVAL).withColumn(BATCH, F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def append_with_new_ids(batch: DataFrame, stored: DataFrame, key: str, order: list, numbered) -> DataFrame:
    """Renumber a batch so its ids continue from the largest stored id (0 when none)."""
    m = F.coalesce(stored.select(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    return numbered(batch, order, m + 1)

