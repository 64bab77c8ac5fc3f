"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark keeps a finished query's shuffle files until its driver collects garbage, unless this is set.
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stored and shuffled data is packed, and a task that sorts or sums it up needs up to twenty times its size in memory.
_SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what is inside with one session setting changed, and put the old one back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Run what is inside with tasks that read about 32 MB of files or 16 MB of shuffled data, also where one key of a join has more.

    This bounds the memory of a task, however large the tables are.
    """
    with ExitStack() as settings:
        for name, value in _SMALL_TASKS.items():
            settings.enter_context(setting(spark, name, value))
        yield


def stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, a new folder on shared storage, and read it back.

    This cuts the lineage, so a lost executor repeats none of the work before it, and frees the
    shuffle files that the write needed.
    """
    with setting(df.sparkSession, _FREE_SHUFFLE_FILES, "true"):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
