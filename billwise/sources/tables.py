"""Read the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwise import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Parquet scans prune columns and push filters, so callers select only
    what they need and Catalyst narrows the read.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).charge``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
