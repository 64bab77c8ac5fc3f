"""File sources and sinks: CSV deliveries, Parquet layers and landing areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly as delivered: no trimming of padding
# spaces, and an empty field means NULL.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType,
             header: bool = True, bad_line: str | None = None) -> DataFrame:
    """Read delivered CSV files with a declared schema.

    Header names are matched to the schema without regard to case, so a
    file headed ``Price`` fills ``price``; values such as ``+14165550123``
    or ``' physical'`` stay text exactly as written.

    ``bad_line`` names a column for the whole text of each line that does not
    fit: too few or too many values, or one that is not of its column's type.
    It is NULL for all other lines.  Without it such lines are filled up with
    NULLs or cut.
    """
    if bad_line:
        schema = T.StructType([*schema.fields, T.StructField(bad_line, T.StringType())])
    reader = (spark.read.options(**_CSV_TEXT_OPTIONS).option("header", str(header).lower())
              .option("enforceSchema", "false").option("mode", "PERMISSIVE").schema(schema))
    if bad_line:
        # A pruned read never sees how many values a line has.
        reader = reader.option("columnNameOfCorruptRecord", bad_line).option("columnPruning", "false")
    return reader.csv(path)


def csv_scan_many(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read a list of CSV files or folders (the files have no header line)."""
    return csv_scan(spark, paths, schema, header=False)


def landing_scan(spark: SparkSession, root: str, file_name: str, schema: T.StructType) -> DataFrame:
    """Find delivered files called ``file_name`` anywhere under ``root`` and read the newest.

    The newest is the latest modification time, ties broken by the larger
    path.  It is chosen from the listing alone, so no other file is opened.
    Its rows carry its path in ``source_file``; without such a file there are
    no rows.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", file_name)
               .load(root).select("path", "modificationTime"))
    newest = listing.agg(F.max_by("path", F.struct("modificationTime", "path"))).first()[0]
    if newest is None:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_file", T.StringType())]))
    return csv_scan(spark, newest, schema).select("*", F.col("_metadata.file_path").alias("source_file"))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header line, replacing the folder."""
    df.write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).csv(path)


def overwrite_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table's rows and schema (with ``partition_by``, only the touched partitions).

    The mode is set on the write itself, so the session's setting cannot widen it to the whole table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace a partitioned Parquet table whole, also the partitions that ``df`` has no rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def append_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table by column name, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_only_sink(df: DataFrame, path: str) -> None:
    """Write a new Parquet table; fail, leaving it untouched, when it already exists."""
    df.write.mode("errorifexists").parquet(path)
