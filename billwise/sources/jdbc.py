"""Database sources: whole tables or in-database SQL read over JDBC in parallel, copied into a layer.

Connection details (URL, user, password, driver class) are the caller's:
pass them in ``options``.  Nothing here opens a connection on the driver;
Spark's JDBC source does, one per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                options: dict[str, str]) -> tuple[int, int]:
    """(min, max) of a numeric ``column``, computed inside the database."""
    row = (spark.read.format("jdbc").options(**options).option("url", url)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .load().first())
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def jdbc_table_scan(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 64,
                    bounds: tuple[int, int] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` range reads on ``partition_column``.

    The bounds only shape the split (rows outside them are still read by the
    first and last partitions); when not given they are the column's
    minimum and maximum, asked of the database.  Without a partition column
    the table is read by one task, fit only for small tables.
    """
    options = dict(options or {})
    reader = (spark.read.format("jdbc").options(**options).option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column:
        lo, hi = bounds or jdbc_bounds(spark, url, table, partition_column, options)
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1)).option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_query_scan(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 64,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Run ``query`` inside the database and read its result, in parallel when partitioned.

    A partitioned read wraps the query as a subquery so each task adds its
    own range predicate on ``partition_column``.
    """
    if not partition_column:
        return (spark.read.format("jdbc").options(**(options or {})).option("url", url)
                .option("query", query).load())
    return jdbc_table_scan(spark, url, f"({query}) AS q", options, partition_column, num_partitions, bounds)


def jdbc_table_copy(spark: SparkSession, url: str, source: str, target: str,
                    options: dict[str, str] | None = None, partition_column: str | None = None,
                    num_partitions: int = 64, is_query: bool = False) -> DataFrame:
    """Copy a database table (or the result of in-database SQL) into a Parquet layer table.

    The target is replaced whole.  Returns the written table as read back.
    """
    scan = jdbc_query_scan if is_query else jdbc_table_scan
    scan(spark, url, source, options, partition_column, num_partitions).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
