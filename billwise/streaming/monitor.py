"""Arrival monitoring of the three hourly fact feeds, kept current as batches land.

One row per feed and arrival hour: ``rows_arrived`` counts every arriving row (repeats included) and ``new_ids`` counts ids
whose earliest arrival falls in that hour.

``rows_arrived`` is a streaming aggregation.  Its state, one count an hour, lives in the checkpoint, and each micro-batch puts
out the counts that it changed.  ``new_ids`` needs every id ever seen, which is too much for a state store: a second stream
keeps them in a table, one ``load_batch`` partition a micro-batch, and looks up only the range of ids that a batch has.
Both streams write whole partitions, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from billwise import schemas
from billwise.operators import increments as inc
from billwise.session import run_folder
from billwise.streaming.feeds import run_stream, table_stream

# Each fact feed with its id column.
FEEDS = (("costed_event", "event_id_pk"), ("charge", "charge_id_pk"), ("payment", "payment_id_pk"))

_HOUR = [T.StructField("table_name", T.StringType()), T.StructField("arrival_hour", T.TimestampNTZType())]
_ROWS = T.StructType([*_HOUR, T.StructField("rows_arrived", T.LongType())])
_NEW = T.StructType([*_HOUR, T.StructField("new_ids", T.LongType())])
_SEEN = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType())])


def feed_arrivals(feed: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, id, received_at) of one feed, the shape the monitor aggregates."""
    return feed.select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                       F.col(schemas.ARRIVAL).alias("received_at"))


def _hour(stamp: str) -> F.Column:
    """The stamp's hour, free of the session's time zone and its clock changes."""
    return F.to_date(stamp).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(stamp))


def rows_by_hour(arrivals: DataFrame) -> DataFrame:
    """Rows per feed and arrival hour, of a table or of everything that a stream has brought so far."""
    return arrivals.groupBy("table_name", _hour("received_at").alias("arrival_hour")).agg(F.count(F.lit(1)).alias("rows_arrived"))


def record_new_ids(spark: SparkSession, batch: DataFrame, batch_id: str, layer_root: str) -> None:
    """Count the ids that no other batch has brought by the hour of their earliest arrival, and remember them."""
    seen_path = f"{layer_root}/seen_ids"
    firsts = batch.where("id IS NOT NULL").groupBy("table_name", "id").agg(F.min("received_at").alias("first_at"))
    seen = inc.in_key_range(inc.read_stored(spark, seen_path, _SEEN).where(~inc.of_batch(batch_id)), "id", batch)
    # Probe the ids ever seen with the batch's own, so that only the small side moves.
    known = seen.select("table_name", "id").join(batch.select("table_name", "id"), ["table_name", "id"], "left_semi")
    firsts = firsts.join(known, ["table_name", "id"], "left_anti").persist()
    try:
        inc.write_batch(firsts.groupBy("table_name", _hour("first_at").alias("arrival_hour")).agg(F.count(F.lit(1)).alias("new_ids")),
                        f"{layer_root}/new_ids", batch_id)
        inc.write_batch(firsts.select("table_name", "id"), seen_path, batch_id)
    finally:
        firsts.unpersist()


def stream_arrival_counts(spark: SparkSession, feeds: dict[str, DataFrame], layer_root: str,
                          processing_time: str | None = None) -> list[StreamingQuery]:
    """Monitor the given feed streams (table name -> stream) under ``layer_root``; ``arrival_counts`` reads the result."""
    keys = dict(FEEDS)
    arrivals = reduce(DataFrame.unionByName, [feed_arrivals(stream, name, keys[name]) for name, stream in feeds.items()])

    def keep_rows(changed: DataFrame, batch_id: int) -> None:
        inc.write_batch(changed, f"{layer_root}/arrived_rows", f"stream-{batch_id}")

    def keep_ids(batch: DataFrame, batch_id: int) -> None:
        record_new_ids(spark, batch, f"stream-{batch_id}", layer_root)
    return [run_stream(rows_by_hour(arrivals), keep_rows, f"{layer_root}/checkpoints/arrived_rows", "arrived_rows", processing_time, "update"),
            run_stream(arrivals, keep_ids, f"{layer_root}/checkpoints/new_ids", "new_ids", processing_time)]


def arrival_counts(spark: SparkSession, layer_root: str) -> DataFrame:
    """The monitoring table: rows and new ids per feed and arrival hour.

    The row counts that a micro-batch puts out are totals so far, so the largest is the newest.
    """
    hour = ["table_name", "arrival_hour"]
    rows = inc.read_stored(spark, f"{layer_root}/arrived_rows", _ROWS).groupBy(*hour).agg(F.max("rows_arrived").alias("rows_arrived"))
    new = inc.read_stored(spark, f"{layer_root}/new_ids", _NEW).groupBy(*hour).agg(F.sum("new_ids").alias("new_ids"))
    return rows.join(new, hour, "left").select(*hour, "rows_arrived", F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"))


def arrival_counts_stream(spark: SparkSession, tables_root: str, layer_root: str | None = None) -> DataFrame:
    """Stream the three fact feeds through the arrival monitor; return the monitoring table."""
    root = layer_root or run_folder(spark, "arrival_counts_stream")
    stream_arrival_counts(spark, {name: table_stream(spark, tables_root, name) for name, _ in FEEDS}, root)
    return arrival_counts(spark, root)


ARRIVAL_COUNTS_STREAM_SQL = """
WITH feeds AS (
  SELECT 'costed_event' AS table_name, event_id_pk AS id, received_at FROM costed_event
  UNION ALL SELECT 'charge', charge_id_pk, received_at FROM charge
  UNION ALL SELECT 'payment', payment_id_pk, received_at FROM payment),
arrived AS (
  SELECT table_name, date_trunc('hour', received_at) AS arrival_hour, count(*) AS rows_arrived
  FROM feeds GROUP BY 1, 2),
firsts AS (
  SELECT table_name, date_trunc('hour', min(received_at)) AS arrival_hour
  FROM feeds WHERE id IS NOT NULL GROUP BY table_name, id),
fresh AS (SELECT table_name, arrival_hour, count(*) AS new_ids FROM firsts GROUP BY 1, 2)
SELECT a.table_name, a.arrival_hour, a.rows_arrived, coalesce(f.new_ids, 0) AS new_ids
FROM arrived a LEFT JOIN fresh f USING (table_name, arrival_hour)"""
