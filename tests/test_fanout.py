"""A join with many rows on both sides of one key is whole and spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwise.operators.fanout import join_in_cells, pair_counts
from billwise.operators.increments import split_orphans
from billwise.plans import dashboard
from billwise.sources.scratch import setting
from billwise.sources.tables import Tables
from tests.conftest import write_tables


def test_hot_pairs_are_spread_by_output(spark):
    key = F.when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id"))
    events = spark.range(10_000).select(F.col("id").alias("event"), key.alias("sub"))
    charges = spark.range(1_000).select(F.col("id").alias("charge"), key.alias("of"))
    charges = charges.unionByName(spark.createDataFrame([(5000, None)], "charge long, of long"))
    with setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"):
        joined = join_in_cells(events, "sub", "event", charges, "of", "charge", pair_counts(events, "sub", charges, "of"))
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert joined.columns == ["event", "sub", "charge", "of"]
    assert sum(tasks) == 9000 * 900 + 100 and len(tasks) > 8 and max(tasks) < sum(tasks) / 4
    assert joined.select("event", "charge").distinct().count() == sum(tasks)


def test_result_does_not_depend_on_the_counts(spark):
    rows = spark.createDataFrame([(i, i % 3) for i in range(60)], "id long, k long")
    other = rows.select(F.col("id").alias("other"), F.col("k").alias("ok"))
    nothing = spark.createDataFrame([], "key long, left_rows long, right_rows long")
    wrong = spark.createDataFrame([(0, 7, 1), (2, 1, 90)], "key long, left_rows long, right_rows long")
    for counts in (nothing, wrong):
        joined = join_in_cells(rows, "k", "id", other, "ok", "other", counts, side=4).collect()
        assert len(joined) == len(set(joined)) == 3 * 20 * 20


def test_usage_is_not_gathered_by_subscription_before_it_is_spread(spark, tmp_path, monkeypatch):
    seen, join = [], dashboard.join_in_cells
    monkeypatch.setattr(dashboard, "join_in_cells", lambda *args: (seen.append(args[3]), join(*args))[1])
    t = Tables(spark, write_tables(spark, tmp_path, {}))
    dashboard.dashboard(t.subscriber, t.product_instance, t.product, t.costed_event, t.charge)
    assert "event_date" in seen[0].columns and "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_rows_of_a_busy_parent_are_not_gathered_to_find_orphans(spark):
    parent = F.when(F.col("id") % 10 < 9, F.lit(1)).when(F.col("id") % 100 == 9, F.lit(None)).otherwise(F.col("id"))
    rows = spark.range(0, 100_000, numPartitions=8).select("id", parent.alias("parent"))
    parents = spark.range(1, 99_999).select(F.col("id").alias("key"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20000"):
        known, orphans = split_orphans(rows, "parent", parents, "key")
        tasks = [r["count"] for r in known.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 98_999 and max(tasks) < sum(tasks) / 4
    assert orphans.count() == 1_001 and orphans.where("parent IS NOT NULL").collect() == [(99_999, 99_999)]
