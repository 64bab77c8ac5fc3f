"""Physical plans keep the properties the jobs rely on at scale.

Scans read only the columns a job uses and take its filters; the hourly
loads probe the stored table with the batch's keys instead of shuffling it;
no job falls back to a nested-loop or cartesian join or to Python
evaluation.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from billwise.catalog import JOBS
from billwise.operators import increments as inc
from billwise.plans import dashboard
from billwise.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[str]:
    return re.findall(rf"{table}\.parquet\].*?ReadSchema: (struct<[^\n]*)", plan)


def test_usage_scan_reads_only_used_columns(spark, data_dir):
    plan = _plan(JOBS["rate_usage"](spark, f"{data_dir}/sf0.001"))
    schemas = _read_schemas(plan, "costed_event")
    assert schemas, plan
    for s in schemas:
        assert "calling_msisdn" not in s and "called_msisdn" not in s and "roaming" not in s, s


def test_stored_ids_are_probed_not_shuffled(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    stored = t.costed_event.drop("received_at").withColumn(inc.BATCH, F.lit(0))
    stored.write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    batch = t.costed_event.where("received_at >= '2022-01-01'")
    fresh = inc.new_arrivals(batch, "event_id_pk", stored, 1)
    fresh.count()
    plan = _plan(fresh)
    # The stored table is read as its id column (and batch) only, on the probe side of a semi join.
    assert re.search(r"LeftSemi", plan), plan
    stored_scans = re.findall(r"FileScan parquet \[([^\]]*load_batch[^\]]*)\]", plan)
    assert stored_scans, plan
    for columns in stored_scans:
        assert [c.split("#")[0] for c in columns.split(",")] == ["event_id_pk", "load_batch"], columns


@pytest.mark.parametrize("name", [
    "dashboard_mart", "rate_usage", "price_charges", "charge_counter", "customer_totals",
    "customer_monthly_bill", "check_foreign_keys", "check_primary_key", "check_exclusive_overlap",
    "tariff_coverage_gaps", "tariff_chains", "snapshot_changes",
    "order_by_event_time", "assign_conditional", "sample_two_stage",
])
def test_no_nested_loops_or_python(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_hot_subscriptions_are_split_in_any_session(spark, data_dir, tmp_path, monkeypatch):
    name, seen = "spark.sql.adaptive.forceOptimizeSkewedJoin", []
    write = dashboard.overwrite_sink
    monkeypatch.setattr(dashboard, "overwrite_sink", lambda rows, target: (seen.append(spark.conf.get(name)), write(rows, target)))
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        dashboard.dashboard_mart(spark, f"{data_dir}/sf0.001", str(tmp_path / "mart"))
        assert seen == ["true"] and spark.conf.get(name) == "false"
    finally:
        spark.conf.set(name, before)
