"""One clean layer through bootstrap, loads, file ingest and restore."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from billwise import schemas
from billwise.operators import increments as inc
from billwise.plans import lifecycle, loads
from tests.conftest import bag


def _ids(spark, layer):
    found = {}
    for name in schemas.CLEAN_TABLES:
        rows = [r[0] for r in inc.clean_table(spark, f"{layer}/clean", name).select(schemas.KEYS[name]).collect()]
        assert len(rows) == len(set(rows)), name
        found[name] = set(rows)
    return found


def test_lifecycle_stages_can_be_repeated(spark, data_dir, tmp_path):
    root, layer = f"{data_dir}/sf0.001", str(tmp_path / "layer")
    once = lifecycle.clean_layer_lifecycle(spark, root, layer_root=layer).collect()
    grown = {r.table_name: (r.bootstrapped_rows, r.appended_rows) for r in once}
    assert all(grown[name][0] and grown[name][1] for name in ("subscriber", *schemas.FACT_TABLES)) and grown["product"][1] == 0
    assert bag(lifecycle.clean_layer_lifecycle(spark, root, layer_root=layer).collect()) == bag(once)
    usage = inc.clean_table(spark, f"{layer}/clean", "costed_event")
    assert {r.table_name: r.amount for r in once}["costed_event"] == usage.agg(F.sum("cost")).first()[0]


def test_small_batches_skip_stored_row_groups(spark, tmp_path):
    stored = spark.range(100_000).select(F.col("id").alias("event_id_pk"), F.lit("load-1").alias(inc.BATCH))
    stored.repartitionByRange(20, "event_id_pk").write.parquet(str(tmp_path / "stored"))
    batch = spark.createDataFrame([(99_990, dt.datetime(2021, 1, 1)), (100_005, dt.datetime(2021, 1, 1))], "event_id_pk long, received_at timestamp_ntz")
    old = inc.in_key_range(spark.read.parquet(str(tmp_path / "stored")), "event_id_pk", batch)
    assert old.count() == 10
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then has the scan itself, with its measures
    try:
        plan = old.select("*")._jdf
        plan.collectToPython()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    leaves = plan.queryExecution().executedPlan().collectLeaves()
    read = [leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size())]
    assert max(read) <= 10_000  # of 100,000
    assert {r.event_id_pk for r in inc.new_arrivals(batch, "event_id_pk", spark.read.parquet(str(tmp_path / "stored")), "load-2").collect()} == {100_005}


def test_quarantined_rows_are_released_once(spark, data_dir, tmp_path):
    layer = str(tmp_path / "layer")
    tried = lifecycle.quarantine_replay(spark, f"{data_dir}/sf0.01", layer).collect()
    released = {name: {r.row_key for r in tried if r.released and r.table_name == name} for name in schemas.CLEAN_TABLES}
    stored = _ids(spark, layer)
    assert released["product_instance"] and all(released[name] <= stored[name] for name in released)
    waiting = {(r.table_name, r.row_key) for r in tried if not r.released}
    again = lifecycle.replay_quarantine(spark, layer).collect()
    assert {(r.table_name, r.row_key) for r in again} == waiting and not any(r.released for r in again)
    assert _ids(spark, layer) == stored
    charges = inc.clean_table(spark, f"{layer}/clean", "charge").groupBy("product_instance_id_fk").agg(
        F.count("*").alias("n"), F.max("charge_counter").alias("last"), F.count_distinct("charge_counter").alias("numbers"))
    assert charges.where("n <> last OR n <> numbers").isEmpty()
