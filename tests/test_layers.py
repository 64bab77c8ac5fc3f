"""Snapshots, the clean-layer bootstrap and the hourly loads are safe to retry."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billwise import schemas
from billwise.catalog import JOBS
from billwise.functions.billing import whole_number
from billwise.operators import layers as ops
from billwise.plans import layers, loads
from billwise.plans import dashboard as dash
from billwise.plans.dashboard import _dashboard_inputs, latest_snapshot_customers
from billwise.sources.tables import Tables
from tests.conftest import bag, d, money, ts, write_tables

AT = ts("2021-01-01 00:00:00")
PEOPLE = [  # invented customers
    {"customer_id": 1, "first_name": "Ann", "last_name": "Ray", "gender": "female", "age": " 1990",
     "data_of_birth": d("1990-05-01")},
    {"customer_id": 2, "first_name": "Bo", "last_name": "Ng", "gender": "male", "age": "19x0"},
]


def test_snapshot_append_retry_and_history(spark, tmp_path):
    root = write_tables(spark, tmp_path / "in", {"subscriber": PEOPLE + [PEOPLE[0]]})
    raw = str(tmp_path / "raw")
    first = dt.datetime(2021, 5, 1, 8, 0, 0, 123456)
    out1 = {r.table_name: r.rows_written for r in layers.raw_snapshot_append(spark, root, first, raw).collect()}
    layers.raw_snapshot_append(spark, root, first, raw).collect()          # retry: same stamp
    layers.raw_snapshot_append(spark, root, dt.datetime(2021, 5, 8), raw).collect()
    assert out1["subscriber"] == 2
    snap = spark.read.schema(schemas.SUBSCRIBER_SNAPSHOT).parquet(f"{raw}/subscriber")
    per_stamp = {r[0]: r[1] for r in snap.groupBy("date_of_upload").count().collect()}
    assert per_stamp == {dt.datetime(2021, 5, 1, 8, 0, 0): 2, dt.datetime(2021, 5, 8): 2}
    ages = {r.customer_id: r.age for r in snap.collect()}
    assert ages == {1: 1990, 2: None}


def test_snapshot_changes_and_history(spark):
    rows = [
        (1, "a@x", "active", dt.datetime(2021, 1, 1)), (2, "b@x", "active", dt.datetime(2021, 1, 1)),
        (1, "a@x", "active", dt.datetime(2021, 1, 8)), (2, "b@y", "active", dt.datetime(2021, 1, 8)),
        (3, "c@x", "active", dt.datetime(2021, 1, 8)),
        (1, "a@x", "active", dt.datetime(2021, 1, 15)), (3, "c@x", "inactive", dt.datetime(2021, 1, 15)),
        (3, "c@x", "inactive", dt.datetime(2021, 1, 15)),
    ]
    raw = spark.createDataFrame(rows, "customer_id long, email string, status string, "
                                      "date_of_upload timestamp_ntz").withColumn("termination_date",
                                                                                F.lit(None).cast("date"))
    changes = {r.customer_id: (r.change_type, list(r.changed_columns)) for r in ops.snapshot_changes(raw).collect()}
    assert changes == {2: ("removed", []), 3: ("changed", ["status"])}
    hist = sorted((r.customer_id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.email, r.status)
                  for r in ops.snapshot_history(raw).collect())
    assert hist == [(1, 1, None, "a@x", "active"), (2, 1, 8, "b@x", "active"), (2, 8, 15, "b@y", "active"),
                    (3, 8, 15, "c@x", "active"), (3, 15, None, "c@x", "inactive")]


def test_dashboard_from_raw_equals_clean_after_snapshots(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    t = Tables(spark, src)
    raw = str(tmp_path / "raw")
    layers.raw_snapshot_append(spark, src, dt.datetime(2021, 1, 1), raw).collect()
    layers.raw_snapshot_append(spark, src, dt.datetime(2021, 2, 1), raw).collect()
    snap = spark.read.schema(schemas.SUBSCRIBER_SNAPSHOT).parquet(f"{raw}/subscriber")
    from_raw = _dashboard_inputs(t, latest_snapshot_customers(snap))
    clean = _dashboard_inputs(t, t.subscriber.withColumn(
        "age", whole_number(F.col("age"), "int").cast("string")))
    assert bag(from_raw.collect()) == bag(clean.collect())


def test_bootstrap_loads_parents_first_and_skips_filled_tables(spark, tmp_path):
    tables = {
        "product": [{"product_id": 1, "product_name": "Plan", "product_category": "All-in", "product_type": "Tariff",
                     "recurrent": "regularly", "price": money("9"), "cost_for_call": money("0.1")}],
        "subscriber": PEOPLE + [dict(PEOPLE[1], first_name="Other")],     # customer 2 conflicts
        "product_instance": [{"product_instance_id_pk": 10, "customer_id_fk": 1, "product_id_fk": 1},
                             {"product_instance_id_pk": 11, "customer_id_fk": 2, "product_id_fk": 1}],
        "costed_event": [{"event_id_pk": 1, "product_instance_id_fk": 10, "event_type": "call", "duration": 61,
                          "received_at": AT},
                         {"event_id_pk": 1, "product_instance_id_fk": 10, "event_type": "call", "duration": 61,
                          "received_at": ts("2021-01-02 00:00:00")},
                         {"event_id_pk": 2, "product_instance_id_fk": 11, "received_at": AT}],
        "charge": [{"charge_id_pk": 5, "product_instance_id_fk": 10, "received_at": AT},
                   {"charge_id_pk": 3, "product_instance_id_fk": 10, "received_at": AT}],
    }
    root = write_tables(spark, tmp_path / "in", tables)
    layer = str(tmp_path / "layer")
    first = {r.table_name: (r.loaded_rows, r.rejected_rows, r.skipped)
             for r in layers.clean_layer_bootstrap(spark, root, layer).collect()}
    assert first == {"product": (1, 0, False), "subscriber": (1, 2, False), "product_instance": (1, 1, False),
                     "costed_event": (1, 1, False), "charge": (2, 0, False), "payment": (0, 0, False)}
    ev = spark.read.parquet(f"{layer}/clean/costed_event").first()
    assert ev.cost == money("0.2")
    counters = {r.charge_id_pk: r.charge_counter for r in spark.read.parquet(f"{layer}/clean/charge").collect()}
    assert counters == {3: 1, 5: 2}
    again = {r.table_name: r.skipped for r in layers.clean_layer_bootstrap(spark, root, layer).collect()}
    assert again == {n: n != "payment" for n in schemas.CLEAN_TABLES}


def test_increment_replay_adds_nothing(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    t = Tables(spark, src)
    layer = str(tmp_path / "layer")
    once = loads.usage_increment_load(spark, src, layer_root=layer)
    n = once.count()
    # Replaying the second increment rewrites its own partition only.
    batches = loads._batches(t.costed_event, loads.DEFAULT_BATCH_EDGES)
    loads.load_usage_batch(spark, batches[1], 1, t.product_instance, t.product,
                           f"{layer}/clean/costed_event", f"{layer}/quarantine/costed_event")
    after = loads.stored_usage(spark, f"{layer}/clean/costed_event")
    assert after.count() == n == after.select("event_id_pk").distinct().count()


def test_late_charge_renumbers_its_subscription(spark, tmp_path):
    charges = [{"charge_id_pk": 20, "product_instance_id_fk": 1, "received_at": ts("2020-06-01 00:00:00")},
               {"charge_id_pk": 30, "product_instance_id_fk": 1, "received_at": ts("2020-07-01 00:00:00")},
               {"charge_id_pk": 10, "product_instance_id_fk": 1, "received_at": ts("2021-08-01 00:00:00")}]
    root = write_tables(spark, tmp_path / "in", {
        "charge": charges, "product_instance": [{"product_instance_id_pk": 1, "customer_id_fk": 1,
                                                 "product_id_fk": 1}]})
    out = {r.charge_id_pk: r.charge_counter for r in JOBS["charge_increment_load"](spark, root).collect()}
    assert out == {10: 1, 20: 2, 30: 3}


def test_create_only_refuses_an_existing_target(spark, data_dir, tmp_path):
    target = str(tmp_path / "product_copy")
    assert layers.create_only_copy(spark, f"{data_dir}/sf0.001", target).count() > 0
    with pytest.raises(Exception):
        layers.create_only_copy(spark, f"{data_dir}/sf0.001", target)
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{data_dir}/sf0.001/product.parquet").count()


def test_ensure_tables_creates_typed_empty_tables_once(spark, tmp_path):
    clean = str(tmp_path / "clean")
    assert sorted(layers.ensure_tables(spark, clean)) == sorted(schemas.CLEAN_TABLES)
    assert layers.ensure_tables(spark, clean) == []
    for name in schemas.CLEAN_TABLES:
        table = spark.read.parquet(f"{clean}/{name}")
        assert table.isEmpty() and table.schema == schemas.CLEAN[name], name


def test_dashboard_from_raw_layer_takes_each_tables_newest_snapshot(spark, tmp_path):
    def tables(price, extra_event):                  # invented catalogue, customers and facts
        return {
            "product": [{"product_id": 1, "product_name": "Plan", "product_category": "All-in",
                         "product_type": "Tariff", "recurrent": "regularly", "price": money(price),
                         "allowance_data": "1GB"}],
            "subscriber": PEOPLE,
            "product_instance": [{"product_instance_id_pk": 10, "customer_id_fk": 1, "product_id_fk": 1},
                                 {"product_instance_id_pk": 11, "customer_id_fk": 2, "product_id_fk": 1}],
            "costed_event": [{"event_id_pk": 1, "product_instance_id_fk": 10, "event_type": "call",
                              "date_costed_event": ts("2021-02-01 10:00:00"), "received_at": AT}]
                            + ([{"event_id_pk": 2, "product_instance_id_fk": 10, "event_type": "sms",
                                 "date_costed_event": ts("2021-02-02 10:00:00"), "received_at": AT}]
                               if extra_event else []),
            "charge": [{"charge_id_pk": 5, "product_instance_id_fk": 10, "date_charge": ts("2021-02-01 00:00:00"),
                        "received_at": AT},
                       {"charge_id_pk": 6, "product_instance_id_fk": 11, "date_charge": ts("2021-02-03 00:00:00"),
                        "received_at": AT}],
        }

    raw = str(tmp_path / "raw")
    old = write_tables(spark, tmp_path / "old", tables("9", False))
    new = write_tables(spark, tmp_path / "new", tables("12", True))
    layers.raw_snapshot_append(spark, old, dt.datetime(2021, 3, 1), raw).collect()
    layers.raw_snapshot_append(spark, new, dt.datetime(2021, 3, 8), raw).collect()
    got = dash.dashboard_from_raw_layer(spark, raw, str(tmp_path / "mart"))
    t = Tables(spark, new)
    expected = dash._dashboard_inputs(t, t.subscriber.withColumn(
        "age", whole_number(F.col("age"), "int").cast("string")))
    assert got.columns == dash.DASHBOARD_COLUMNS
    assert bag(got.collect()) == bag(expected.collect())
    assert got.count() == 3                           # two events x one charge, plus a charge without usage
