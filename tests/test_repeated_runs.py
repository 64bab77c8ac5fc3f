"""Tables stored as folders, second runs, and sessions with other settings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from billwise import schemas
from billwise.plans import billing, layers, loads, reports
from billwise.session import checkpoint_root
from billwise.sources import files
from billwise.streaming import monitor
from tests.conftest import d, money, ts, write_tables

# Made-up rows: subscription 1 has calls of 59 and 60 seconds and a re-delivered message; subscription 2's
# product has no rate for messages; subscription 9 is unknown.
TABLES = {
    "product": [{"product_id": 1, "product_name": "A", "product_type": "Tariff", "recurrent": "regularly", "product_category": "All-in",
                 "cost_for_call": money("0.1000"), "cost_for_sms": money("0.0500"), "price": money("10.0000")},
                {"product_id": 2, "product_name": "B", "product_type": "Tariff", "recurrent": "just once", "product_category": "All-in",
                 "cost_for_call": money("1.0000"), "price": money("3.0000")}],
    "subscriber": [{"customer_id": i, "first_name": "X", "last_name": "Y", "gender": "female"} for i in (1, 2)],
    "product_instance": [{"product_instance_id_pk": i, "customer_id_fk": i, "product_id_fk": i, "activation_date": d("2021-01-01")} for i in (1, 2)],
    "costed_event": [
        {"event_id_pk": 1, "product_instance_id_fk": 1, "event_type": "call", "duration": 59, "date_costed_event": ts("2021-03-01"), "received_at": ts("2021-03-14T02:30")},
        {"event_id_pk": 2, "product_instance_id_fk": 1, "event_type": "call", "duration": 60, "date_costed_event": ts("2021-03-02"), "received_at": ts("2021-03-14T02:40")},
        {"event_id_pk": 3, "product_instance_id_fk": 1, "event_type": "sms", "number_of_sms": 2, "date_costed_event": ts("2021-04-02"), "received_at": ts("2021-04-03")},
        {"event_id_pk": 3, "product_instance_id_fk": 1, "event_type": "sms", "number_of_sms": 2, "date_costed_event": ts("2021-04-02"), "received_at": ts("2021-04-09")},
        {"event_id_pk": 4, "product_instance_id_fk": 2, "event_type": "sms", "number_of_sms": 5, "date_costed_event": ts("2021-04-02"), "received_at": ts("2021-04-03")},
        {"event_id_pk": 5, "product_instance_id_fk": 9, "event_type": "call", "duration": 10, "date_costed_event": ts("2021-04-02"), "received_at": ts("2021-04-03")}],
    "charge": [{"charge_id_pk": 1, "product_instance_id_fk": 1, "date_charge": ts("2021-03-31"), "received_at": ts("2021-04-01")}],
    "payment": [{"payment_id_pk": 1, "customer_id_fk": 1, "payment_method": "card", "date_payment": ts("2021-04-01"), "received_at": ts("2021-04-01")}],
    "sms_message": [{"event_id_pk": 3, "message_text": "é" * 300}, {"event_id_pk": 4, "message_text": None}, {"event_id_pk": 77, "message_text": "x"}],
}


def test_money_reports_against_hand_worked_rows(spark, tmp_path):
    root = write_tables(spark, tmp_path, TABLES)
    totals = {r.customer_id: r for r in reports.customer_totals(spark, root).collect()}
    assert (totals[1].events, totals[1].usage_cost, totals[1].charge_cost) == (3, money("0.4000"), money("10.0000"))  # 1 + 2 minutes, 2 messages
    assert (totals[2].events, totals[2].usage_cost, totals[2].charges) == (1, 0, 0)  # no rate for messages
    bill = {(r.customer_id, r.month): r.total_cost for r in reports.customer_monthly_bill(spark, root).collect()}
    assert bill == {(1, d("2021-03-01")): money("10.3000"), (1, d("2021-04-01")): money("0.1000"), (2, d("2021-04-01")): 0}
    assert [r.amount for r in reports.payment_method_mix(spark, root).collect()] == [0]  # only a NULL amount


def test_sms_segments_come_from_the_text(spark, tmp_path):
    root = write_tables(spark, tmp_path, TABLES)
    audit = {r.event_id_pk: (r.segments, r.cost_difference) for r in billing.sms_segment_audit(spark, root).collect()}
    assert audit == {3: (3, money("0.0500")), 4: (None, None)}


def test_arrival_hours_ignore_the_session_time_zone(spark, tmp_path):
    root = write_tables(spark, tmp_path, TABLES)
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")  # has no 02:30 on 2021-03-14
    try:
        hours = [str(r[0]) for r in monitor.arrival_counts_stream(spark, root).where("rows_arrived = 2 AND month(arrival_hour) = 3")
                 .select(F.col("arrival_hour").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == ["2021-03-14 02:00:00"]


def test_snapshots_survive_later_ones_in_a_static_session(spark, tmp_path):
    root, raw = write_tables(spark, tmp_path / "tables", TABLES), str(tmp_path / "raw")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        layers.snapshot_replace(spark, root, ts("2022-01-01"), f"{raw}/subscriber")
        for stamp in ("2022-01-08", "2022-01-15", "2022-01-15"):
            layers.raw_snapshot_append(spark, root, ts(stamp), raw)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    stamps = spark.read.parquet(f"{raw}/subscriber").groupBy("date_of_upload").count().collect()
    assert sorted((str(r[0])[:10], r[1]) for r in stamps) == [("2022-01-01", 2), ("2022-01-08", 2), ("2022-01-15", 2)]


def test_renumbered_batch_is_written_alone_and_once(spark, data_dir, tmp_path):
    for _ in range(2):
        batch = loads.append_increment_ids(spark, f"{data_dir}/sf0.001", target=str(tmp_path / "charge"))
    assert spark.read.parquet(str(tmp_path / "charge")).count() == batch.count() > 0


def test_latest_upload_of_an_empty_table(spark, tmp_path):
    assert layers.latest_upload(spark, write_tables(spark, tmp_path, {})).first().row_count == 0


def test_several_csv_files_and_the_newest_delivery(spark, tmp_path):
    assert checkpoint_root(spark)
    schema = schemas._schema(("id", schemas.T.LongType()), ("name", schemas.T.StringType()))
    for i, folder in enumerate(("a", "b")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.csv").write_text(f"{i},n{i}\n")
    both = files.csv_scan_many(spark, [str(tmp_path / "a"), str(tmp_path / "b")], schema)
    assert sorted(tuple(r) for r in both.collect()) == [(0, "n0"), (1, "n1")]
    for i, folder in enumerate(("c", "d")):
        (tmp_path / "landing" / folder).mkdir(parents=True)
        (tmp_path / "landing" / folder / "y.csv").write_text(f"id,name\n{i},n{i}\n")
    os.utime(tmp_path / "landing" / "d" / "y.csv", (1, 1))
    newest = files.landing_scan(spark, str(tmp_path / "landing"), "y.csv", schema)
    assert [(r.id, r.name) for r in newest.collect()] == [(0, "n0")]
