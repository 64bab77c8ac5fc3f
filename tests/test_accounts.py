"""Bills over time, customer groups and cohorts, calls at once, restored layers and CSV deliveries, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from billwise.operators.components import connected_components
from billwise.plans import  layers, reports
from tests.conftest import d, money, ts, write_tables


def _subscribers(*contacts):
    return [{"customer_id": i, "first_name": "X", "last_name": "Y", "gender": "female", "email": email, "msisdn": phone}
            for i, email, phone in contacts]


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "src bigint, dst bigint")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]


def test_payments_settle_the_oldest_bills_first(spark, tmp_path):
    charge = lambda i, sub, at: {"charge_id_pk": i, "product_instance_id_fk": sub, "date_charge": ts(at), "received_at": ts("2021-09-01")}
    pay = lambda i, customer, amount: {"payment_id_pk": i, "customer_id_fk": customer, "amount": money(amount), "received_at": ts("2021-09-01")}
    root = write_tables(spark, tmp_path, {
        "subscriber": _subscribers((1, None, None), (2, None, None), (3, None, None)),
        "product": [{"product_id": 1, "product_name": "A", "price": money("10.0000")}],
        "product_instance": [{"product_instance_id_pk": i, "customer_id_fk": i, "product_id_fk": 1} for i in (1, 2, 3)],
        "charge": [charge(1, 1, "2021-03-05"), charge(2, 1, "2021-01-05"), charge(3, 1, "2021-02-05"), charge(4, 2, "2021-01-01"), charge(5, 3, "2021-01-01")],
        "payment": [pay(1, 1, "6.0000"), pay(2, 1, "8.0000"), pay(3, 2, "-5.0000"), pay(4, 3, "10.0000")]})
    rows = {(r.customer_id, r.month): r.open_amount for r in reports.unpaid_bills(spark, root).collect()}
    assert rows == {(1, d("2021-02-01")): money("6.0000"), (1, d("2021-03-01")): money("10.0000"), (2, d("2021-01-01")): money("10.0000")}


def test_bills_at_the_prices_of_their_time(spark, tmp_path):
    upload = lambda at, product, price: {"product_id": product, "product_name": "A", "price": money(price), "date_of_upload": ts(at)}
    times = ["2020-05-01", "2021-02-01T11:59:59", "2021-02-01T12:00", "2021-03-01T08:00", "2021-04-01"]
    root = write_tables(spark, tmp_path, {
        "subscriber": _subscribers((1, None, None)),
        "product": [{"product_id": 1, "product_name": "A", "price": money("9.0000")}],
        "product_instance": [{"product_instance_id_pk": 1, "customer_id_fk": 1, "product_id_fk": 1}],
        # Two uploads on one day; the third does not list product 1; the first is repeated.
        "product_snapshot": [upload("2021-02-01T09:00", 1, "1.0000"), upload("2021-02-01T09:00", 1, "1.0000"),
                             upload("2021-02-01T12:00", 1, "2.0000"), upload("2021-03-01T07:00", 2, "5.0000"), upload("2021-03-20", 1, "4.0000")],
        "charge": [{"charge_id_pk": i, "product_instance_id_fk": 1, "date_charge": ts(at), "received_at": ts("2021-09-01")} for i, at in enumerate(times)]})
    rows = {r.month.isoformat()[:7]: (r.total_now, r.total_then, r.difference) for r in reports.rebill_historic_prices(spark, root).collect()}
    assert {m: tuple(map(int, v)) for m, v in rows.items()} == {
        "2020-05": (9, 1, 8), "2021-02": (18, 3, 15), "2021-03": (9, 0, 9), "2021-04": (9, 4, 5)}


def test_bills_at_old_prices_are_worked_out_in_small_tasks(spark, tmp_path, monkeypatch):
    size, seen, store = "spark.sql.adaptive.advisoryPartitionSizeInBytes", [], reports.stored
    before = spark.conf.get(size)
    monkeypatch.setattr(reports, "stored", lambda df, path: (seen.append(spark.conf.get(size)), store(df, path))[1])
    bills = reports.rebill_historic_prices(spark, write_tables(spark, tmp_path, {}))
    assert seen == ["16m"] and spark.conf.get(size) == before
    assert "Join" not in bills._jdf.queryExecution().optimizedPlan().toString()


def test_calls_in_progress_at_once(spark, tmp_path):
    call = lambda i, sub, at, seconds: {"event_id_pk": i, "product_instance_id_fk": sub, "event_type": "call", "duration": seconds,
                                        "date_costed_event": ts(at), "received_at": ts("2021-09-01")}
    root = write_tables(spark, tmp_path, {"costed_event": [
        call(1, 1, "2021-01-01T23:50", 1200), call(2, 1, "2021-01-01T23:55", 86400 * 2), call(3, 1, "2021-01-03T00:00", 60),  # past midnight
        call(4, 1, "2021-01-03T00:01", 60), call(5, 2, "2021-01-01T10:00", 60), call(6, 2, "2021-01-01T10:01", 60),  # one after the other
        call(7, 3, "2021-01-01T10:00", 60), call(8, 3, "2021-01-01T10:00", 60), call(8, 3, "2021-01-01T10:00", 60), call(9, 3, "2021-01-01T10:00", 0)]})
    rows = {tuple(r) for r in reports.peak_simultaneous_calls(spark, root).collect()}
    assert rows == {(1, 2, ts("2021-01-01T23:55")), (3, 2, ts("2021-01-01T10:00"))}


def test_restore_takes_the_newest_snapshot_in_time(spark, tmp_path):
    row = lambda at, name: {"product_id": 1, "product_name": name, "date_of_upload": ts(at)}
    root = write_tables(spark, tmp_path / "tables", {
        "product_snapshot": [row("2021-12-01", "old"), row("2021-12-14", "new"), row("2021-12-14", "new"), row("2021-12-16", "late")],
        "subscriber_snapshot": [{"customer_id": 1, "age": 1980, "date_of_upload": ts("2021-12-20")}]})
    clean = str(tmp_path / "clean")
    spark.createDataFrame([(7,)], "customer_id bigint").write.parquet(f"{clean}/subscriber")
    for _ in range(2):
        report = {r.table_name: (r.date_of_upload, r.restored_rows) for r in layers.clean_layer_restore(spark, root, clean_root=clean).collect()}
        assert report["product"] == (ts("2021-12-14"), 1) and report["subscriber"] == report["charge"] == (None, 0)
    assert [r.product_name for r in spark.read.parquet(f"{clean}/product").collect()] == ["new"]
    assert [r.customer_id for r in spark.read.parquet(f"{clean}/subscriber").collect()] == [7]
    layers.clean_layer_restore(spark, root, dt.datetime(2022, 1, 1), clean)
    assert [r.age for r in spark.read.parquet(f"{clean}/subscriber").collect()] == ["1980"]


def test_items_that_arrive_at_the_close_are_in_time(spark, tmp_path):
    charge = lambda i, at, received: {"charge_id_pk": i, "product_instance_id_fk": 1, "date_charge": ts(at), "received_at": ts(received)}
    root = write_tables(spark, tmp_path, {
        "subscriber": _subscribers((1, None, None)), "product": [{"product_id": 1, "product_name": "A", "price": money("3.0000")}],
        "product_instance": [{"product_instance_id_pk": 1, "customer_id_fk": 1, "product_id_fk": 1}],
        "charge": [charge(1, "2021-01-31T23:00", "2021-02-01"), charge(2, "2021-01-05", "2021-02-01T00:00:01"),
                   charge(1, "2021-01-31T23:00", "2021-03-01"), charge(3, "2021-02-05", "2021-02-06")]})
    late = lambda days: [tuple(r) for r in reports.late_billing_adjustments(spark, root, days).collect()]
    assert late(0) == [(1, d("2021-01-01"), 1, money("3.0000"), money("3.0000"))] and late(1) == []


def test_tariffs_without_a_needed_rate_are_out(spark, tmp_path):
    tariff = lambda i, price, call, kind="Tariff": {"product_id": i, "product_name": "T", "product_type": kind, "price": price and money(price),
                                                    "cost_for_call": call and money(call)}
    call = lambda i, sub, at: {"event_id_pk": i, "product_instance_id_fk": sub, "event_type": "call", "duration": 59,
                               "date_costed_event": ts(at), "received_at": ts("2021-09-01")}
    root = write_tables(spark, tmp_path, {
        "product": [tariff(1, "10.0000", "1.0000"), tariff(2, "1.0000", None), tariff(4, "5.0000", "2.0000"), tariff(3, "5.0000", "2.0000"),
                    tariff(5, None, "0.0000"), tariff(6, "0.0000", "0.0000", "addon")],
        "product_instance": [{"product_instance_id_pk": i, "customer_id_fk": 1, "product_id_fk": i} for i in (1, 2, 6)],
        "costed_event": [call(1, 1, "2021-01-01"), call(2, 1, "2021-02-01"), call(3, 2, "2021-01-01"), call(4, 6, "2021-01-01")]})
    rows = sorted(tuple(r) for r in reports.tariff_advice(spark, root).collect())
    assert rows == [(1, 2, 1, money("22.0000"), 3, money("14.0000")), (2, 1, 2, None, 3, money("7.0000"))]
