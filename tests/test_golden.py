"""Hand-built cases for the dashboard join and the billing boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwise.catalog import JOBS
from billwise.functions import billing
from billwise.sources.files import csv_scan
from billwise import schemas
from tests.conftest import d, money, ts, write_tables

# Invented customers, products and ids for the dashboard case.
GOLDEN = {
    "subscriber": [
        {"customer_id": 1, "first_name": "Ana", "last_name": "Lind", "gender": "female"},
        {"customer_id": 2, "first_name": "Ben", "last_name": "Okoro", "gender": "male"},
        {"customer_id": 3, "first_name": "Cy", "last_name": "Park", "gender": "male"},
    ],
    "product": [
        {"product_id": 1, "product_name": "Plan A", "product_category": "All-in", "product_type": "Tariff",
         "recurrent": "regularly", "price": money("10")},
        {"product_id": 2, "product_name": "Pack B", "product_category": "Extras", "product_type": "addon",
         "recurrent": "just once", "price": money("3")},
    ],
    "product_instance": [
        {"product_instance_id_pk": 10, "customer_id_fk": 1, "product_id_fk": 1},
        {"product_instance_id_pk": 11, "customer_id_fk": 1, "product_id_fk": 2},
        {"product_instance_id_pk": 12, "customer_id_fk": 2, "product_id_fk": 1},
        {"product_instance_id_pk": 13, "customer_id_fk": 99, "product_id_fk": 98},
    ],
    "costed_event": [
        {"event_id_pk": e, "product_instance_id_fk": s, "date_costed_event": ts(f"2020-01-0{i + 1} 10:00:00"),
         "event_type": "call", "duration": 30, "received_at": ts("2020-02-01 00:00:00")}
        for i, (e, s) in enumerate([(100, 10), (101, 10), (102, 12), (103, 13), (104, 77)])
    ],
    "charge": [
        {"charge_id_pk": c, "product_instance_id_fk": s, "date_charge": ts(f"2020-03-0{i + 1} 00:00:00"),
         "received_at": ts("2020-04-01 00:00:00")}
        for i, (c, s) in enumerate([(200, 10), (201, 10), (202, 11), (203, 13), (204, 77)])
    ],
}


def test_dashboard_golden_case(spark, tmp_path):
    root = write_tables(spark, tmp_path, GOLDEN)
    rows = JOBS["dashboard_mart"](spark, root).select(
        "charge_date", "event_date", "customer_id", "product_id").collect()
    got = sorted((r.charge_date.day, r.event_date.day if r.event_date else None, r.customer_id, r.product_id)
                 for r in rows)
    # charge day -> charge id 200..204; event day -> event id 100..104
    assert got == sorted([
        (1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 1, 1), (2, 2, 1, 1),
        (3, None, None, None),
        (4, 4, None, None),
        (5, None, None, None),
    ])


def test_dashboard_keeps_earliest_arrival_and_fan_out(spark, tmp_path):
    tables = dict(GOLDEN)
    late_copy = dict(GOLDEN["costed_event"][0], received_at=ts("2020-05-01 00:00:00"), duration=99)
    tables["costed_event"] = GOLDEN["costed_event"] + [late_copy, GOLDEN["costed_event"][1]]
    root = write_tables(spark, tmp_path, tables)
    assert JOBS["dashboard_mart"](spark, root).count() == 7
    assert JOBS["dashboard_compact"](spark, root).columns == [
        "customer_id", "first_name", "last_name", "termination_date", "email", "msisdn", "product_id",
        "allowance_data", "product_type", "direction", "event_type", "calling_msisdn", "event_date",
        "charge_date"]


def _rated(spark, tmp_path, events, product):
    tables = {
        "product": [product],
        "product_instance": [{"product_instance_id_pk": 1, "customer_id_fk": 1, "product_id_fk": 5}],
        "costed_event": [dict(e, product_instance_id_fk=1, received_at=ts("2021-01-01 00:00:00")) for e in events],
    }
    root = write_tables(spark, tmp_path, tables)
    return {r.event_id_pk: r.cost for r in JOBS["rate_usage"](spark, root).collect()}


def test_call_minutes_and_rates(spark, tmp_path):
    product = {"product_id": 5, "product_name": "P", "product_category": "Extras", "product_type": "addon",
               "recurrent": "just once", "cost_for_call": money("0.3"), "cost_for_sms": money("0"),
               "cost_for_data": None}
    events = [{"event_id_pk": i, "event_type": "call", "duration": s} for i, s in enumerate([1, 59, 60, 299])]
    events += [{"event_id_pk": 10, "event_type": "sms", "number_of_sms": 3},
               {"event_id_pk": 11, "event_type": "data", "number_of_data": 700},
               {"event_id_pk": 12, "event_type": "Call ", "duration": 60}]
    cost = _rated(spark, tmp_path, events, product)
    assert [cost[i] for i in range(4)] == [money("0.3"), money("0.3"), money("0.6"), money("1.5")]
    assert cost[10] == money("0")      # a zero rate bills nothing but still rates
    assert cost[11] is None            # a NULL rate cannot bill
    assert cost[12] is None            # types match exactly


def test_scalar_rules(spark):
    row = spark.range(1).select(
        *[billing.sms_segments(F.lit(x)).alias(f"s{x}") for x in [90, 150, 151, 299, 300]],
        billing.completed_years(F.lit(d("1996-01-02")), F.lit(d("2022-01-01"))).alias("y1"),
        billing.completed_years(F.lit(d("1996-01-01")), F.lit(d("2022-01-01"))).alias("y2"),
        billing.parse_clock_timestamp(F.lit("2020-03-05 12:07 AM")).alias("t1"),
        billing.parse_clock_timestamp(F.lit("2020-03-05 01:07 PM")).alias("t2"),
        billing.parse_date(F.lit("03/04/2020")).alias("dm"),
        billing.parse_date(F.lit("31/02/2020")).alias("bad"),
        billing.add_term(F.lit(d("2020-01-31")), 1).alias("e1"),
        billing.add_term(F.lit(d("2020-02-29")), 1).alias("e2"),
        billing.round_half_even(F.lit(money("2.5"))).alias("r1"),
        billing.round_half_even(F.lit(money("-2.5"))).alias("r2"),
        billing.round_half_even(F.lit(money("3.5"))).alias("r3"),
        billing.format_clock_timestamp(F.lit(ts("2020-03-05 13:07:45")).cast("timestamp_ntz")).alias("f"),
    ).first()
    assert [row[f"s{x}"] for x in [90, 150, 151, 299, 300]] == [1, 1, 2, 2, 3]
    assert (row.y1, row.y2) == (25, 26)
    assert (row.t1, row.t2) == (ts("2020-03-05 00:07:00"), ts("2020-03-05 13:07:00"))
    assert (row.dm, row.bad) == (d("2020-04-03"), None)
    assert (row.e1, row.e2) == (d("2020-02-29"), d("2020-03-29"))
    assert (row.r1, row.r2, row.r3) == (money("2"), money("-2"), money("4"))
    assert row.f == "2020-03-05 01:07 PM"


def test_recurring_baseline(spark, tmp_path):
    prices = [30, 30, 40, 40, 40, 40, 40, 40, 40, 44, 45, 45]   # 12 recurring prices totalling 474
    assert sum(prices) == 474
    products = [{"product_id": i + 1, "product_name": f"R{i}", "product_category": "x", "product_type": "Tariff",
                 "recurrent": "regularly", "price": money(str(p))} for i, p in enumerate(prices)]
    products += [{"product_id": 20 + i, "product_name": f"O{i}", "product_category": "x", "product_type": "addon",
                  "recurrent": "just once", "price": money("5")} for i in range(9)]
    root = write_tables(spark, tmp_path, {"product": products})
    row = JOBS["recurring_baseline"](spark, root).first()
    assert round(row.baseline, 4) == 22.5714 and row.recurring_mean == 39.5


def test_csv_header_and_text_kept(spark, tmp_path):
    path = tmp_path / "customers.csv"
    # Made-up customer line for the test.
    path.write_text("product_id,Price\n7,12.5000\n")
    df = csv_scan(spark, str(path), schemas._schema(("product_id", schemas.T.LongType()),
                                                   ("price", schemas.MONEY)))
    assert df.first().price == money("12.5")
    text = tmp_path / "contacts.csv"
    text.write_text("msisdn,customer_category\n+14165550123, physical\n")
    row = csv_scan(spark, str(text), schemas._schema(("msisdn", schemas.T.StringType()),
                                                    ("customer_category", schemas.T.StringType()))).first()
    assert (row.msisdn, row.customer_category) == ("+14165550123", " physical")
