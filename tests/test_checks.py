"""Each validation check finds its planted violation and nothing else."""

from __future__ import annotations

import itertools
import random

import pytest

from billwise.catalog import JOBS
from billwise.operators.validation import exclusive_overlaps
from billwise.plans.checks import LoadBlocked, require_loadable
from tests.conftest import d, ts, write_tables

TARIFF = {"product_id": 1, "product_name": "Plan", "product_category": "All-in", "product_type": "Tariff",
          "recurrent": "regularly", "cost_for_call": None, "cost_for_sms": None, "cost_for_data": None}
ADDON = {"product_id": 2, "product_name": "Pack", "product_category": "Extras", "product_type": "addon",
         "recurrent": "just once"}
AT = ts("2021-01-01 00:00:00")

# Invented people; customer 2 shares customer 1's email, customer 3 has no first name.
PEOPLE = [
    {"customer_id": 1, "first_name": "Ann", "last_name": "Ray", "gender": "female", "status": "active",
     "email": "Ann.Ray12@mail.test", "msisdn": "+14165550101"},
    {"customer_id": 2, "first_name": "Bo", "last_name": "Ng", "gender": "male", "status": "inactive",
     "email": "Ann.Ray12@mail.test", "msisdn": "+14165550102"},
    {"customer_id": 3, "first_name": None, "last_name": "Qi", "gender": "male", "status": "active",
     "email": "x.Qi1@mail.test", "msisdn": "+14165550103"},
]


def run(spark, tmp_path, name, tables):
    return JOBS[name](spark, write_tables(spark, tmp_path, tables)).collect()


def test_not_null_and_primary_key(spark, tmp_path):
    tables = {
        "product": [TARIFF, dict(TARIFF, product_name="Other plan")],
        "subscriber": PEOPLE,
        "payment": [{"payment_id_pk": 5, "customer_id_fk": 1, "received_at": AT},
                    {"payment_id_pk": 5, "customer_id_fk": 1, "received_at": ts("2021-02-01 00:00:00")}],
    }
    nulls = run(spark, tmp_path, "check_not_null", tables)
    assert [(r.table_name, r.row_key, r.column_name) for r in nulls] == [("subscriber", 3, "first_name")]
    keys = run(spark, tmp_path, "check_primary_key", tables)
    assert [(r.table_name, r.key_value, r.distinct_rows) for r in keys] == [("product", 1, 2)]


def test_foreign_keys(spark, tmp_path):
    tables = {
        "product": [TARIFF], "subscriber": PEOPLE,
        "product_instance": [{"product_instance_id_pk": 10, "customer_id_fk": 1, "product_id_fk": 99}],
        "charge": [{"charge_id_pk": 7, "product_instance_id_fk": 11, "received_at": AT}],
    }
    got = {(r.relationship, r.row_key, r.missing_key) for r in run(spark, tmp_path, "check_foreign_keys", tables)}
    assert got == {("product_instance.product_id_fk", 10, 99), ("charge.product_instance_id_fk", 7, 11)}


def test_subscription_rules(spark, tmp_path):
    subs = [
        # customer 1: two overlapping tariffs, and one touching the second
        {"product_instance_id_pk": 1, "customer_id_fk": 1, "product_id_fk": 1,
         "activation_date": d("2020-01-01"), "termination_date": d("2020-06-01")},
        {"product_instance_id_pk": 2, "customer_id_fk": 1, "product_id_fk": 1,
         "activation_date": d("2020-05-01"), "termination_date": d("2020-09-01")},
        {"product_instance_id_pk": 3, "customer_id_fk": 1, "product_id_fk": 1,
         "activation_date": d("2020-09-01"), "termination_date": None},
        # customer 2 (inactive) keeps an add-on open
        {"product_instance_id_pk": 4, "customer_id_fk": 2, "product_id_fk": 2,
         "activation_date": d("2020-01-01"), "termination_date": None},
        # customer 3 (active) has no open tariff
        {"product_instance_id_pk": 5, "customer_id_fk": 3, "product_id_fk": 1,
         "activation_date": d("2020-01-01"), "termination_date": d("2020-03-01")},
    ]
    tables = {"product": [TARIFF, ADDON], "subscriber": PEOPLE, "product_instance": subs}
    overlap = [(r.first_id, r.second_id) for r in run(spark, tmp_path, "check_exclusive_overlap", tables)]
    assert overlap == [(1, 2)]
    open_t = {r.customer_id: (r.subscriptions, r.open_tariffs) for r in run(spark, tmp_path, "check_open_tariff", tables)}
    assert open_t == {3: (1, 0)}
    closed = [r.product_instance_id_pk for r in run(spark, tmp_path, "check_inactive_closed", tables)]
    assert closed == [4]


def test_usage_checks(spark, tmp_path):
    events = [
        {"event_id_pk": 1, "product_instance_id_fk": 1, "calling_msisdn": 5, "called_msisdn": 5,
         "event_type": "call", "duration": 10, "direction": "incoming"},
        {"event_id_pk": 2, "product_instance_id_fk": 1, "calling_msisdn": 5, "called_msisdn": 6,
         "event_type": "data", "number_of_data": 600, "duration": 3, "direction": "incoming"},
        {"event_id_pk": 3, "product_instance_id_fk": 1, "calling_msisdn": 5, "called_msisdn": 6,
         "event_type": "SMS", "number_of_sms": 1},
        {"event_id_pk": 4, "product_instance_id_fk": 1, "calling_msisdn": 5, "called_msisdn": 6,
         "event_type": "sms", "direction": "outgoing"},
    ]
    tables = {"product": [TARIFF],
              "product_instance": [{"product_instance_id_pk": 1, "customer_id_fk": 1, "product_id_fk": 1}],
              "costed_event": [dict(e, received_at=AT) for e in events]}
    assert [r.event_id_pk for r in run(spark, tmp_path, "check_self_calls", tables)] == [1]
    problems = {(r.event_id_pk, r.problem) for r in run(spark, tmp_path, "check_usage_measures", tables)}
    assert problems == {(2, "foreign_measure"), (2, "direction"), (3, "unknown_type"), (4, "missing_measure")}
    inel = {r.event_id_pk for r in run(spark, tmp_path, "check_ineligible_usage", tables)}
    assert inel == {1, 2, 4}


def test_overlap_matches_all_pairs_on_random_periods(spark):
    rng = random.Random(7)
    subs = []
    for i in range(300):
        start = d("2020-01-01").toordinal() + rng.randint(0, 700)
        end = None if rng.random() < 0.2 else start + rng.randint(0, 120)
        subs.append((i, rng.randint(1, 15), 1, d("2020-01-01").fromordinal(start),
                     None if end is None else d("2020-01-01").fromordinal(end)))
    pi = spark.createDataFrame(subs, "product_instance_id_pk long, customer_id_fk long, product_id_fk long, "
                                     "activation_date date, termination_date date")
    product = spark.createDataFrame([(1, "Tariff")], "product_id long, product_type string")
    got = {(r.first_id, r.second_id) for r in exclusive_overlaps(pi, product).collect()}
    expected = set()
    for a, b in itertools.combinations(subs, 2):
        if a[1] != b[1]:
            continue
        if (b[4] is None or a[3] < b[4]) and (a[4] is None or b[3] < a[4]):
            expected.add((min(a[0], b[0]), max(a[0], b[0])))
    assert got == expected


def test_blocking_checks_stop_a_load(spark, tmp_path):
    people = [{"customer_id": 1, "first_name": "Ann", "last_name": "Ray", "gender": "female"}]  # invented
    good = write_tables(spark, tmp_path / "good", {"subscriber": people})
    require_loadable(spark, good)
    bad = write_tables(spark, tmp_path / "bad", {
        "subscriber": people,
        "payment": [{"payment_id_pk": 1, "customer_id_fk": 9, "received_at": ts("2021-01-01 00:00:00")}],
    })
    with pytest.raises(LoadBlocked, match="check_foreign_keys"):
        require_loadable(spark, bad)
