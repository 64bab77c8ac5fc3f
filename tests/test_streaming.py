"""The streams store what the hourly loads store, survive restarts and replays, and count arrivals."""

from __future__ import annotations

import os

from billwise import schemas
from billwise.plans import loads
from tests.conftest import d, money, ts, write_tables

CATALOGUE = {  # invented products, subscriptions and customers
    "product": [
        {"product_id": 1, "product_name": "Talk", "product_category": "All-in", "product_type": "Tariff",
         "recurrent": "regularly", "price": money("10"), "cost_for_call": money("0.5"),
         "cost_for_sms": money("0.1"), "cost_for_data": money("0.01")},
        {"product_id": 2, "product_name": "Pack", "product_category": "Add-on", "product_type": "Add-on",
         "recurrent": "one-time", "price": money("3")},
    ],
    "product_instance": [{"product_instance_id_pk": 10, "customer_id_fk": 1, "product_id_fk": 1},
                         {"product_instance_id_pk": 11, "customer_id_fk": 2, "product_id_fk": 2}],
    "subscriber": [{"customer_id": 1, "first_name": "Ann", "last_name": "Ray", "gender": "female"},
                   {"customer_id": 2, "first_name": "Bo", "last_name": "Ng", "gender": "male"}],
}


def _event(eid, pi, received, event_type="call", duration=61, sms=None, data=None, at="2021-03-01 10:00:00"):
    return {"event_id_pk": eid, "product_instance_id_fk": pi, "calling_msisdn": 100, "called_msisdn": 200,
            "date_costed_event": ts(at), "duration": duration, "number_of_sms": sms, "number_of_data": data,
            "event_type": event_type, "direction": "outgoing", "roaming": 0, "received_at": ts(received)}


# First landing: a repeated copy, an orphan, a late event time, and an id delivered twice in one file.
EVENTS_1 = [
    _event(1, 10, "2021-03-01 11:00:00"),
    _event(1, 10, "2021-03-01 11:00:00"),
    _event(2, 99, "2021-03-01 11:00:00"),
    _event(3, 11, "2021-03-01 12:00:00", "sms", None, 2, at="2020-01-05 00:00:00"),
    _event(4, 10, "2021-03-01 12:00:00", "data", None, None, 300),
    _event(4, 10, "2021-03-01 13:00:00", "data", None, None, 999),
]
# Second landing: a re-delivery of a stored id with other values, and new ids.
EVENTS_2 = [
    _event(1, 10, "2021-03-02 09:00:00", duration=5000),
    _event(5, 10, "2021-03-02 09:00:00", duration=0),
    _event(6, None, "2021-03-02 10:00:00"),
]


def _land(spark, folder, rows, schema):
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).repartition(2).write.mode("append").parquet(folder)


def test_replayed_batch_adds_no_rows(spark, tmp_path):
    root = write_tables(spark, tmp_path / "in", CATALOGUE)
    t_pi = spark.read.parquet(f"{root}/product_instance.parquet")
    t_p = spark.read.parquet(f"{root}/product.parquet")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    data = [tuple(r.get(f.name) for f in schemas.COSTED_EVENT.fields) for r in EVENTS_1]
    batch = spark.createDataFrame(data, schemas.COSTED_EVENT)
    for _ in range(2):                                   # a crash after the write, then a replay
        loads.load_usage_batch(spark, batch, 0, t_pi, t_p, clean, quarantine)
    later = spark.createDataFrame([tuple(r.get(f.name) for f in schemas.COSTED_EVENT.fields)
                                   for r in EVENTS_2], schemas.COSTED_EVENT)
    loads.load_usage_batch(spark, later, 1, t_pi, t_p, clean, quarantine)
    loads.load_usage_batch(spark, later, 1, t_pi, t_p, clean, quarantine)
    ids = [r.event_id_pk for r in loads.stored_usage(spark, clean).collect()]
    assert sorted(ids) == [1, 3, 4, 5]


def _charge(cid, pi, received, at="2021-02-01 00:00:00"):
    return {"charge_id_pk": cid, "product_instance_id_fk": pi, "date_charge": ts(at), "received_at": ts(received)}


def _line(file_name, delivered, line_no, cid, first="Cy", **extra):
    row = {"file_name": file_name, "delivered_at": ts(delivered), "line_no": line_no, "customer_id": cid,
           "first_name": first, "last_name": "Lee", "gender": "female"}
    row.update(extra)
    return row
