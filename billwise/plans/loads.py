"""Hourly loads of the fact feeds, and consecutive ids for new facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwise import schemas
from billwise.operators import increments as inc
from billwise.operators import rating
from billwise.operators.numbering import number_rows
from billwise.plans.billing import first_charges, first_events, first_payments
from billwise.plans.common_sql import FIRST_CHARGES, FIRST_EVENTS, FIRST_PAYMENTS, RATED_EVENTS, with_ctes
from billwise.session import run_folder
from billwise.sources import files
from billwise.sources.scratch import small_tasks
from billwise.sources.tables import Tables

# Arrival boundaries that cut the feed into increments when a caller gives none.
DEFAULT_BATCH_EDGES = (dt.datetime(2021, 1, 1), dt.datetime(2021, 7, 1))


def assign_row_ids(spark: SparkSession, tables_root: str, start: int = 1) -> DataFrame:
    """Consecutive ids start.. for payments in payment-time order (NULL times last, then id)."""
    pay = first_payments(Tables(spark, tables_root)).select("payment_id_pk", "date_payment")
    return number_rows(pay, [F.asc_nulls_last("date_payment"), F.asc("payment_id_pk")], start, "row_id")


ASSIGN_ROW_IDS_SQL = with_ctes(FIRST_PAYMENTS) + """
SELECT payment_id_pk, date_payment,
       row_number() OVER (ORDER BY date_payment NULLS LAST, payment_id_pk) AS row_id
FROM first_payments"""


def order_by_event_time(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage in real event-time order with an explicit position."""
    ev = first_events(Tables(spark, tables_root)).select("event_id_pk", "date_costed_event")
    numbered = number_rows(ev, [F.asc_nulls_last("date_costed_event"), F.asc("event_id_pk")], 1, "position")
    return numbered.select("position", "event_id_pk", "date_costed_event")


ORDER_BY_EVENT_TIME_SQL = with_ctes(FIRST_EVENTS) + """
SELECT row_number() OVER (ORDER BY date_costed_event NULLS LAST, event_id_pk) AS position,
       event_id_pk, date_costed_event
FROM first_events"""


def append_increment_ids(spark: SparkSession, tables_root: str,
                         cutoff: dt.datetime = dt.datetime(2021, 12, 1),
                         target: str | None = None, batch_id: int = 1) -> DataFrame:
    """Renumber charges first arriving at or after ``cutoff`` to continue the stored ids, and append them.

    Charges whose first arrival is before ``cutoff`` are the stored table;
    the rest are the new batch.  Only the batch is written, to its own ``load_batch``
    partition of ``target``, so a repeated run adds nothing.  Returns the
    renumbered batch.
    """
    first = first_charges(Tables(spark, tables_root))
    stored = first.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    batch = first.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    renumbered = inc.append_with_new_ids(
        batch.select("charge_id_pk", "date_charge", "product_instance_id_fk"), stored, "charge_id_pk",
        [F.asc_nulls_last("date_charge"), F.asc("charge_id_pk")],
        lambda df, order, start: number_rows(df, order, start, "new_id"))
    target = target or f"{run_folder(spark, 'append_increment_ids')}/clean/charge"
    inc.write_batch(renumbered.select(F.col("new_id").alias("charge_id_pk"), "product_instance_id_fk",
                                      "date_charge"), target, batch_id)
    return renumbered.select("charge_id_pk", "date_charge", "new_id")


APPEND_INCREMENT_IDS_SQL = with_ctes(FIRST_CHARGES) + """
SELECT charge_id_pk, date_charge,
  coalesce((SELECT max(charge_id_pk) FROM first_charges WHERE received_at < TIMESTAMP '2021-12-01'), 0)
  + row_number() OVER (ORDER BY date_charge NULLS LAST, charge_id_pk) AS new_id
FROM first_charges WHERE received_at >= TIMESTAMP '2021-12-01'"""


def _batches(arrivals: DataFrame, edges: tuple[dt.datetime, ...]) -> list[DataFrame]:
    bounds = [None, *edges, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(schemas.ARRIVAL) >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col(schemas.ARRIVAL) < F.lit(hi).cast("timestamp_ntz"))
        out.append(arrivals.where(cond))
    return out


def _quarantine(orphans: DataFrame, key: str, reason: str, path: str, batch_id: int | str) -> None:
    """Keep rows without a parent with the reason; a row that an earlier load kept is not kept twice."""
    kept = inc.read_stored(orphans.sparkSession, path, T.StructType([T.StructField(key, T.LongType())]))
    inc.write_batch(inc.unseen(orphans, key, kept, batch_id).withColumn("reason", F.lit(reason)), path, batch_id)


@contextmanager
def _new_rows(batch: DataFrame, key: str, stored: DataFrame, batch_id: int | str) -> Iterator[DataFrame]:
    """The batch's new rows (earliest arrival per id, stored ids removed), kept while a loader writes them.

    The batch is deduplicated once for the quarantine and the clean table.  Writing the clean table drops what was cached
    from it, so that write comes last.
    """
    with small_tasks(batch.sparkSession):
        fresh = inc.new_arrivals(batch, key, stored, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield fresh
        finally:
            fresh.unpersist()


def load_usage_batch(spark: SparkSession, batch: DataFrame, batch_id: int | str, product_instance: DataFrame,
                     product: DataFrame, clean: str, quarantine: str) -> None:
    """Rate one increment of usage and append its new ids to the clean table."""
    stored = inc.read_stored(spark, clean, schemas.CLEAN["costed_event"])
    with _new_rows(batch, "event_id_pk", stored, batch_id) as fresh:
        known, orphans = inc.split_orphans(fresh, "product_instance_id_fk", product_instance,
                                           "product_instance_id_pk")
        rated = rating.rate_usage(known, product_instance, product).drop("product_id")
        _quarantine(orphans, "event_id_pk", "unknown subscription", quarantine, batch_id)
        inc.write_batch(rated, clean, batch_id)


def load_charge_batch(spark: SparkSession, batch: DataFrame, batch_id: int | str, product_instance: DataFrame,
                      product: DataFrame, clean: str, quarantine: str) -> None:
    """Price one increment of charges and append its new ids to the clean table."""
    stored = inc.read_stored(spark, clean, schemas.CLEAN["charge"])
    with _new_rows(batch, "charge_id_pk", stored, batch_id) as fresh:
        known, orphans = inc.split_orphans(fresh, "product_instance_id_fk", product_instance,
                                           "product_instance_id_pk")
        priced = rating.price_charges(known, product_instance, product).drop("product_id")
        _quarantine(orphans, "charge_id_pk", "unknown subscription", quarantine, batch_id)
        inc.write_batch(priced, clean, batch_id)


def load_payment_batch(spark: SparkSession, batch: DataFrame, batch_id: int | str, subscriber: DataFrame,
                       clean: str, quarantine: str) -> None:
    """Append one increment of payments, values unchanged, new ids only."""
    stored = inc.read_stored(spark, clean, schemas.CLEAN["payment"])
    with _new_rows(batch, "payment_id_pk", stored, batch_id) as fresh:
        known, orphans = inc.split_orphans(fresh, "customer_id_fk", subscriber, "customer_id")
        _quarantine(orphans, "payment_id_pk", "unknown customer", quarantine, batch_id)
        inc.write_batch(known, clean, batch_id)


USAGE_COLUMNS = [f.name for f in schemas.COSTED_EVENT.fields if f.name != schemas.ARRIVAL] + ["cost"]
CHARGE_COLUMNS = ["charge_id_pk", "product_instance_id_fk", "charge_counter", "date_charge", "cost", "event_type"]
PAYMENT_COLUMNS = ["payment_id_pk", "customer_id_fk", "payment_method", "date_payment", "amount"]


def stored_usage(spark: SparkSession, clean: str) -> DataFrame:
    """Stored usage; an empty table when nothing is stored yet."""
    return inc.read_stored(spark, clean, schemas.CLEAN["costed_event"]).select(*USAGE_COLUMNS)


def stored_charges(spark: SparkSession, clean: str) -> DataFrame:
    """Stored charges with ``charge_counter`` numbered over every stored charge.

    The counter is derived when the table is read, so a late charge with a
    smaller id renumbers its subscription's later charges.
    """
    stored = inc.read_stored(spark, clean, schemas.CLEAN["charge"]).drop(inc.BATCH, "charge_counter")
    return rating.charge_counter(stored).select(*CHARGE_COLUMNS)


def stored_payments(spark: SparkSession, clean: str) -> DataFrame:
    """Stored payments; an empty table when nothing is stored yet."""
    return inc.read_stored(spark, clean, schemas.CLEAN["payment"]).select(*PAYMENT_COLUMNS)


def usage_increment_load(spark: SparkSession, tables_root: str,
                         edges: tuple[dt.datetime, ...] = DEFAULT_BATCH_EDGES,
                         layer_root: str | None = None) -> DataFrame:
    """Load the usage feed increment by increment; return the stored usage."""
    t = Tables(spark, tables_root)
    root = layer_root or run_folder(spark, "usage_increment_load")
    pi, product = t.product_instance, t.product
    for batch in _batches(t.costed_event, edges):
        load_usage_batch(spark, batch, inc.new_label("load"), pi, product, f"{root}/clean/costed_event",
                         f"{root}/quarantine/costed_event")
    return stored_usage(spark, f"{root}/clean/costed_event")


USAGE_INCREMENT_LOAD_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS) + """
SELECT """ + ", ".join(USAGE_COLUMNS) + """ FROM rated_events
WHERE product_instance_id_fk IN (SELECT product_instance_id_pk FROM product_instance)"""


def charge_increment_load(spark: SparkSession, tables_root: str,
                          edges: tuple[dt.datetime, ...] = DEFAULT_BATCH_EDGES,
                          layer_root: str | None = None) -> DataFrame:
    """Load the charge feed increment by increment; return the stored, numbered charges."""
    t = Tables(spark, tables_root)
    root = layer_root or run_folder(spark, "charge_increment_load")
    pi, product = t.product_instance, t.product
    for batch in _batches(t.charge, edges):
        load_charge_batch(spark, batch, inc.new_label("load"), pi, product, f"{root}/clean/charge", f"{root}/quarantine/charge")
    return stored_charges(spark, f"{root}/clean/charge")


CHARGE_INCREMENT_LOAD_SQL = with_ctes(FIRST_CHARGES) + """
, known AS (SELECT c.*, p.price, p.recurrent FROM first_charges c
            JOIN product_instance pi ON c.product_instance_id_fk = pi.product_instance_id_pk
            LEFT JOIN product p ON pi.product_id_fk = p.product_id)
SELECT charge_id_pk, product_instance_id_fk,
  CAST(row_number() OVER (PARTITION BY product_instance_id_fk ORDER BY charge_id_pk) AS INTEGER) AS charge_counter,
  date_charge, CAST(price AS DECIMAL(18,4)) AS cost, recurrent = 'regularly' AS event_type
FROM known"""


def payment_increment_load(spark: SparkSession, tables_root: str,
                           edges: tuple[dt.datetime, ...] = DEFAULT_BATCH_EDGES,
                           layer_root: str | None = None) -> DataFrame:
    """Load the payment feed increment by increment; return the stored payments."""
    t = Tables(spark, tables_root)
    root = layer_root or run_folder(spark, "payment_increment_load")
    subscriber = t.subscriber
    for batch in _batches(t.payment, edges):
        load_payment_batch(spark, batch, inc.new_label("load"), subscriber, f"{root}/clean/payment", f"{root}/quarantine/payment")
    return stored_payments(spark, f"{root}/clean/payment")


PAYMENT_INCREMENT_LOAD_SQL = with_ctes(FIRST_PAYMENTS) + """
SELECT """ + ", ".join(PAYMENT_COLUMNS) + """ FROM first_payments
WHERE customer_id_fk IN (SELECT customer_id FROM subscriber)"""
