"""Billing jobs: rate usage, price charges, number charges, and the scalar billing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise import schemas
from billwise.functions import billing
from billwise.functions.billing import sms_segments as segments_of
from billwise.operators import rating
from billwise.operators.arrivals import earliest_arrival
from billwise.plans.common_sql import (FIRST_CHARGES, FIRST_EVENTS, FIRST_PAYMENTS,
                                       PRICED_CHARGES, RATED_EVENTS, with_ctes)
from billwise.sources.tables import Tables


def first_events(t: Tables) -> DataFrame:
    return earliest_arrival(t.costed_event, "event_id_pk")


def first_charges(t: Tables) -> DataFrame:
    return earliest_arrival(t.charge, "charge_id_pk")


def first_payments(t: Tables) -> DataFrame:
    return earliest_arrival(t.payment, "payment_id_pk")


def rate_usage(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each usage record (once per id) rated from its subscription's product."""
    t = Tables(spark, tables_root)
    return (rating.rate_usage(first_events(t), t.product_instance, t.product)
            .select("event_id_pk", "product_instance_id_fk", "product_id", "event_type", "cost"))


RATE_USAGE_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS) + """
SELECT event_id_pk, product_instance_id_fk, product_id, event_type, cost FROM rated_events"""


def price_charges(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each charge (once per id) at its product's full price, flagged when recurring."""
    t = Tables(spark, tables_root)
    return (rating.price_charges(first_charges(t), t.product_instance, t.product)
            .select("charge_id_pk", "product_instance_id_fk", "product_id", "cost", "event_type"))


PRICE_CHARGES_SQL = with_ctes(FIRST_CHARGES, PRICED_CHARGES) + """
SELECT charge_id_pk, product_instance_id_fk, product_id, cost, recurring AS event_type
FROM priced_charges"""


def charge_counter(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each subscription's charges numbered 1..n in charge id order, over the whole history."""
    t = Tables(spark, tables_root)
    charges = first_charges(t).select("charge_id_pk", "product_instance_id_fk")
    return rating.charge_counter(charges).select("charge_id_pk", "product_instance_id_fk", "charge_counter")


CHARGE_COUNTER_SQL = with_ctes(FIRST_CHARGES) + """
SELECT charge_id_pk, product_instance_id_fk,
       CAST(row_number() OVER (PARTITION BY product_instance_id_fk ORDER BY charge_id_pk) AS INTEGER)
         AS charge_counter
FROM first_charges"""


def billed_minutes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Calls with billed minutes: whole minutes plus one."""
    return rating.billed_call_minutes(first_events(Tables(spark, tables_root)))


BILLED_MINUTES_SQL = with_ctes(FIRST_EVENTS) + """
SELECT event_id_pk, duration, CAST(trunc(duration / 60) AS INTEGER) + 1 AS billed_minutes
FROM first_events WHERE event_type = 'call'"""


def _sms_with_text(t: Tables) -> DataFrame:
    """SMS texts with their usage record; segments follow from the number of code points."""
    sent = t.sms_message.select("event_id_pk", F.length("message_text").alias("message_length"))
    return sent.join(first_events(t), "event_id_pk").withColumn("segments", segments_of(F.col("message_length")))


def sms_segments(spark: SparkSession, tables_root: str) -> DataFrame:
    """SMS records with the segments that their text takes, beside the delivered count."""
    return (_sms_with_text(Tables(spark, tables_root))
            .select("event_id_pk", "message_length", F.col("segments").alias("sms_segments"), "number_of_sms",
                    F.col("number_of_sms").eqNullSafe(F.col("segments")).alias("agrees")))


SMS_SEGMENTS_SQL = with_ctes(FIRST_EVENTS) + """
, c AS (SELECT event_id_pk, CAST(length(message_text) AS INTEGER) AS message_length, number_of_sms,
  CAST(CASE WHEN length(message_text) <= 150 THEN 1 ELSE length(message_text) // 150 + 1 END AS INTEGER) AS sms_segments
  FROM sms_message JOIN first_events USING (event_id_pk))
SELECT event_id_pk, message_length, CASE WHEN message_length IS NOT NULL THEN sms_segments END AS sms_segments, number_of_sms,
  number_of_sms IS NOT DISTINCT FROM CASE WHEN message_length IS NOT NULL THEN sms_segments END AS agrees FROM c"""


def sms_segment_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """What the delivered SMS counts billed too little (positive) or too much, recounted from the texts."""
    t = Tables(spark, tables_root)
    subs = rating.subscription_products(t.product_instance, t.product, ["cost_for_sms"])
    sms = _sms_with_text(t)
    difference = F.when(F.col("event_type") == "sms", F.col("cost_for_sms") * (F.col("segments") - F.col("number_of_sms")))
    return (sms.join(subs, sms["product_instance_id_fk"] == subs["product_instance_id_pk"], "left")
            .select("event_id_pk", "segments", "number_of_sms", difference.cast(schemas.MONEY).alias("cost_difference")))


SMS_SEGMENT_AUDIT_SQL = "WITH s AS (" + SMS_SEGMENTS_SQL + """)
SELECT s.event_id_pk, s.sms_segments AS segments, s.number_of_sms,
  CAST(CASE WHEN e.event_type = 'sms' THEN p.cost_for_sms * (s.sms_segments - s.number_of_sms) END AS DECIMAL(18,4)) AS cost_difference
FROM s JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id_pk ORDER BY received_at) AS r FROM costed_event) WHERE r = 1) e
  USING (event_id_pk)
LEFT JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
LEFT JOIN product p ON pi.product_id_fk = p.product_id"""


def normalize_usage(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage records with only the measures that belong to their type."""
    ev = rating.normalize_usage(first_events(Tables(spark, tables_root)))
    return ev.select("event_id_pk", "event_type", "duration", "number_of_sms",
                     "number_of_data", "direction", "roaming")


NORMALIZE_USAGE_SQL = with_ctes(FIRST_EVENTS) + """
SELECT event_id_pk, event_type,
  CASE WHEN event_type = 'call' THEN duration END AS duration,
  CASE WHEN event_type = 'sms' THEN number_of_sms END AS number_of_sms,
  CASE WHEN event_type = 'data' THEN number_of_data END AS number_of_data,
  CASE WHEN event_type IN ('call', 'sms') THEN direction END AS direction,
  roaming
FROM first_events"""


def eligible_subscriptions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per usage type, the subscriptions whose product can bill it."""
    t = Tables(spark, tables_root)
    return rating.eligible_subscriptions(t.product_instance, t.product)


ELIGIBLE_SUBSCRIPTIONS_SQL = """
SELECT r.event_type, pi.product_instance_id_pk, pi.product_id_fk
FROM product_instance pi
JOIN (SELECT product_id, 'call' AS event_type FROM product WHERE cost_for_call IS NOT NULL
      UNION ALL SELECT product_id, 'sms' FROM product WHERE cost_for_sms IS NOT NULL
      UNION ALL SELECT product_id, 'data' FROM product WHERE cost_for_data IS NOT NULL) r
  ON pi.product_id_fk = r.product_id"""


def product_rates(spark: SparkSession, tables_root: str) -> DataFrame:
    """The catalogue unpivoted: products that can bill each usage type, with the unit rate."""
    return rating.product_rates(Tables(spark, tables_root).product)


PRODUCT_RATES_SQL = """
SELECT product_id, 'call' AS event_type, cost_for_call AS rate FROM product WHERE cost_for_call IS NOT NULL
UNION ALL SELECT product_id, 'sms', cost_for_sms FROM product WHERE cost_for_sms IS NOT NULL
UNION ALL SELECT product_id, 'data', cost_for_data FROM product WHERE cost_for_data IS NOT NULL"""


def product_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each product's one-at-a-time group and whether it may be held repeatedly."""
    return rating.product_groups(Tables(spark, tables_root).product)


PRODUCT_GROUPS_SQL = """
SELECT product_id,
  CASE WHEN product_type = 'Tariff' THEN 'Tariff' WHEN product_category = 'Video' THEN 'Video'
       WHEN product_category = 'Music' THEN 'Music' END AS group_name,
  product_type = 'addon' AS repeatable
FROM product"""


def recurring_baseline(spark: SparkSession, tables_root: str) -> DataFrame:
    """The payment sampler's centre (recurring price total over all products) and the true mean."""
    return rating.recurring_baseline(Tables(spark, tables_root).product)


RECURRING_BASELINE_SQL = """
SELECT CAST(sum(CASE WHEN recurrent = 'regularly' THEN price END) AS DOUBLE) / count(*) AS baseline,
       CAST(avg(CASE WHEN recurrent = 'regularly' THEN price END) AS DOUBLE) AS recurring_mean
FROM product"""


def round_payment_amount(spark: SparkSession, tables_root: str) -> DataFrame:
    """Payment amounts rounded to whole units, ties to even."""
    pay = first_payments(Tables(spark, tables_root))
    return pay.select("payment_id_pk", "amount", billing.round_half_even(F.col("amount")).alias("rounded"))


ROUND_PAYMENT_AMOUNT_SQL = with_ctes(FIRST_PAYMENTS) + """
SELECT payment_id_pk, amount, CAST(round_even(amount, 0) AS DECIMAL(18,4)) AS rounded FROM first_payments"""


def term_end(spark: SparkSession, tables_root: str) -> DataFrame:
    """End of a one- and two-month add-on term from each subscription's activation."""
    pi = Tables(spark, tables_root).product_instance
    return pi.select("product_instance_id_pk", "activation_date",
                     billing.add_term(F.col("activation_date"), 1).alias("end_1m"),
                     billing.add_term(F.col("activation_date"), 2).alias("end_2m"))


TERM_END_SQL = """
SELECT product_instance_id_pk, activation_date,
       CAST(activation_date + INTERVAL 1 MONTH AS DATE) AS end_1m,
       CAST(activation_date + INTERVAL 2 MONTH AS DATE) AS end_2m
FROM product_instance"""
