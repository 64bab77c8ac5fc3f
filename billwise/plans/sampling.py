"""Sampling jobs: seeded assignment, parent draws, mixtures, fitted weights and volume-test usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.functions.billing import AGE_REFERENCE_DATE, pick_by_weight
from billwise.operators import rating
from billwise.operators import sampling as ops
from billwise.operators.customers import age_years_band
from billwise.plans.billing import first_events, first_payments
from billwise.plans.common_sql import AGE_BAND_CASE, FIRST_EVENTS, FIRST_PAYMENTS, uniform_sql, with_ctes
from billwise.sources.tables import Tables

SEED = ops.DEFAULT_SEED


def assign_weighted(spark: SparkSession, tables_root: str, salt: str = "language",
                    categories: list[tuple[str, float]] | None = None, seed: int = SEED) -> DataFrame:
    """Each customer assigned a category (default: language) by fixed weights."""
    s = Tables(spark, tables_root).subscriber.select("customer_id")
    return ops.assign_weighted(s, "customer_id", categories or ops.LANGUAGE_WEIGHTS, salt, seed)


ASSIGN_WEIGHTED_SQL = f"""
SELECT customer_id, CASE WHEN u < 0.76 THEN 'English' WHEN u < 0.97 THEN 'French' ELSE 'Chinese' END AS drawn
FROM (SELECT customer_id, {uniform_sql(42, 'language', 'customer_id')} AS u FROM subscriber)"""


def assign_conditional(spark: SparkSession, tables_root: str, seed: int = SEED) -> DataFrame:
    """Each subscription's sales channel drawn by the owner's age band and autopay flag."""
    t = Tables(spark, tables_root)
    owners = age_years_band(t.subscriber.select("customer_id", "autopay_card", "data_of_birth"),
                            AGE_REFERENCE_DATE)
    subs = (t.product_instance.select("product_instance_id_pk", "customer_id_fk")
            .join(owners, F.col("customer_id_fk") == F.col("customer_id"), "left"))
    return (ops.assign_channel(subs, "product_instance_id_pk", "age_band", "autopay_card", seed)
            .select("product_instance_id_pk", "channel"))


def _channel_case() -> str:
    arms = []
    for band, w in ops.CHANNEL_WEIGHTS_AUTOPAY.items():
        for cond, weights in ((f"autopay_card = 'Yes'", w),
                              ("autopay_card IS DISTINCT FROM 'Yes'", ops.without_autopay(w))):
            acc, parts = 0.0, []
            last = max(i for i, x in enumerate(weights) if x > 0)
            for i, (ch, x) in enumerate(zip(ops.CHANNELS, weights)):
                acc += x
                parts.append(f"WHEN u < {1.0 if i == last else acc!r} THEN '{ch}'")
                if i == last:
                    break
            arms.append(f"WHEN age_band = '{band}' AND {cond} THEN CASE {' '.join(parts)} END")
    return "CASE " + "\n  ".join(arms) + " END"


_YEARS = "date_sub('year', s.data_of_birth, DATE '2022-01-01')"

ASSIGN_CONDITIONAL_SQL = f"""
WITH x AS (
  SELECT pi.product_instance_id_pk, s.autopay_card, {AGE_BAND_CASE.format(years=_YEARS)} AS age_band,
         {uniform_sql(42, 'channel', 'pi.product_instance_id_pk')} AS u
  FROM product_instance pi LEFT JOIN subscriber s ON pi.customer_id_fk = s.customer_id)
SELECT product_instance_id_pk, {_channel_case()} AS channel FROM x"""


def sample_parent_keys(spark: SparkSession, tables_root: str, seed: int = SEED) -> DataFrame:
    """Each payment given a customer drawn uniformly with replacement (volume-test data)."""
    t = Tables(spark, tables_root)
    pay = t.payment.select("payment_id_pk").distinct()
    return (ops.sample_parent_keys(pay, "payment_id_pk", t.subscriber, "customer_id", seed)
            .select("payment_id_pk", "customer_id"))


SAMPLE_PARENT_KEYS_SQL = f"""
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS r
           FROM (SELECT DISTINCT customer_id FROM subscriber)),
p AS (SELECT DISTINCT payment_id_pk FROM payment)
SELECT p.payment_id_pk, c.customer_id FROM p
LEFT JOIN c ON c.r = CAST(floor({uniform_sql(42, 'parent', 'p.payment_id_pk')} * (SELECT count(*) FROM c)) AS BIGINT)"""


def sample_two_stage(spark: SparkSession, tables_root: str, seed: int = SEED) -> DataFrame:
    """Each usage record given a product of its type, then one of that product's subscriptions."""
    t = Tables(spark, tables_root)
    ev = first_events(t).select("event_id_pk", "event_type")
    return (ops.sample_two_stage(ev, "event_id_pk", t.product_instance, t.product, seed)
            .select("event_id_pk", "product_id", "product_instance_id_pk"))


SAMPLE_TWO_STAGE_SQL = with_ctes(FIRST_EVENTS) + f"""
, rates AS (
  SELECT product_id, 'call' AS event_type FROM product WHERE cost_for_call IS NOT NULL
  UNION ALL SELECT product_id, 'sms' FROM product WHERE cost_for_sms IS NOT NULL
  UNION ALL SELECT product_id, 'data' FROM product WHERE cost_for_data IS NOT NULL),
cand AS (
  SELECT event_type, product_id, row_number() OVER (PARTITION BY event_type ORDER BY product_id) - 1 AS p,
         count(*) OVER (PARTITION BY event_type) AS m
  FROM rates WHERE product_id IN (SELECT product_id_fk FROM product_instance)),
subs AS (
  SELECT product_id_fk, product_instance_id_pk,
         row_number() OVER (PARTITION BY product_id_fk ORDER BY product_instance_id_pk) - 1 AS s,
         count(*) OVER (PARTITION BY product_id_fk) AS k
  FROM product_instance),
e AS (SELECT event_id_pk, event_type, {uniform_sql(42, 'product', 'event_id_pk')} AS u1,
             {uniform_sql(42, 'subscription', 'event_id_pk')} AS u2 FROM first_events)
SELECT e.event_id_pk, c.product_id, s.product_instance_id_pk
FROM e
LEFT JOIN (SELECT DISTINCT event_type, m FROM cand) mm ON e.event_type = mm.event_type
LEFT JOIN cand c ON c.event_type = e.event_type AND c.p = CAST(floor(e.u1 * mm.m) AS BIGINT)
LEFT JOIN (SELECT DISTINCT product_id_fk, k FROM subs) kk ON kk.product_id_fk = c.product_id
LEFT JOIN subs s ON s.product_id_fk = c.product_id AND s.s = CAST(floor(e.u2 * kk.k) AS BIGINT)"""


def sample_in_range(spark: SparkSession, tables_root: str, seed: int = SEED,
                    open_until: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """A date drawn uniformly within each subscription's life (open ones end at ``open_until``)."""
    pi = Tables(spark, tables_root).product_instance
    hi = F.coalesce(F.col("termination_date"), F.lit(open_until))
    return (ops.sample_in_range(pi, "product_instance_id_pk", F.col("activation_date"), hi, seed)
            .select("product_instance_id_pk", "drawn"))


SAMPLE_IN_RANGE_SQL = f"""
SELECT product_instance_id_pk,
  CASE WHEN hi >= lo THEN lo + CAST(floor(u * (hi - lo + 1)) AS INTEGER) END AS drawn
FROM (SELECT product_instance_id_pk, activation_date AS lo,
             coalesce(termination_date, DATE '2021-12-31') AS hi,
             {uniform_sql(42, 'date', 'product_instance_id_pk')} AS u FROM product_instance)"""


def sample_mixture(spark: SparkSession, tables_root: str, seed: int = SEED) -> DataFrame:
    """Stand-in payment amounts from the mixture of fixed values and a normal around the baseline."""
    t = Tables(spark, tables_root)
    baseline = rating.recurring_baseline(t.product).select("baseline").scalar()
    pay = t.payment.select("payment_id_pk").distinct()
    return ops.sample_mixture(pay, "payment_id_pk", baseline, seed).select("payment_id_pk", "amount")


SAMPLE_MIXTURE_SQL = f"""
WITH b AS (SELECT CAST(sum(CASE WHEN recurrent = 'regularly' THEN price END) AS DOUBLE) / count(*) AS baseline
           FROM product),
p AS (SELECT payment_id_pk, {uniform_sql(42, 'mix', 'payment_id_pk')} AS um,
             {uniform_sql(42, 'fixed', 'payment_id_pk')} AS uf,
             {uniform_sql(42, 'n1', 'payment_id_pk')} AS a, {uniform_sql(42, 'n2', 'payment_id_pk')} AS bb
      FROM (SELECT DISTINCT payment_id_pk FROM payment))
SELECT payment_id_pk,
  CASE WHEN um < 1.0 / 3.0 THEN
         CASE WHEN uf < 0.1 THEN 10.0 WHEN uf < 0.4 THEN 15.0 WHEN uf < 0.7 THEN 50.0
              WHEN uf < 0.9 THEN 90.0 ELSE 140.0 END
       ELSE (SELECT baseline FROM b) + 2.5 * sqrt(-2 * ln(CASE WHEN a = 0 THEN pow(2, -32) ELSE a END))
            * cos(2 * pi() * bb) END AS amount
FROM p"""


def fit_category_weights(spark: SparkSession, tables_root: str) -> DataFrame:
    """Shares of each value of the categorical attributes that drive the samplers."""
    t = Tables(spark, tables_root)
    s, ev, pay = t.subscriber, first_events(t), first_payments(t)
    frames = {f"subscriber.{c}": (s, c) for c in
              ("language", "region", "gender", "status", "autopay_card", "customer_category")}
    frames.update({f"costed_event.{c}": (ev, c) for c in ("event_type", "direction", "roaming")})
    frames["payment.payment_method"] = (pay, "payment_method")
    return ops.category_shares(frames)


FIT_CATEGORY_WEIGHTS_SQL = with_ctes(FIRST_EVENTS, FIRST_PAYMENTS) + """
, v AS (""" + "\n  UNION ALL ".join(
    [f"SELECT 'subscriber.{c}' AS attribute, CAST({c} AS VARCHAR) AS value FROM subscriber WHERE {c} IS NOT NULL"
     for c in ("language", "region", "gender", "status", "autopay_card", "customer_category")]
    + [f"SELECT 'costed_event.{c}', CAST({c} AS VARCHAR) FROM first_events WHERE {c} IS NOT NULL"
       for c in ("event_type", "direction", "roaming")]
    + ["SELECT 'payment.payment_method', payment_method FROM first_payments WHERE payment_method IS NOT NULL"]) + """),
c AS (SELECT attribute, value, count(*) AS row_count FROM v GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY attribute) AS share FROM c"""


def fit_payment_mixture(spark: SparkSession, tables_root: str, min_atom_share: float = 0.01) -> DataFrame:
    """Fixed amounts and the normal component fitted to observed payments (each id once)."""
    return ops.fit_mixture(first_payments(Tables(spark, tables_root)), "amount", min_atom_share)


def synthetic_usage_volume(spark: SparkSession, tables_root: str, events_per_subscription: float = 20.0,
                           seed: int = SEED) -> DataFrame:
    """A rated volume-test usage table sized from the stored subscriptions.

    Row count is ``events_per_subscription`` x subscriptions.  Each row's
    type, subscription, time, measures, direction, roaming and caller come
    from the seeded samplers; cost comes from the rating rule.
    """
    t = Tables(spark, tables_root)
    pi, product = t.product_instance, t.product
    n = int(pi.count() * events_per_subscription)
    ev = spark.range(1, n + 1).withColumnRenamed("id", "event_id_pk")
    ev = ops.assign_weighted(ev, "event_id_pk", ops.EVENT_TYPE_WEIGHTS, "event_type", seed, "event_type")
    ev = ops.sample_two_stage(ev, "event_id_pk", pi, product, seed).drop("product_id")
    life = pi.select(F.col("product_instance_id_pk").alias("_sub"), F.col("activation_date").alias("_lo"),
                     F.coalesce("termination_date", F.lit(dt.date(2021, 12, 31))).alias("_hi"))
    ev = ev.join(life, F.col("product_instance_id_pk") == F.col("_sub"), "left")
    ev = ops.sample_in_range(ev, "event_id_pk", F.col("_lo"), F.col("_hi"), seed, "day", "_day")
    seconds = F.floor(ops.u(seed, "second", "event_id_pk") * 86400).cast("int")
    ev = ops.sms_text_segments(ev, "event_id_pk", seed)
    kind = F.col("event_type")
    ev = ops.sample_parent_keys(ev, "event_id_pk", t.subscriber, "customer_id", seed, "caller", "calling_msisdn")
    ev = ops.sample_parent_keys(ev, "event_id_pk", t.subscriber, "customer_id", seed, "callee", "called_msisdn")
    ev = ev.select(
        "event_id_pk", F.col("product_instance_id_pk").alias("product_instance_id_fk"),
        "calling_msisdn", "called_msisdn",
        F.timestamp_add("SECOND", seconds, F.col("_day").cast("timestamp_ntz")).alias("date_costed_event"),
        F.when(kind == "call", (F.floor(ops.u(seed, "duration", "event_id_pk") * 299) + 1).cast("int"))
        .alias("duration"),
        F.when(kind == "sms", F.col("sms_segments")).alias("number_of_sms"),
        F.when(kind == "data", (F.floor(ops.u(seed, "megabytes", "event_id_pk") * 4500) + 500).cast("int"))
        .alias("number_of_data"),
        "event_type",
        F.when(kind != "data", pick_by_weight(ops.u(seed, "direction", "event_id_pk"),
                                                  [("incoming", 0.5), ("outgoing", 0.5)])).alias("direction"),
        (ops.u(seed, "roaming", "event_id_pk") < 0.3).cast("int").alias("roaming"))
    return rating.rate_usage(ev, pi, product).drop("product_id")
