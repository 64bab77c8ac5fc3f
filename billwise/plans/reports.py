"""Reporting jobs: customer totals, bills, balances, revenue, usage summaries and feed audits.

Facts are aggregated down to the subscription (or subscription and month)
before they meet the subscription and customer tables, so the large
shuffles carry partial aggregates rather than raw usage rows, and a hot
subscription collapses to one row per partition before the exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwise.operators import intervals, rating
from billwise.operators.customers import subscription_profile
from billwise.operators.layers import STAMP, with_upload_in_force
from billwise.plans.billing import first_charges, first_events, first_payments
from billwise.plans.common_sql import (AGE_BAND_CASE, FIRST_CHARGES, FIRST_EVENTS, FIRST_PAYMENTS,
                                       PRICED_CHARGES, RATED_EVENTS, with_ctes)
from billwise.functions.billing import RATE_COLUMNS, billed_minutes
from billwise.schemas import TOTAL
from billwise.session import run_folder
from billwise.sources.scratch import small_tasks, stored
from billwise.sources.tables import Tables



def _zero() -> F.Column:
    return F.lit(0).cast(TOTAL)


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast(TOTAL)


def _count0(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _money0(c: str) -> F.Column:
    return F.coalesce(F.col(c), _zero()).cast(TOTAL).alias(c)


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def _measured_usage(usage: DataFrame, *by: F.Column, also: tuple[F.Column, ...] = ()) -> DataFrame:
    """Events, minutes, messages and megabytes per subscription (``sub``) and ``by``, and what ``also`` sums up.

    They are summed before they meet the rates.  This is exact in decimal, and a subscription with very much usage is
    combined before it is shuffled.
    """
    measures = {"call": billed_minutes(F.col("duration")), "sms": F.col("number_of_sms"), "data": F.col("number_of_data")}
    return usage.groupBy(F.col("product_instance_id_fk").alias("sub"), *by).agg(
        F.count(F.lit(1)).alias("events"), *also,
        *[F.sum(F.when(F.col("event_type") == kind, value)).cast("decimal(15,0)").alias(kind) for kind, value in measures.items()])


def _cost(prices: dict[str, str]) -> F.Column:
    """Sum of the measures times their prices, both given by column name; a missing one costs nothing."""
    return sum((F.coalesce(F.col(measure) * F.col(price), _zero()) for measure, price in prices.items()), _zero()).cast(TOTAL)


def _usage_per_subscription(t: Tables, usage: DataFrame, *by: F.Column) -> DataFrame:
    """Events and their cost per subscription (``sub``) and ``by``."""
    summed = _measured_usage(usage, *by)
    subs = rating.subscription_products(t.product_instance, t.product, list(RATE_COLUMNS.values()))
    joined = summed.join(subs, summed["sub"] == subs["product_instance_id_pk"], "left")
    return joined.select(*[c for c in summed.columns if c not in RATE_COLUMNS], _cost(RATE_COLUMNS).alias("usage_cost"))


def _charges_per_subscription(t: Tables) -> DataFrame:
    priced = rating.price_charges(first_charges(t), t.product_instance, t.product)
    return (priced.groupBy(F.col("product_instance_id_fk").alias("sub"))
            .agg(F.count(F.lit(1)).alias("charges"), _money_sum("cost").alias("charge_cost")))


def customer_totals(spark: SparkSession, tables_root: str) -> DataFrame:
    """One row per customer: subscriptions, usage, charges and payments with money totals."""
    t = Tables(spark, tables_root)
    pi = t.product_instance.select("product_instance_id_pk", "customer_id_fk", "termination_date")
    per_sub = (pi.join(_usage_per_subscription(t, first_events(t)), pi["product_instance_id_pk"] == F.col("sub"), "left")
               .drop("sub"))
    charges = _charges_per_subscription(t)
    per_sub = per_sub.join(charges, per_sub["product_instance_id_pk"] == charges["sub"], "left").drop("sub")
    per_owner = per_sub.groupBy("customer_id_fk").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("termination_date").isNull()).alias("open_subscriptions"),
        F.sum("events").alias("events"), F.sum("usage_cost").alias("usage_cost"),
        F.sum("charges").alias("charges"), F.sum("charge_cost").alias("charge_cost"))
    paid = (first_payments(t).groupBy(F.col("customer_id_fk").alias("payer"))
            .agg(F.count(F.lit(1)).alias("payments"), _money_sum("amount").alias("paid")))
    s = t.subscriber.select("customer_id")
    out = (s.join(per_owner, s["customer_id"] == per_owner["customer_id_fk"], "left")
           .join(paid, s["customer_id"] == paid["payer"], "left"))
    return out.select("customer_id", _count0("subscriptions"), _count0("open_subscriptions"),
                      _count0("events"), _money0("usage_cost"), _count0("charges"),
                      _money0("charge_cost"), _count0("payments"), _money0("paid"))


CUSTOMER_TOTALS_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS, FIRST_CHARGES, PRICED_CHARGES, FIRST_PAYMENTS) + """
, ev AS (SELECT product_instance_id_fk AS sub, count(*) AS events, coalesce(sum(cost), 0) AS usage_cost
         FROM rated_events GROUP BY 1),
  ch AS (SELECT product_instance_id_fk AS sub, count(*) AS charges, coalesce(sum(cost), 0) AS charge_cost
         FROM priced_charges GROUP BY 1),
  owner AS (
    SELECT pi.customer_id_fk, count(*) AS subscriptions,
           count(*) FILTER (WHERE pi.termination_date IS NULL) AS open_subscriptions,
           sum(ev.events) AS events, sum(ev.usage_cost) AS usage_cost,
           sum(ch.charges) AS charges, sum(ch.charge_cost) AS charge_cost
    FROM product_instance pi LEFT JOIN ev ON ev.sub = pi.product_instance_id_pk
    LEFT JOIN ch ON ch.sub = pi.product_instance_id_pk GROUP BY 1),
  paid AS (SELECT customer_id_fk, count(*) AS payments, coalesce(sum(amount), 0) AS paid
           FROM first_payments GROUP BY 1)
SELECT s.customer_id, coalesce(o.subscriptions, 0) AS subscriptions,
  coalesce(o.open_subscriptions, 0) AS open_subscriptions, coalesce(o.events, 0) AS events,
  CAST(coalesce(o.usage_cost, 0) AS DECIMAL(38,4)) AS usage_cost, coalesce(o.charges, 0) AS charges,
  CAST(coalesce(o.charge_cost, 0) AS DECIMAL(38,4)) AS charge_cost, coalesce(p.payments, 0) AS payments,
  CAST(coalesce(p.paid, 0) AS DECIMAL(38,4)) AS paid
FROM subscriber s LEFT JOIN owner o ON o.customer_id_fk = s.customer_id
LEFT JOIN paid p ON p.customer_id_fk = s.customer_id"""


def _owned(per_sub: DataFrame, t: Tables) -> DataFrame:
    """Per-subscription aggregates moved to the subscription's known owner."""
    pi = t.product_instance.select("product_instance_id_pk", "customer_id_fk", "product_id_fk")
    known = t.subscriber.select(F.col("customer_id").alias("_known"))
    return (per_sub.join(pi, per_sub["sub"] == pi["product_instance_id_pk"])
            .join(known, F.col("customer_id_fk") == F.col("_known"), "left_semi")
            .withColumnRenamed("customer_id_fk", "customer_id"))


def customer_monthly_bill(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly bill per customer: rated usage plus priced charges in each calendar month."""
    t = Tables(spark, tables_root)
    usage = _usage_per_subscription(t, first_events(t).where(F.col("date_costed_event").isNotNull()),
                                    _month("date_costed_event").alias("month"))
    charges = (rating.price_charges(first_charges(t), t.product_instance, t.product)
               .where(F.col("date_charge").isNotNull())
               .groupBy(F.col("product_instance_id_fk").alias("sub"), _month("date_charge").alias("month"))
               .agg(_money_sum("cost").alias("charge_cost")))
    u = _owned(usage, t).groupBy("customer_id", "month").agg(F.sum("usage_cost").alias("usage_cost"))
    c = _owned(charges, t).groupBy("customer_id", "month").agg(F.sum("charge_cost").alias("charge_cost"))
    both = u.join(c, ["customer_id", "month"], "full")
    return both.select("customer_id", "month", _money0("usage_cost"), _money0("charge_cost"),
                       (F.coalesce("usage_cost", _zero()) + F.coalesce("charge_cost", _zero()))
                       .cast(TOTAL).alias("total_cost"))


CUSTOMER_MONTHLY_BILL_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS, FIRST_CHARGES, PRICED_CHARGES) + """
, items AS (
  SELECT product_instance_id_fk AS sub, date_trunc('month', date_costed_event)::DATE AS month,
         cost AS usage_cost, NULL::DECIMAL(18,4) AS charge_cost
  FROM rated_events WHERE date_costed_event IS NOT NULL
  UNION ALL
  SELECT product_instance_id_fk, date_trunc('month', date_charge)::DATE, NULL, cost
  FROM priced_charges WHERE date_charge IS NOT NULL)
SELECT s.customer_id, i.month,
  CAST(coalesce(sum(i.usage_cost), 0) AS DECIMAL(38,4)) AS usage_cost,
  CAST(coalesce(sum(i.charge_cost), 0) AS DECIMAL(38,4)) AS charge_cost,
  CAST(coalesce(sum(i.usage_cost), 0) + coalesce(sum(i.charge_cost), 0) AS DECIMAL(38,4)) AS total_cost
FROM items i JOIN product_instance pi ON i.sub = pi.product_instance_id_pk
JOIN subscriber s ON pi.customer_id_fk = s.customer_id
GROUP BY s.customer_id, i.month"""


def late_billing_adjustments(spark: SparkSession, tables_root: str, close_days: int = 0) -> DataFrame:
    """Monthly bills that changed after their month was closed, because usage or charges arrived late, and by how much.

    A month closes ``close_days`` days after the first day of the next one.  The first arrival of an event or charge decides
    whether it was in time.
    """
    t = Tables(spark, tables_root)

    def late(happened: str) -> F.Column:
        close = F.date_add(F.add_months(_month(happened), 1), close_days).cast("timestamp_ntz")
        return (F.col("received_at") > close).alias("late")

    usage = _usage_per_subscription(t, first_events(t).where(F.col("date_costed_event").isNotNull()),
                                    _month("date_costed_event").alias("month"), late("date_costed_event"))
    charges = (rating.price_charges(first_charges(t), t.product_instance, t.product).where(F.col("date_charge").isNotNull())
               .groupBy(F.col("product_instance_id_fk").alias("sub"), _month("date_charge").alias("month"), late("date_charge"))
               .agg(F.count(F.lit(1)).alias("items"), _money_sum("cost").alias("cost")))
    items = usage.select("sub", "month", "late", F.col("events").alias("items"), F.col("usage_cost").alias("cost")).unionByName(charges)
    return (_owned(items, t).groupBy("customer_id", "month")
            .agg(F.coalesce(F.sum(F.when(F.col("late"), F.col("items"))), F.lit(0)).alias("late_items"),
                 F.coalesce(F.sum(F.when(~F.col("late"), F.col("cost"))), _zero()).cast(TOTAL).alias("closed_cost"),
                 F.coalesce(F.sum(F.when(F.col("late"), F.col("cost"))), _zero()).cast(TOTAL).alias("late_cost"))
            .where("late_items > 0"))


LATE_BILLING_ADJUSTMENTS_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS, FIRST_CHARGES, PRICED_CHARGES) + """
, items AS (
  SELECT product_instance_id_fk AS sub, date_costed_event AS day, received_at, cost FROM rated_events WHERE date_costed_event IS NOT NULL
  UNION ALL SELECT product_instance_id_fk, date_charge, received_at, cost FROM priced_charges WHERE date_charge IS NOT NULL),
judged AS (SELECT *, received_at > date_trunc('month', day) + INTERVAL 1 MONTH AS late FROM items)
SELECT s.customer_id, date_trunc('month', i.day)::DATE AS month, count(*) FILTER (WHERE late) AS late_items,
  CAST(coalesce(sum(cost) FILTER (WHERE NOT late), 0) AS DECIMAL(38,4)) AS closed_cost,
  CAST(coalesce(sum(cost) FILTER (WHERE late), 0) AS DECIMAL(38,4)) AS late_cost
FROM judged i JOIN product_instance pi ON i.sub = pi.product_instance_id_pk JOIN subscriber s ON pi.customer_id_fk = s.customer_id
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0"""


def tariff_advice(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each tariff subscription's real usage priced under every tariff, with the cheapest one.

    Usage is summed up per subscription first.  The tariffs, a few rows of the catalogue, then go along as one array.
    """
    t = Tables(spark, tables_root)
    measure = (F.when(F.col("event_type") == "call", F.col("duration")).when(F.col("event_type") == "sms", F.col("number_of_sms"))
               .when(F.col("event_type") == "data", F.col("number_of_data")))
    events = first_events(t).where(F.col("date_costed_event").isNotNull() & measure.isNotNull())
    usage = (_measured_usage(events, _month("date_costed_event").alias("month")).groupBy("sub")
             .agg(F.count(F.lit(1)).alias("months"), *[F.sum(kind).cast("decimal(15,0)").alias(kind) for kind in RATE_COLUMNS]))
    tariffs = t.product.where("product_type = 'Tariff'").select("product_id", "price", *RATE_COLUMNS.values())

    def cost(tariff: F.Column) -> F.Column:
        """NULL without a price, or without a rate for something that was used."""
        used = [F.when(F.col(kind).isNull(), _zero()).otherwise(F.col(kind) * tariff[rate]) for kind, rate in RATE_COLUMNS.items()]
        return sum(used, tariff["price"] * F.col("months").cast("decimal(9,0)")).cast(TOTAL)

    offers = tariffs.agg(F.collect_list(F.struct(*tariffs.columns))).scalar()
    priced = F.transform("offers", lambda x: F.struct(cost(x).alias("cost"), x["product_id"].alias("product_id")))
    best = F.array_min(F.filter(priced, lambda x: x["cost"].isNotNull()))
    subs = t.product_instance.select("product_instance_id_pk", "product_id_fk")
    own = tariffs.select(F.col("product_id"), F.struct(*tariffs.columns).alias("own"))
    return (usage.join(subs, usage["sub"] == subs["product_instance_id_pk"]).join(own, F.col("product_id_fk") == own["product_id"])
            .withColumn("offers", offers)
            .select("product_instance_id_pk", "months", "product_id", cost(F.col("own")).alias("current_cost"), best.alias("best"))
            .select("product_instance_id_pk", "months", "product_id", "current_cost", F.col("best.product_id").alias("best_product_id"),
                    F.col("best.cost").alias("best_cost")))


TARIFF_ADVICE_SQL = with_ctes(FIRST_EVENTS) + """
, used AS (
  SELECT product_instance_id_fk AS sub, event_type AS kind, date_trunc('month', date_costed_event) AS month,
    CASE event_type WHEN 'call' THEN CAST(trunc(duration / 60) AS INTEGER) + 1
      WHEN 'sms' THEN number_of_sms WHEN 'data' THEN number_of_data END AS n
  FROM first_events WHERE date_costed_event IS NOT NULL),
months AS (SELECT sub, count(DISTINCT month) AS months FROM used WHERE n IS NOT NULL GROUP BY sub),
sums AS (SELECT sub, kind, sum(n) AS n FROM used WHERE n IS NOT NULL GROUP BY sub, kind),
offers AS (
  SELECT m.sub, m.months, t.product_id, CASE WHEN bool_and(t.price IS NOT NULL AND r.rate IS NOT NULL)
    THEN CAST(any_value(t.price) * m.months + sum(s.n * r.rate) AS DECIMAL(38,4)) END AS cost
  FROM months m JOIN sums s ON m.sub = s.sub CROSS JOIN (SELECT * FROM product WHERE product_type = 'Tariff') t
  JOIN (SELECT product_id, unnest(['call', 'sms', 'data']) AS kind, unnest([cost_for_call, cost_for_sms, cost_for_data]) AS rate FROM product) r
    ON r.product_id = t.product_id AND r.kind = s.kind
  GROUP BY m.sub, m.months, t.product_id),
best AS (SELECT sub, product_id, cost FROM offers WHERE cost IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY sub ORDER BY cost, product_id) = 1)
SELECT pi.product_instance_id_pk, o.months, o.product_id, o.cost AS current_cost, b.product_id AS best_product_id, b.cost AS best_cost
FROM product_instance pi JOIN offers o ON o.sub = pi.product_instance_id_pk AND o.product_id = pi.product_id_fk
LEFT JOIN best b ON b.sub = o.sub"""


def customer_balance(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per customer: everything billed minus everything paid over the whole history."""
    totals = customer_totals(spark, tables_root)
    billed = (F.col("usage_cost") + F.col("charge_cost")).cast(TOTAL)
    return totals.select("customer_id", billed.alias("billed"), "paid",
                         (billed - F.col("paid")).cast(TOTAL).alias("balance"))


CUSTOMER_BALANCE_SQL = """
SELECT customer_id, CAST(usage_cost + charge_cost AS DECIMAL(38,4)) AS billed, paid,
       CAST(usage_cost + charge_cost - paid AS DECIMAL(38,4)) AS balance
FROM (""" + CUSTOMER_TOTALS_SQL + """) totals"""


def unpaid_bills(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly bills still open when a customer's payments settle the oldest bills first."""
    t = Tables(spark, tables_root)
    bills = customer_monthly_bill(spark, tables_root).where("total_cost > 0").select("customer_id", "month", "total_cost")
    money = first_payments(t).groupBy(F.col("customer_id_fk").alias("payer")).agg(F.greatest(_money_sum("amount"), _zero()).alias("_money"))
    so_far = F.sum("total_cost").over(Window.partitionBy("customer_id").orderBy("month"))  # one row a month
    left = F.least(F.col("total_cost"), so_far - F.coalesce("_money", _zero())).cast(TOTAL)
    return (bills.join(money, F.col("customer_id") == F.col("payer"), "left")
            .select("customer_id", "month", "total_cost", left.alias("open_amount")).where("open_amount > 0"))


UNPAID_BILLS_SQL = with_ctes(FIRST_PAYMENTS) + """
, bills AS (SELECT customer_id, month, total_cost FROM (""" + CUSTOMER_MONTHLY_BILL_SQL + """) b WHERE total_cost > 0),
money AS (SELECT customer_id_fk, greatest(coalesce(sum(amount), 0), 0) AS paid FROM first_payments GROUP BY 1),
due AS (
  SELECT a.customer_id, a.month, a.total_cost, coalesce(any_value(m.paid), 0) AS paid,
    coalesce(sum(b.total_cost), 0) AS before
  FROM bills a LEFT JOIN bills b ON b.customer_id = a.customer_id AND b.month < a.month
  LEFT JOIN money m ON m.customer_id_fk = a.customer_id GROUP BY ALL)
SELECT customer_id, month, total_cost,
  CAST(total_cost - greatest(least(paid - before, total_cost), 0) AS DECIMAL(38,4)) AS open_amount
FROM due WHERE paid - before < total_cost"""


def rebill_historic_prices(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly bills at today's prices beside the same bills at the prices in force when usage and charges happened.

    Usage is summed up per subscription, month and upload of the prices, which leaves almost as many rows as there is usage.
    So the bills are worked out in small tasks and stored.
    """
    t = Tables(spark, tables_root)
    prices = {**RATE_COLUMNS, "charges": "price"}

    def catalogue(rows: DataFrame, side: str, *extra: F.Column) -> DataFrame:
        return rows.select(F.col("product_id").alias(f"{side}_id"), *extra, *[F.col(c).alias(f"{side}_{c}") for c in prices.values()])

    usage = with_upload_in_force(first_events(t).where("date_costed_event IS NOT NULL"), "date_costed_event", t.product_snapshot)
    charges = with_upload_in_force(first_charges(t).where("date_charge IS NOT NULL"), "date_charge", t.product_snapshot)
    items = _measured_usage(usage, _month("date_costed_event").alias("month"), F.col("upload")).unionByName(
        charges.groupBy(F.col("product_instance_id_fk").alias("sub"), _month("date_charge").alias("month"), "upload")
        .agg(F.count(F.lit(1)).cast("decimal(15,0)").alias("charges")), allowMissingColumns=True)
    now = catalogue(t.product, "now")
    then = catalogue(t.product_snapshot, "then", F.col(STAMP).alias("_of")).distinct()
    priced = (_owned(items, t).join(now, F.col("product_id_fk") == F.col("now_id"), "left")
              .join(then, (F.col("product_id_fk") == F.col("then_id")) & (F.col("upload") == F.col("_of")), "left"))
    totals = priced.groupBy("customer_id", "month").agg(
        *[F.sum(_cost({m: f"{side}_{c}" for m, c in prices.items()})).cast(TOTAL).alias(f"total_{side}") for side in ("now", "then")])
    with small_tasks(spark):
        totals = stored(totals, f"{run_folder(spark, 'rebill_historic_prices')}/totals")
    return totals.withColumn("difference", (F.col("total_now") - F.col("total_then")).cast(TOTAL))


REBILL_HISTORIC_PRICES_SQL = with_ctes(FIRST_EVENTS, FIRST_CHARGES) + """
, items AS (
  SELECT product_instance_id_fk AS sub, date_costed_event AS at, event_type AS kind,
    CASE event_type WHEN 'call' THEN CAST(trunc(duration / 60) AS INTEGER) + 1
      WHEN 'sms' THEN number_of_sms WHEN 'data' THEN number_of_data END AS n
  FROM first_events WHERE date_costed_event IS NOT NULL
  UNION ALL SELECT product_instance_id_fk, date_charge, 'charge', 1 FROM first_charges WHERE date_charge IS NOT NULL),
uploads AS (SELECT DISTINCT date_of_upload AS u FROM product_snapshot),
dated AS (SELECT i.*, coalesce((SELECT max(u) FROM uploads WHERE u <= i.at), (SELECT min(u) FROM uploads)) AS u FROM items i),
rates AS (
  SELECT *, unnest(['call', 'sms', 'data', 'charge']) AS kind,
    unnest([cost_for_call, cost_for_sms, cost_for_data, price]) AS rate
  FROM (SELECT DISTINCT NULL::TIMESTAMP AS u, product_id, cost_for_call, cost_for_sms, cost_for_data, price FROM product
        UNION ALL SELECT DISTINCT date_of_upload, product_id, cost_for_call, cost_for_sms, cost_for_data, price FROM product_snapshot)),
totals AS (
  SELECT s.customer_id, CAST(date_trunc('month', d.at) AS DATE) AS month,
    CAST(coalesce(sum(d.n * a.rate), 0) AS DECIMAL(38,4)) AS total_now, CAST(coalesce(sum(d.n * b.rate), 0) AS DECIMAL(38,4)) AS total_then
  FROM dated d JOIN product_instance pi ON d.sub = pi.product_instance_id_pk JOIN subscriber s ON pi.customer_id_fk = s.customer_id
  LEFT JOIN rates a ON a.u IS NULL AND a.product_id = pi.product_id_fk AND a.kind = d.kind
  LEFT JOIN rates b ON b.u = d.u AND b.product_id = pi.product_id_fk AND b.kind = d.kind
  GROUP BY 1, 2)
SELECT *, CAST(total_now - total_then AS DECIMAL(38,4)) AS difference FROM totals"""


def peak_simultaneous_calls(spark: SparkSession, tables_root: str) -> DataFrame:
    """Subscriptions with several calls in progress at once: a cloned SIM, or a shared business line."""
    calls = (first_events(Tables(spark, tables_root)).where("event_type = 'call' AND date_costed_event IS NOT NULL AND duration > 0")
             .select("product_instance_id_fk", "date_costed_event",
                     F.expr("date_costed_event + make_dt_interval(0, 0, 0, duration)").alias("_end")))
    return (intervals.most_at_once(calls, "product_instance_id_fk", "date_costed_event", "_end").where("peak >= 2")
            .select("product_instance_id_fk", F.col("peak").alias("peak_calls"), "first_at"))


PEAK_SIMULTANEOUS_CALLS_SQL = with_ctes(FIRST_EVENTS) + """
, calls AS (
  SELECT event_id_pk, product_instance_id_fk AS sub, date_costed_event AS a, date_costed_event + to_seconds(duration) AS b
  FROM first_events WHERE event_type = 'call' AND date_costed_event IS NOT NULL AND duration > 0),
running AS (  -- the number in progress can only grow when a call starts
  SELECT x.sub, x.a, count(DISTINCT y.event_id_pk) AS n
  FROM calls x JOIN calls y ON y.sub = x.sub AND y.a <= x.a AND y.b > x.a GROUP BY x.sub, x.a)
SELECT sub AS product_instance_id_fk, max(n) AS peak_calls, arg_max(a, (n, -epoch_us(a))) AS first_at
FROM running GROUP BY sub HAVING max(n) >= 2"""


def revenue_by_product_month(spark: SparkSession, tables_root: str) -> DataFrame:
    """Revenue per product and calendar month, split into usage and charge revenue."""
    t = Tables(spark, tables_root)
    summed = _measured_usage(first_events(t).where("date_costed_event IS NOT NULL"), _month("date_costed_event").alias("month"))
    subs = rating.subscription_products(t.product_instance, t.product, list(RATE_COLUMNS.values())).where("product_id IS NOT NULL")
    usage = (summed.join(subs, summed["sub"] == subs["product_instance_id_pk"]).withColumn("cost", _cost(RATE_COLUMNS))
             .groupBy("product_id", "month").agg(F.sum("events").alias("events"), _money_sum("cost").alias("usage_revenue")))
    charges = (rating.price_charges(first_charges(t), t.product_instance, t.product)
               .where(F.col("product_id").isNotNull() & F.col("date_charge").isNotNull())
               .groupBy("product_id", _month("date_charge").alias("month"))
               .agg(F.count(F.lit(1)).alias("charges"), _money_sum("cost").alias("charge_revenue")))
    both = usage.join(charges, ["product_id", "month"], "full")
    return both.select("product_id", "month", _count0("events"), _money0("usage_revenue"),
                       _count0("charges"), _money0("charge_revenue"))


REVENUE_BY_PRODUCT_MONTH_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS, FIRST_CHARGES, PRICED_CHARGES) + """
, items AS (
  SELECT product_id, date_trunc('month', date_costed_event)::DATE AS month, 1 AS ev, cost AS ucost,
         0 AS ch, NULL::DECIMAL(18,4) AS ccost
  FROM rated_events WHERE product_id IS NOT NULL AND date_costed_event IS NOT NULL
  UNION ALL
  SELECT product_id, date_trunc('month', date_charge)::DATE, 0, NULL, 1, cost
  FROM priced_charges WHERE product_id IS NOT NULL AND date_charge IS NOT NULL)
SELECT product_id, month, CAST(sum(ev) AS BIGINT) AS events,
  CAST(coalesce(sum(ucost), 0) AS DECIMAL(38,4)) AS usage_revenue, CAST(sum(ch) AS BIGINT) AS charges,
  CAST(coalesce(sum(ccost), 0) AS DECIMAL(38,4)) AS charge_revenue
FROM items GROUP BY product_id, month"""


def daily_usage_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily usage volumes and rated cost per usage type."""
    t = Tables(spark, tables_root)
    usage = first_events(t).where(F.col("event_type").isin("call", "sms", "data") & F.col("date_costed_event").isNotNull())
    totals = {"total_seconds": "duration", "total_sms": "number_of_sms", "total_mb": "number_of_data"}
    summed = _measured_usage(usage, F.to_date("date_costed_event").alias("day"), F.col("event_type"), also=(
        F.count_if(F.col("roaming") == 1).alias("roaming_events"), *[F.sum(column).alias(name) for name, column in totals.items()]))
    subs = rating.subscription_products(t.product_instance, t.product, list(RATE_COLUMNS.values()))
    rated = summed.join(subs, summed["sub"] == subs["product_instance_id_pk"], "left").withColumn("cost", _cost(RATE_COLUMNS))
    return (rated.groupBy("day", "event_type")
            .agg(F.sum("events").alias("events"), F.sum("roaming_events").alias("roaming_events"),
                 *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in totals],
                 _money_sum("cost").alias("total_cost")))


DAILY_USAGE_SUMMARY_SQL = with_ctes(FIRST_EVENTS, RATED_EVENTS) + """
SELECT CAST(date_costed_event AS DATE) AS day, event_type, count(*) AS events,
  count(*) FILTER (WHERE roaming = 1) AS roaming_events,
  CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_seconds,
  CAST(coalesce(sum(number_of_sms), 0) AS BIGINT) AS total_sms,
  CAST(coalesce(sum(number_of_data), 0) AS BIGINT) AS total_mb,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(38,4)) AS total_cost
FROM rated_events
WHERE event_type IN ('call', 'sms', 'data') AND date_costed_event IS NOT NULL
GROUP BY 1, 2"""


def active_subscriptions_on_date(spark: SparkSession, tables_root: str,
                                 as_of: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Point-in-time count of active subscriptions per product."""
    pi = Tables(spark, tables_root).product_instance
    day = F.lit(as_of)
    active = (F.col("activation_date") <= day) & (F.col("termination_date").isNull()
                                                  | (F.col("termination_date") > day))
    return pi.where(active).groupBy("product_id_fk").agg(F.count(F.lit(1)).alias("active"))


ACTIVE_SUBSCRIPTIONS_ON_DATE_SQL = """
SELECT product_id_fk, count(*) AS active FROM product_instance
WHERE activation_date <= DATE '2021-12-31'
  AND (termination_date IS NULL OR termination_date > DATE '2021-12-31')
GROUP BY product_id_fk"""


def tariff_coverage_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    """Periods in which a customer had no tariff between two tariff periods."""
    t = Tables(spark, tables_root)
    return intervals.coverage_gaps(intervals.tariffs(t.product_instance, t.product),
                                   "customer_id_fk", "activation_date", "termination_date")


TARIFF_COVERAGE_GAPS_SQL = """
WITH p AS (
  SELECT pi.customer_id_fk, pi.activation_date AS s, coalesce(pi.termination_date, DATE '9999-12-31') AS e
  FROM product_instance pi JOIN product pr ON pi.product_id_fk = pr.product_id
  WHERE pr.product_type = 'Tariff' AND pi.activation_date IS NOT NULL
    AND (pi.termination_date IS NULL OR pi.termination_date > pi.activation_date)),
r AS (
  SELECT *, max(e) OVER (PARTITION BY customer_id_fk ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p)
SELECT customer_id_fk, reach AS gap_start, s AS gap_end, CAST(s - reach AS INTEGER) AS gap_days
FROM r WHERE reach IS NOT NULL AND s > reach"""


def channel_mix_by_age_band(spark: SparkSession, tables_root: str) -> DataFrame:
    """Share of subscriptions sold through each channel by the owner's age band and autopay flag."""
    t = Tables(spark, tables_root)
    owners = t.subscriber.select(F.col("customer_id").alias("_owner"))
    subs = (t.product_instance.select("product_instance_id_pk", "customer_id_fk", "distribution_channel")
            .join(owners, F.col("customer_id_fk") == F.col("_owner"), "left_semi"))
    prof = subscription_profile(subs, t.subscriber)
    counts = (prof.groupBy("age_band", "autopay_card", "distribution_channel")
              .agg(F.count(F.lit(1)).alias("subscriptions")))
    # The grouped table is tiny (bands x flags x channels); the window runs over it.
    share = F.col("subscriptions") / F.sum("subscriptions").over(Window.partitionBy("age_band", "autopay_card"))
    return counts.withColumn("share", share.cast("double"))


_YEARS = "date_sub('year', s.data_of_birth, DATE '2022-01-01')"

CHANNEL_MIX_BY_AGE_BAND_SQL = f"""
WITH prof AS (
  SELECT {AGE_BAND_CASE.format(years=_YEARS)} AS age_band, s.autopay_card, pi.distribution_channel
  FROM product_instance pi JOIN subscriber s ON pi.customer_id_fk = s.customer_id),
c AS (SELECT age_band, autopay_card, distribution_channel, count(*) AS subscriptions
      FROM prof GROUP BY ALL)
SELECT *, subscriptions / sum(subscriptions) OVER (PARTITION BY age_band, autopay_card) AS share FROM c"""


def payment_method_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly payments per payment method (spaces trimmed, lower case), counts and amounts."""
    pay = first_payments(Tables(spark, tables_root)).where(F.col("date_payment").isNotNull())
    method = F.lower(F.btrim(F.col("payment_method"), F.lit(" ")))
    return (pay.groupBy(_month("date_payment").alias("month"), method.alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"), _money_sum("amount").alias("amount")))


PAYMENT_METHOD_MIX_SQL = with_ctes(FIRST_PAYMENTS) + """
SELECT date_trunc('month', date_payment)::DATE AS month, lower(trim(payment_method, ' ')) AS method,
       count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount
FROM first_payments WHERE date_payment IS NOT NULL GROUP BY 1, 2"""


def top_subscriptions_by_usage(spark: SparkSession, tables_root: str, k: int = 10) -> DataFrame:
    """The k subscriptions with the most usage records (a top-k report)."""
    per_sub = (first_events(Tables(spark, tables_root))
               .groupBy("product_instance_id_fk").agg(F.count(F.lit(1)).alias("events")))
    top = per_sub.orderBy(F.desc("events"), F.asc_nulls_first("product_instance_id_fk")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc_nulls_first("product_instance_id_fk")))
    return top.select(rank.cast("int").alias("rank"), "product_instance_id_fk", "events")


TOP_SUBSCRIPTIONS_BY_USAGE_SQL = with_ctes(FIRST_EVENTS) + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, product_instance_id_fk NULLS FIRST) AS INTEGER) AS rank,
       product_instance_id_fk, events
FROM (SELECT product_instance_id_fk, count(*) AS events FROM first_events GROUP BY 1)
ORDER BY events DESC, product_instance_id_fk NULLS FIRST LIMIT 10"""


def tariff_chains(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each tariff's chain root and depth, where a tariff starts the day the previous one ends."""
    t = Tables(spark, tables_root)
    tar = intervals.tariffs(t.product_instance, t.product).select(
        F.col("product_instance_id_pk").alias("id"), "customer_id_fk",
        F.col("activation_date").alias("act"), F.col("termination_date").alias("term"))
    lasting = tar.where(F.col("term").isNull() | (F.col("term") > F.col("act")))
    a = lasting.select(F.col("id").alias("a_id"), F.col("customer_id_fk").alias("a_cust"),
                       F.col("term").alias("a_term"))
    pred = (lasting.join(a, (F.col("customer_id_fk") == F.col("a_cust")) & (F.col("act") == F.col("a_term"))
                         & (F.col("id") != F.col("a_id")))
            .groupBy("id").agg(F.min("a_id").alias("pred")))
    roots = intervals.chain_roots(tar.select("id"), pred)
    return (tar.join(roots, "id")
            .select(F.col("id").alias("product_instance_id_pk"), "customer_id_fk",
                    F.col("root").alias("chain_root"), F.col("depth").cast("int")))


TARIFF_CHAINS_SQL = """
WITH RECURSIVE tar AS (
  SELECT pi.product_instance_id_pk AS id, pi.customer_id_fk, pi.activation_date AS act,
         pi.termination_date AS term
  FROM product_instance pi JOIN product p ON pi.product_id_fk = p.product_id
  WHERE p.product_type = 'Tariff' AND pi.activation_date IS NOT NULL),
lasting AS (SELECT * FROM tar WHERE term IS NULL OR term > act),
pred AS (
  SELECT b.id, min(a.id) AS pred FROM lasting b JOIN lasting a
    ON a.customer_id_fk = b.customer_id_fk AND b.act = a.term AND a.id <> b.id GROUP BY b.id),
walk(id, cur, depth) AS (
  SELECT id, id, 1 FROM tar
  UNION ALL
  SELECT w.id, p.pred, w.depth + 1 FROM walk w JOIN pred p ON p.id = w.cur)
SELECT t.id AS product_instance_id_pk, t.customer_id_fk, w.cur AS chain_root, w.depth
FROM tar t JOIN (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id) w
  ON t.id = w.id"""


def approx_distinct_callers(spark: SparkSession, tables_root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct calling numbers per month (HyperLogLog++, mergeable partial sketches)."""
    ev = Tables(spark, tables_root).costed_event
    return (ev.where(F.col("date_costed_event").isNotNull() & F.col("calling_msisdn").isNotNull())
            .groupBy(_month("date_costed_event").alias("month"))
            .agg(F.approx_count_distinct("calling_msisdn", rsd).alias("callers")))


def usage_duration_quantiles(spark: SparkSession, tables_root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate call duration percentiles (50, 90, 99) per product, for tariff design."""
    t = Tables(spark, tables_root)
    calls = (first_events(t).where((F.col("event_type") == "call") & F.col("duration").isNotNull())
             .select("product_instance_id_fk", "duration"))
    pi = t.product_instance.select("product_instance_id_pk", "product_id_fk")
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (calls.join(pi, F.col("product_instance_id_fk") == F.col("product_instance_id_pk"))
            .groupBy(F.col("product_id_fk").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("product_id", "calls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def late_usage_report(spark: SparkSession, tables_root: str, max_delay_hours: int = 48) -> DataFrame:
    """Usage that arrived more than ``max_delay_hours`` after it happened (or with no event time)."""
    ev = first_events(Tables(spark, tables_root))
    micros = F.timestamp_diff("MICROSECOND", F.col("date_costed_event"), F.col("received_at"))
    delay = F.floor(micros / F.lit(3600000000)).cast("bigint")
    return (ev.select("event_id_pk", "date_costed_event", F.col("received_at").alias("first_received_at"),
                      delay.alias("delay_hours"))
            .where(F.col("delay_hours").isNull() | (F.col("delay_hours") > max_delay_hours)))


LATE_USAGE_REPORT_SQL = with_ctes(FIRST_EVENTS) + """
SELECT * FROM (
  SELECT event_id_pk, date_costed_event, received_at AS first_received_at,
    CAST(floor(date_diff('microsecond', date_costed_event, received_at) / 3600000000.0) AS BIGINT)
      AS delay_hours
  FROM first_events) x
WHERE delay_hours IS NULL OR delay_hours > 48"""


def redelivered_usage_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage ids delivered more than once, and whether the copies agree."""
    ev = Tables(spark, tables_root).costed_event
    body = F.struct(*[c for c in ev.columns if c not in ("event_id_pk", "received_at")])
    return (ev.groupBy("event_id_pk")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_distinct("received_at").alias("distinct_arrivals"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.min(body).eqNullSafe(F.max(body)).alias("identical"))
            .where(F.col("arrivals") >= 2))


REDELIVERED_USAGE_REPORT_SQL = """
SELECT event_id_pk, count(*) AS arrivals, count(DISTINCT received_at) AS distinct_arrivals,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT (product_instance_id_fk, calling_msisdn, called_msisdn, date_costed_event, duration,
                  number_of_sms, number_of_data, event_type, direction, roaming)) = 1 AS identical
FROM costed_event GROUP BY event_id_pk HAVING count(*) >= 2"""


def fact_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows and distinct ids of the three fact tables, side by side and named."""
    t = Tables(spark, tables_root)
    frames = [t.get(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                           F.count_distinct(F.col(t.get(n).columns[0])).alias("id_count"))
              for n in ("payment", "charge", "costed_event")]
    return reduce(DataFrame.unionByName, frames)


FACT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, count(DISTINCT {k}) AS id_count FROM {n}"
    for n, k in [("payment", "payment_id_pk"), ("charge", "charge_id_pk"), ("costed_event", "event_id_pk")])


def table_has_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Whether each of the six tables holds any row (the bootstrap load's emptiness test).

    Each test reads at most one row: the limit is the test itself.
    """
    t = Tables(spark, tables_root)
    names = ("product", "subscriber", "product_instance", "costed_event", "charge", "payment")
    frames = [t.get(n).select(F.lit(1).alias("_one")).limit(1)
              .agg(F.lit(n).alias("table_name"), (F.count(F.lit(1)) > 0).alias("has_rows")) for n in names]
    return reduce(DataFrame.unionByName, frames)


TABLE_HAS_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, EXISTS (SELECT 1 FROM {n}) AS has_rows"
    for n in ("product", "subscriber", "product_instance", "costed_event", "charge", "payment"))
