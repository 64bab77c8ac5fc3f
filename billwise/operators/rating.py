"""Rating usage, pricing charges and reading the product catalogue.

The catalogue is a fixed, small table (a few dozen products).  Joins to it
are left to Spark's size-checked automatic broadcast rather than a hint, so
a catalogue that ever grew past the threshold would fall back to a shuffle
join instead of flooding executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import billing
from billwise.operators.numbering import number_within_groups
from billwise.schemas import MONEY


def product_rates(product: DataFrame) -> DataFrame:
    """One row per product and usage type it can bill, with the unit rate.

    A rate of 0 (free) is kept; a NULL rate means the product cannot bill
    that type and gives no row.
    """
    stacked = product.select(
        "product_id",
        F.explode(F.array(*[F.struct(F.lit(t).alias("event_type"), F.col(c).alias("rate"))
                            for t, c in billing.RATE_COLUMNS.items()])).alias("r"))
    return (stacked.select("product_id", "r.event_type", F.col("r.rate").cast(MONEY).alias("rate"))
            .where(F.col("rate").isNotNull()))


def product_groups(product: DataFrame) -> DataFrame:
    """Each product's one-at-a-time group and whether it may be held repeatedly."""
    group = (F.when(F.col("product_type") == "Tariff", F.lit("Tariff"))
             .when(F.col("product_category") == "Video", F.lit("Video"))
             .when(F.col("product_category") == "Music", F.lit("Music")))
    return product.select("product_id", group.alias("group_name"),
                          (F.col("product_type") == "addon").alias("repeatable"))


def eligible_subscriptions(product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Per usage type, the subscriptions whose product can bill it."""
    rates = product_rates(product).select("product_id", "event_type")
    return (product_instance.select("product_instance_id_pk", "product_id_fk")
            .join(rates, F.col("product_id_fk") == F.col("product_id"))
            .select("event_type", "product_instance_id_pk", "product_id_fk"))


def subscription_products(product_instance: DataFrame, product: DataFrame,
                          product_columns: list[str]) -> DataFrame:
    """Subscriptions with the chosen product columns (NULL for an unknown product)."""
    pi = product_instance.select("product_instance_id_pk", "product_id_fk")
    cat = product.select("product_id", *product_columns)
    return pi.join(cat, pi["product_id_fk"] == cat["product_id"], "left").drop("product_id_fk")


def rate_usage(events: DataFrame, product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Events with ``product_id`` and rated ``cost``; unknown subscription or product gives NULLs.

    Events are joined to the subscription dimension (subscriptions already
    joined with the catalogue), so the fact table is shuffled once, on its
    subscription key.
    """
    subs = subscription_products(product_instance, product, list(billing.RATE_COLUMNS.values()))
    rated = events.join(subs, events["product_instance_id_fk"] == subs["product_instance_id_pk"], "left")
    cost = billing.usage_cost(F.col("event_type"), F.col("duration"), F.col("number_of_sms"),
                              F.col("number_of_data"), F.col("cost_for_call"),
                              F.col("cost_for_sms"), F.col("cost_for_data"))
    return rated.select(*[events[c] for c in events.columns], F.col("product_id"), cost.alias("cost"))


def price_charges(charges: DataFrame, product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Charges with ``product_id``, ``cost`` = the product's full price, and the recurring flag."""
    subs = subscription_products(product_instance, product, ["price", "recurrent"])
    priced = charges.join(subs, charges["product_instance_id_fk"] == subs["product_instance_id_pk"], "left")
    return priced.select(*[charges[c] for c in charges.columns], F.col("product_id"),
                         F.col("price").cast(MONEY).alias("cost"),
                         (F.col("recurrent") == "regularly").alias("event_type"))


def charge_counter(charges: DataFrame) -> DataFrame:
    """Number each subscription's charges 1..n in charge id order (not date order)."""
    return number_within_groups(charges, "product_instance_id_fk", "charge_id_pk", "charge_counter")


def normalize_usage(events: DataFrame) -> DataFrame:
    """Keep only the measures that belong to each usage type; clear the others."""
    t = F.col("event_type")
    return events.withColumns({
        "duration": F.when(t == "call", F.col("duration")),
        "number_of_sms": F.when(t == "sms", F.col("number_of_sms")),
        "number_of_data": F.when(t == "data", F.col("number_of_data")),
        "direction": F.when(t.isin("call", "sms"), F.col("direction")),
    })


def recurring_baseline(product: DataFrame) -> DataFrame:
    """The recurring price total over all products (the sampler's centre) and the true mean."""
    recurring = F.col("recurrent") == "regularly"
    return product.agg(
        (F.sum(F.when(recurring, F.col("price"))).cast("double")
         / F.count(F.lit(1)).cast("double")).alias("baseline"),
        F.avg(F.when(recurring, F.col("price"))).cast("double").alias("recurring_mean"))


def billed_call_minutes(events: DataFrame) -> DataFrame:
    """Calls with their billed minutes."""
    return (events.where(F.col("event_type") == "call")
            .select("event_id_pk", "duration", billing.billed_minutes(F.col("duration")).alias("billed_minutes")))


def sms_segment_counts(df: DataFrame, length: str) -> DataFrame:
    """Add ``sms_segments`` for a message-length column."""
    return df.withColumn("sms_segments", billing.sms_segments(F.col(length)))
