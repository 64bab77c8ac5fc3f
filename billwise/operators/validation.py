"""Table validation: each check returns the violating rows; an empty result passes.

Not-null, primary-key and foreign-key checks block a load; the business-rule
checks are reports.  All of them are joins and aggregations, so they scale
with the tables and never bring rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import billing
from billwise.schemas import ARRIVAL, KEYS, REQUIRED

# The five relationships of the billing model: child table, column -> parent table, key.
FOREIGN_KEYS = [
    ("product_instance", "customer_id_fk", "subscriber", "customer_id"),
    ("product_instance", "product_id_fk", "product", "product_id"),
    ("costed_event", "product_instance_id_fk", "product_instance", "product_instance_id_pk"),
    ("charge", "product_instance_id_fk", "product_instance", "product_instance_id_pk"),
    ("payment", "customer_id_fk", "subscriber", "customer_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_violations(name: str, df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """(table_name, row_key, column_name) for each required column that is NULL."""
    key = df.columns[0]
    required = required or REQUIRED[name]
    flagged = df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in required])).alias("column_name"))
    return (flagged.where(F.col("column_name").isNotNull())
            .select(F.lit(name).alias("table_name"), "row_key", "column_name").distinct())


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_violations(n, df) for n, df in tables.items()])


def key_conflicts(name: str, df: DataFrame) -> DataFrame:
    """Keys that are NULL or carried by two or more distinct rows (arrival stamp ignored)."""
    key = df.columns[0]
    rows = df.drop(ARRIVAL).distinct()
    return (rows.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("key_value").isNull() | (F.col("distinct_rows") >= 2))
            .select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "distinct_rows"))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_conflicts(n, df) for n, df in tables.items()])


def orphans(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent (anti join on the key)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    row_key = child.columns[0]
    return (child.select(F.col(row_key).alias("row_key"), F.col(column).alias("missing_key"))
            .where(F.col("missing_key").isNotNull())
            .join(keys, F.col("missing_key") == F.col("_parent_key"), "left_anti")
            .select(F.lit(f"{child_name}.{column}").alias("relationship"),
                    F.col("row_key").cast("bigint"), F.col("missing_key").cast("bigint"))
            .distinct())


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphans(tables[c], c, col, tables[p], pk) for c, col, p, pk in FOREIGN_KEYS])


def exclusive_overlaps(product_instance: DataFrame, product: DataFrame,
                       groups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Pairs of one customer's subscriptions in one exclusive group whose periods overlap.

    Periods run from activation to termination (NULL = open); touching ends
    are legal.  Rather than pairing every two subscriptions of a customer,
    each period is cut into the calendar months it spans, and a later-
    starting subscription is only paired with periods alive in the month it
    starts: the join is on (customer, group, month), so its output grows
    with the overlaps, not with the square of the customer's history.
    """
    if groups is None:
        groups = {"Tariff": product.where(F.col("product_type") == "Tariff").select("product_id")}
    members = _union([g.select(F.lit(name).alias("group_name"), "product_id") for name, g in groups.items()])
    subs = (product_instance.where(F.col("activation_date").isNotNull())
            .join(members, F.col("product_id_fk") == F.col("product_id"))
            .select("customer_id_fk", "group_name", F.col("product_instance_id_pk").alias("id"),
                    F.col("activation_date").alias("start"), F.col("termination_date").alias("end")))
    # Open periods only need months up to the latest start in their (customer, group).
    last_start = subs.groupBy("customer_id_fk", "group_name").agg(F.max("start").alias("_last_start"))
    spans = (subs.join(last_start, ["customer_id_fk", "group_name"])
             .withColumn("_to", F.least(F.coalesce(F.col("end"), F.col("_last_start")), F.col("_last_start")))
             .where(F.col("_to") >= F.col("start"))
             .withColumn("month", F.explode(F.sequence(_month(F.col("start")), _month(F.col("_to")),
                                                       F.expr("interval 1 month"))))
             .select("customer_id_fk", "group_name", "month",
                     F.col("id").alias("a_id"), F.col("start").alias("a_start"), F.col("end").alias("a_end")))
    starts = subs.select("customer_id_fk", "group_name", _month(F.col("start")).alias("month"),
                         F.col("id").alias("b_id"), F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    a_first = ((F.col("a_start") < F.col("b_start"))
               | ((F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))))
    overlap = ((F.col("a_end").isNull() | (F.col("b_start") < F.col("a_end")))
               & (F.col("b_end").isNull() | (F.col("a_start") < F.col("b_end"))))
    pairs = (spans.join(starts, ["customer_id_fk", "group_name", "month"])
             .where(a_first & overlap & (F.col("a_id") != F.col("b_id"))))
    return pairs.select("customer_id_fk", "group_name",
                        F.least("a_id", "b_id").alias("first_id"),
                        F.greatest("a_id", "b_id").alias("second_id"))


def _month(c):
    return F.trunc(c, "month")


def open_tariff_violations(customer: DataFrame, product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Active customers with subscriptions but not exactly one open tariff."""
    tariffs = product.where(F.col("product_type") == "Tariff").select(F.col("product_id").alias("_tariff"))
    subs = product_instance.join(tariffs, F.col("product_id_fk") == F.col("_tariff"), "left")
    per_owner = subs.groupBy("customer_id_fk").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("_tariff").isNotNull() & F.col("termination_date").isNull()).alias("open_tariffs"))
    active = customer.where(F.col("status") == "active").select("customer_id")
    return (active.join(per_owner, F.col("customer_id") == F.col("customer_id_fk"))
            .where(F.col("open_tariffs") != 1)
            .select("customer_id", "subscriptions", "open_tariffs"))


def inactive_with_open(customer: DataFrame, product_instance: DataFrame) -> DataFrame:
    """Open subscriptions whose owner is inactive."""
    inactive = customer.where(F.col("status") == "inactive").select(F.col("customer_id").alias("_owner"))
    return (product_instance.where(F.col("termination_date").isNull())
            .join(inactive, F.col("customer_id_fk") == F.col("_owner"), "left_semi")
            .select("product_instance_id_pk", "customer_id_fk", "product_id_fk", "activation_date"))


def self_calls(events: DataFrame) -> DataFrame:
    return (events.where(F.col("calling_msisdn") == F.col("called_msisdn"))
            .select("event_id_pk", "calling_msisdn", "event_type"))


USAGE_TYPES = ("call", "sms", "data")
_MEASURE = {"call": "duration", "sms": "number_of_sms", "data": "number_of_data"}


def usage_measure_problems(events: DataFrame) -> DataFrame:
    """(event, problem) for unknown types and measures or direction that do not fit the type."""
    t = F.col("event_type")
    known = t.isin(*USAGE_TYPES)
    missing = reduce(lambda a, b: a | b, [(t == k) & F.col(m).isNull() for k, m in _MEASURE.items()])
    foreign = reduce(lambda a, b: a | b, [(t != k) & F.col(m).isNotNull() for k, m in _MEASURE.items()])
    direction = (((t == "data") & F.col("direction").isNotNull())
                 | (t.isin("call", "sms") & F.col("direction").isNull()))
    problems = F.array(
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_type")),
        F.when(known & missing, F.lit("missing_measure")),
        F.when(known & foreign, F.lit("foreign_measure")),
        F.when(known & direction, F.lit("direction")))
    return (events.select("event_id_pk", "event_type", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def ineligible_usage(events: DataFrame, product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Usage whose existing product cannot bill its type (the rate is NULL; 0 is eligible)."""
    pi = product_instance.select("product_instance_id_pk", "product_id_fk")
    cat = product.select("product_id", *billing.RATE_COLUMNS.values())
    rate = (F.when(F.col("event_type") == "call", F.col("cost_for_call"))
            .when(F.col("event_type") == "sms", F.col("cost_for_sms"))
            .otherwise(F.col("cost_for_data")))
    return (events.where(F.col("event_type").isin(*USAGE_TYPES))
            .join(pi, F.col("product_instance_id_fk") == F.col("product_instance_id_pk"))
            .join(cat, F.col("product_id_fk") == F.col("product_id"))
            .where(rate.isNull())
            .select("event_id_pk", "product_instance_id_fk", "product_id", "event_type"))
