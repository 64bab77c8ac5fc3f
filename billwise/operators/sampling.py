"""Seeded, partition-independent sampling and assignment over tables.

Every draw is ``u(seed, salt, key)``: a hash of the row's key, so a row's
value does not depend on partitioning, retries or the engine.  Parents are
drawn by rank: the parent table is numbered 0..n-1 and the child joins on
``floor(u * n)``, an equi-join instead of any per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions.billing import pick_by_weight, sms_segments, uniform_draw
from billwise.operators.numbering import number_rows, number_within_groups
from billwise.operators.rating import product_rates

DEFAULT_SEED = 42

# Language shares of the customer base.
LANGUAGE_WEIGHTS = [("English", 0.76), ("French", 0.21), ("Chinese", 0.03)]

# Sales channels, in draw order.
CHANNELS = ["Web site", "Mobile app", "Physical shop", "Call center"]

# Channel weights (web, app, shop, call centre) by age band for owners paying by card.
CHANNEL_WEIGHTS_AUTOPAY = {
    "<=25": (0.25, 0.70, 0.04, 0.01),
    "26-35": (0.45, 0.45, 0.05, 0.05),
    "36-45": (0.50, 0.30, 0.10, 0.10),
    "46-55": (0.59, 0.31, 0.10, 0.0),
    ">=56": (0.70, 0.10, 0.10, 0.10),
}

# Usage type shares of generated traffic.
EVENT_TYPE_WEIGHTS = [("call", 0.6), ("sms", 0.15), ("data", 0.25)]

# Payment amounts: fixed values and their weights, used for one third of payments.
FIXED_AMOUNTS = [(10.0, 0.1), (15.0, 0.3), (50.0, 0.3), (90.0, 0.2), (140.0, 0.1)]
FIXED_SHARE = 1.0 / 3.0
AMOUNT_DEVIATION = 2.5

# SMS text length: normal with this mean and deviation (characters).
SMS_LENGTH_MEAN = 90.0
SMS_LENGTH_DEVIATION = 2.5


def u(seed: int, salt: str, key: str | Column) -> Column:
    return uniform_draw(seed, salt, F.col(key) if isinstance(key, str) else key)


def assign_weighted(df: DataFrame, key: str, categories: list[tuple[str, float]], salt: str,
                    seed: int = DEFAULT_SEED, name: str = "drawn") -> DataFrame:
    """Assign each row a category by fixed weights."""
    return df.withColumn(name, pick_by_weight(u(seed, salt, key), categories))


def without_autopay(weights: tuple[float, ...]) -> tuple[float, ...]:
    """Without card autopay, web sales move to the shop and app sales to the call centre."""
    web, app, shop, call = weights
    return (0.0, 0.0, shop + web, call + app)


def assign_channel(df: DataFrame, key: str, band: str, autopay: str, seed: int = DEFAULT_SEED,
                   salt: str = "channel", name: str = "channel") -> DataFrame:
    """Sales channel drawn with weights that depend on the owner's age band and autopay flag.

    The weight table is a handful of rows, so it is written as one CASE
    expression instead of a join.
    """
    draw = u(seed, salt, key)
    expr = None
    for band_name, weights in CHANNEL_WEIGHTS_AUTOPAY.items():
        for paying, w in (("Yes", weights), (None, without_autopay(weights))):
            cond = (F.col(band) == band_name) & (
                (F.col(autopay) == "Yes") if paying else ~F.coalesce(F.col(autopay) == "Yes", F.lit(False)))
            pick = pick_by_weight(draw, list(zip(CHANNELS, w)))
            expr = F.when(cond, pick) if expr is None else expr.when(cond, pick)
    return df.withColumn(name, expr)


def rank_parents(parent: DataFrame, parent_key: str) -> DataFrame:
    """Parents numbered 0..n-1 by key."""
    return number_rows(parent.select(parent_key).distinct(), [F.asc(parent_key)], 0, "_rank")


def sample_parent_keys(df: DataFrame, key: str, parent: DataFrame, parent_key: str,
                       seed: int = DEFAULT_SEED, salt: str = "parent", name: str | None = None) -> DataFrame:
    """Give each row a parent key drawn uniformly with replacement."""
    ranked = rank_parents(parent, parent_key)
    n = ranked.select(F.count(F.lit(1))).scalar()
    pick = F.floor(u(seed, salt, key) * n).cast("bigint")
    out = name or parent_key
    return (df.withColumn("_pick", pick)
            .join(ranked.select(F.col("_rank").alias("_pick"), F.col(parent_key).alias(out)), "_pick", "left")
            .drop("_pick"))


def sample_two_stage(events: DataFrame, key: str, product_instance: DataFrame, product: DataFrame,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Pick an eligible product uniformly for the row's usage type, then one of its subscriptions.

    Candidates are the products with a rate for the type and at least one
    subscription.  This is not uniform over subscriptions.  Subscriptions
    are numbered within their product in id ranges, so a product held by a
    third of all subscriptions is still numbered by many tasks.
    """
    held = product_instance.select(F.col("product_id_fk").alias("product_id")).distinct()
    cands = product_rates(product).join(held, "product_id", "left_semi")
    # At most (usage types x catalogue) rows.
    per_type = Window.partitionBy("event_type")
    cands = cands.select("event_type", "product_id",
                         (F.row_number().over(per_type.orderBy("product_id")) - 1).alias("_p"),
                         F.count(F.lit(1)).over(per_type).alias("_m"))
    m = cands.select("event_type", "_m").distinct()
    subs = product_instance.select("product_instance_id_pk", F.col("product_id_fk").alias("_prod"))
    ranked = number_within_groups(subs, "_prod", "product_instance_id_pk", "_s")
    k = subs.groupBy("_prod").agg(F.count(F.lit(1)).alias("_k"))
    picked = (events.join(m, "event_type", "left")
              .withColumn("_p", F.floor(u(seed, "product", key) * F.col("_m")).cast("int"))
              .join(cands.select("event_type", "_p", "product_id"), ["event_type", "_p"], "left")
              .join(k, F.col("product_id") == F.col("_prod"), "left").drop("_prod")
              .withColumn("_s", (F.floor(u(seed, "subscription", key) * F.col("_k")) + 1).cast("int")))
    numbered = ranked.select(F.col("_prod").alias("_rprod"), F.col("_s").alias("_rs"), "product_instance_id_pk")
    return (picked.join(numbered, (F.col("product_id") == F.col("_rprod")) & (F.col("_s") == F.col("_rs")), "left")
            .drop("_m", "_p", "_k", "_s", "_rprod", "_rs"))


def sample_in_range(df: DataFrame, key: str, lo: Column, hi: Column, seed: int = DEFAULT_SEED,
                    salt: str = "date", name: str = "drawn") -> DataFrame:
    """A date drawn uniformly between inclusive per-row bounds (NULL when hi < lo)."""
    span = F.datediff(hi, lo)
    offset = F.floor(u(seed, salt, key) * (span + 1)).cast("int")
    return df.withColumn(name, F.when(span >= 0, F.date_add(lo, offset)))


def normal_draw(seed: int, key: str, salt1: str, salt2: str, mean: Column, deviation: float) -> Column:
    """Box-Muller normal draw from two seeded uniforms."""
    a = u(seed, salt1, key)
    a = F.when(a == 0, F.lit(2.0 ** -32)).otherwise(a)
    b = u(seed, salt2, key)
    return mean + F.lit(deviation) * F.sqrt(-2 * F.log(a)) * F.cos(2 * F.pi() * b)


def sample_mixture(df: DataFrame, key: str, baseline: Column, seed: int = DEFAULT_SEED,
                   name: str = "amount") -> DataFrame:
    """Stand-in payment amounts: one third fixed values, the rest normal around ``baseline``."""
    fixed = pick_by_weight(u(seed, "fixed", key), [(str(v), w) for v, w in FIXED_AMOUNTS]).cast("double")
    normal = normal_draw(seed, key, "n1", "n2", baseline, AMOUNT_DEVIATION)
    return df.withColumn(name, F.when(u(seed, "mix", key) < F.lit(FIXED_SHARE), fixed).otherwise(normal))


def category_shares(frames: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Share of each value of categorical attributes: ``attribute`` is 'table.column'."""
    parts = []
    for attribute, (df, column) in frames.items():
        counts = (df.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).cast("string").alias("value"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(counts.select(F.lit(attribute).alias("attribute"), "value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The counts table is small (attributes x values); the share window runs over it.
    total = F.sum("row_count").over(Window.partitionBy("attribute"))
    return out.withColumn("share", (F.col("row_count") / total).cast("double"))


def fit_mixture(amounts: DataFrame, column: str = "amount", min_atom_share: float = 0.01) -> DataFrame:
    """Fit fixed amounts plus a normal component to observed amounts.

    A value carried by at least ``min_atom_share`` of all amounts is a fixed
    amount (continuous draws almost never repeat a value); the rest are
    summarised by a normal component's mean and deviation.  Rows:
    ('fixed', value, weight, NULL) and ('normal', mean, weight, deviation).
    """
    vals = amounts.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    per_value = vals.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    total = vals.select(F.count(F.lit(1))).scalar()
    flagged = per_value.withColumn("_atom", F.col("n") >= F.lit(min_atom_share) * total)
    fixed = (flagged.where("_atom")
             .select(F.lit("fixed").alias("component"), F.col("v").alias("value"),
                     (F.col("n") / total).alias("weight"), F.lit(None).cast("double").alias("deviation")))
    rest = flagged.where(~F.col("_atom"))
    normal = rest.agg(F.lit("normal").alias("component"),
                      (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("value"),
                      (F.sum("n") / total).alias("weight"),
                      F.sqrt((F.sum(F.col("v") * F.col("v") * F.col("n")) - F.pow(F.sum(F.col("v") * F.col("n")), 2)
                              / F.sum("n")) / (F.sum("n") - 1)).alias("deviation"))
    return fixed.unionByName(normal.where(F.col("weight").isNotNull()))


def sms_text_segments(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in message length (normal, 90 +- 2.5 characters) and its SMS segment count."""
    length = F.round(normal_draw(seed, key, "sms_len1", "sms_len2", F.lit(SMS_LENGTH_MEAN),
                                 SMS_LENGTH_DEVIATION)).cast("int")
    return df.withColumn("message_length", length).withColumn("sms_segments", sms_segments(F.col("message_length")))
