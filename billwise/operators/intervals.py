"""Periods in time: coverage islands, active months, calls at once and tariff chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.session import checkpoint_root

_OPEN_END = "9999-12-31"


def tariffs(product_instance: DataFrame, product: DataFrame) -> DataFrame:
    """Subscriptions to products of type 'Tariff' with a known activation date."""
    tariff_ids = product.where(F.col("product_type") == "Tariff").select(F.col("product_id").alias("_tariff"))
    return (product_instance.where(F.col("activation_date").isNotNull())
            .join(tariff_ids, F.col("product_id_fk") == F.col("_tariff"), "left_semi"))


def coverage_gaps(periods: DataFrame, owner: str, start: str, end: str) -> DataFrame:
    """Gaps between the islands formed by each owner's [start, end) periods (NULL end = open).

    A running maximum of the ends seen so far marks where a new island
    starts; the stretch before it is a gap.  Time before the first island
    and after the last is not a gap.  Empty periods cover nothing.

    Only the first period of each start date can open an island (any
    earlier period with the same start already reaches past it), so the
    periods are first reduced to the longest one per owner and start date.
    That aggregation combines map-side, and each owner's window then holds
    at most one row per distinct start date: its size is bounded by the
    calendar, not by how many periods one owner has.
    """
    open_end = F.to_date(F.lit(_OPEN_END))
    p = (periods.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
         .groupBy(F.col(owner).alias("_owner"), F.col(start).alias("_start"))
         .agg(F.max(F.coalesce(F.col(end), open_end)).alias("_end")))
    w = (Window.partitionBy("_owner").orderBy("_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = p.withColumn("_reach", F.max("_end").over(w))
    return (reach.where(F.col("_reach").isNotNull() & (F.col("_start") > F.col("_reach")))
            .select(F.col("_owner").alias(owner), F.col("_reach").alias("gap_start"),
                    F.col("_start").alias("gap_end"),
                    F.datediff(F.col("_start"), F.col("_reach")).alias("gap_days")))


def active_months(periods: DataFrame, owner: str, start: str, end: str, last_month: Column) -> DataFrame:
    """Each owner's ``months``: the calendar months up to ``last_month`` that a [start, end) period has a day in.

    The list of an owner holds each month once, so the calendar bounds it, however many periods there are.
    """
    last_day = F.least(F.date_sub(F.col(end), 1), F.last_day(last_month))  # NULL end: open
    return (periods.where((F.col(end).isNull() | (F.col(end) > F.col(start))) & (F.trunc(F.col(start), "month") <= last_month))
            .select(F.col(owner), F.trunc(F.col(start), "month").alias("_first"), F.trunc(last_day, "month").alias("_last")).distinct()
            .select(owner, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
            .groupBy(owner).agg(F.collect_set("_month").alias("months")))


def most_at_once(periods: DataFrame, owner: str, start: str, end: str) -> DataFrame:
    """Each owner's greatest number of [start, end) periods in progress at once (``peak``), and when first (``first_at``).

    Periods are counted day by day, and one that runs past midnight takes part in each of its days.  So an owner
    with very many periods is spread over as many tasks as there are days.
    """
    day = F.explode(F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY")))
    days = periods.select(F.col(owner), F.col(start), F.col(end), day.alias("_day"))
    steps = days.select(owner, "_day", F.inline(F.array(
        F.struct(F.greatest(F.col(start), F.col("_day").cast("timestamp_ntz")).alias("_at"), F.lit(1).alias("_step")),
        F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_step"))))).where(F.to_date("_at") == F.col("_day"))
    # A range frame takes all steps of one moment together: a period that starts as another ends adds nothing.
    so_far = Window.partitionBy(owner, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.withColumn("_running", F.sum("_step").over(so_far)).groupBy(owner)
            .agg(F.max("_running").alias("peak"), F.min_by("_at", F.struct(-F.col("_running"), "_at")).alias("first_at")))


def chain_roots(nodes: DataFrame, predecessor: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest given each node's predecessor.

    ``nodes`` has ``id``; ``predecessor`` has ``id`` and ``pred``.  Pointer
    jumping halves the remaining distance each round, so a chain of any
    length needs about log2(length) joins.  Each round is written with a
    reliable checkpoint, which cuts the lineage so that a lost executor
    never replays earlier rounds.
    """
    checkpoint_root(nodes.sparkSession)
    state = (nodes.select("id").join(predecessor, "id", "left")
             .select("id", F.coalesce("pred", "id").alias("anc"),
                     F.when(F.col("pred").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"))
             .checkpoint(eager=True))
    while True:
        hop = state.select(F.col("id").alias("_id"), F.col("anc").alias("_anc"),
                           F.col("dist").alias("_dist"))
        nxt = (state.join(hop, state["anc"] == hop["_id"], "left")
               .select("id", F.coalesce("_anc", "anc").alias("anc"),
                       (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
                       F.coalesce(F.col("_anc") != F.col("anc"), F.lit(False)).alias("_moved"))
               .checkpoint(eager=True))
        state = nxt.drop("_moved")
        if nxt.where(F.col("_moved")).isEmpty():
            return state.select("id", F.col("anc").alias("root"), (F.col("dist") + 1).alias("depth"))
