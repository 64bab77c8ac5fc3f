"""One clean layer from its first fill on: later deliveries and arrivals go to the same tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwise import schemas
from billwise.operators import increments as inc
from billwise.operators import rating
from billwise.operators.layers import union_all
from billwise.plans import deliveries, layers, loads
from billwise.plans.common_sql import with_ctes
from billwise.session import run_folder
from billwise.sources.files import replace_partitioned
from billwise.sources.scratch import stored
from billwise.sources.tables import Tables

DEFAULT_CUTOVER = dt.datetime(2021, 7, 1)
_AMOUNTS = {"costed_event": "cost", "charge": "cost", "payment": "amount"}


def fill_layer(spark: SparkSession, tables_root: str, cutover: dt.datetime, layer_root: str) -> DataFrame:
    """Bootstrap the layer with the three base tables and the facts that arrived before ``cutover``."""
    t = Tables(spark, tables_root)
    before = F.col(schemas.ARRIVAL) < F.lit(cutover).cast("timestamp_ntz")
    inputs = {name: t.get(name).where(before) if name in schemas.FACT_TABLES else t.get(name) for name in schemas.CLEAN_TABLES}
    return layers.bootstrap_clean_layer(spark, inputs, f"{layer_root}/clean", f"{layer_root}/quarantine")


def deliver_customers(spark: SparkSession, tables_root: str, layer_root: str) -> None:
    """Ingest the delivered subscriber files that the layer has not seen; its own customers count as stored."""
    nobody = spark.createDataFrame([], schemas.SUBSCRIBER)
    deliveries.ingest_delivery_batch(spark, Tables(spark, tables_root).subscriber_delivery, inc.new_label("files"), nobody, layer_root)


def load_arrivals(spark: SparkSession, tables_root: str, since: dt.datetime, layer_root: str) -> None:
    """Load the facts that arrived from ``since`` on, against the parents, rates and prices stored in the layer."""
    t, clean, quarantine = Tables(spark, tables_root), f"{layer_root}/clean", f"{layer_root}/quarantine"
    arrived = F.col(schemas.ARRIVAL) >= F.lit(since).cast("timestamp_ntz")
    product, subscriber, subscriptions = (inc.clean_table(spark, clean, n) for n in ("product", "subscriber", "product_instance"))
    label = inc.new_label("load")
    for name, load, parents in (("costed_event", loads.load_usage_batch, (subscriptions, product)),
                                ("charge", loads.load_charge_batch, (subscriptions, product)),
                                ("payment", loads.load_payment_batch, (subscriber,))):
        load(spark, t.get(name).where(arrived), label, *parents, f"{clean}/{name}", f"{quarantine}/{name}")


def layer_growth(spark: SparkSession, layer_root: str) -> DataFrame:
    """Rows of every clean table from its first fill and from later, and the money in the fact tables."""
    first = (F.col(inc.BATCH) == inc.BOOTSTRAP).cast("bigint")
    money = lambda name: (F.coalesce(F.sum(_AMOUNTS[name]), F.lit(0)) if name in _AMOUNTS else F.lit(None)).cast(schemas.TOTAL)
    return union_all([inc.clean_table(spark, f"{layer_root}/clean", name).agg(
        F.lit(name).alias("table_name"), F.coalesce(F.sum(first), F.lit(0)).alias("bootstrapped_rows"),
        F.coalesce(F.sum(1 - first), F.lit(0)).alias("appended_rows"), money(name).alias("amount")) for name in schemas.CLEAN_TABLES])


def clean_layer_lifecycle(spark: SparkSession, tables_root: str, cutover: dt.datetime = DEFAULT_CUTOVER,
                          layer_root: str | None = None) -> DataFrame:
    """Fill a clean layer once, then append delivered customers and later facts to it; return each table's growth.

    Repeating any stage on the same ``layer_root`` changes nothing.
    """
    layer_root = layer_root or run_folder(spark, "clean_layer_lifecycle")
    fill_layer(spark, tables_root, cutover, layer_root)
    deliver_customers(spark, tables_root, layer_root)
    load_arrivals(spark, tables_root, cutover, layer_root)
    return layer_growth(spark, layer_root)


def _later_sql(name: str, parent_column: str, parent: str, parent_key: str) -> str:
    key = schemas.KEYS[name]
    return f"""{name}_later AS (
  SELECT * EXCLUDE (received_at) FROM (
    SELECT * FROM {name} WHERE received_at >= TIMESTAMP '2021-07-01' AND {key} NOT IN (SELECT {key} FROM {name}_ok)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at) = 1)
  WHERE {parent_column} IN (SELECT {parent_key} FROM {parent}))"""


_COST_SQL = {
    "costed_event": """CASE WHEN f.event_type = 'call' THEN p.cost_for_call * (CAST(trunc(f.duration / 60) AS INTEGER) + 1)
      WHEN f.event_type = 'sms' THEN p.cost_for_sms * f.number_of_sms
      WHEN f.event_type = 'data' THEN p.cost_for_data * f.number_of_data END""",
    "charge": "p.price",
}

CLEAN_LAYER_LIFECYCLE_SQL = with_ctes(
    *layers.accepted_rows_sql("received_at < TIMESTAMP '2021-07-01'"),
    "subscriber_later AS (" + deliveries.SUBSCRIBER_FILE_INGEST_SQL.replace("FROM subscriber)", "FROM subscriber_ok)") + ")",
    "customers AS (SELECT customer_id FROM subscriber_ok UNION ALL SELECT customer_id FROM subscriber_later)",
    _later_sql("costed_event", "product_instance_id_fk", "product_instance_ok", "product_instance_id_pk"),
    _later_sql("charge", "product_instance_id_fk", "product_instance_ok", "product_instance_id_pk"),
    _later_sql("payment", "customer_id_fk", "customers", "customer_id"),
) + "\nUNION ALL ".join([
    *[f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}_ok) AS bootstrapped_rows, {later} AS appended_rows, NULL AS amount"
      for n, later in (("product", "0"), ("subscriber", "(SELECT count(*) FROM subscriber_later)"), ("product_instance", "0"))],
    *[f"""SELECT '{n}', (SELECT count(*) FROM {n}_ok), (SELECT count(*) FROM {n}_later),
  (SELECT coalesce(sum(CAST({cost} AS DECIMAL(18,4))), 0) FROM (SELECT * FROM {n}_ok UNION ALL SELECT * FROM {n}_later) f
   JOIN product_instance_ok s ON f.product_instance_id_fk = s.product_instance_id_pk LEFT JOIN product_ok p ON s.product_id_fk = p.product_id)"""
      for n, cost in _COST_SQL.items()],
    """SELECT 'payment', (SELECT count(*) FROM payment_ok), (SELECT count(*) FROM payment_later),
  (SELECT coalesce(sum(amount), 0) FROM (SELECT * FROM payment_ok UNION ALL SELECT * FROM payment_later))"""])


# For every table that has parents: its foreign keys with the parent's table and key; the first one is reported.
_PARENTS = {
    "product_instance": [("customer_id_fk", "subscriber", "customer_id"), ("product_id_fk", "product", "product_id")],
    "costed_event": [("product_instance_id_fk", "product_instance", "product_instance_id_pk")],
    "charge": [("product_instance_id_fk", "product_instance", "product_instance_id_pk")],
    "payment": [("customer_id_fk", "subscriber", "customer_id")],
}
# The first fill names the columns without a parent, an hourly load the kind of parent.
_ONLY_ORPHANED = r"^(orphan:\w+(,orphan:\w+)*|unknown (subscription|customer))$"


def _complete(spark: SparkSession, name: str, released: DataFrame, clean: str) -> DataFrame:
    """Released rows with what the clean table adds: the cost of usage and charges, and each charge's number."""
    if name not in ("costed_event", "charge"):
        return released
    subscriptions, products = (inc.clean_table(spark, clean, n) for n in ("product_instance", "product"))
    if name == "costed_event":
        return rating.rate_usage(released.drop("cost"), subscriptions, products).drop("product_id")
    return rating.price_charges(released.drop("cost", "event_type", "charge_counter"), subscriptions, products).drop("product_id")


def _renumber_charges(spark: SparkSession, released: DataFrame, clean: str, work: str) -> None:
    """Number all charges of the subscriptions that gain some, and rewrite only the batches that hold such charges."""
    charges = inc.clean_table(spark, clean, "charge")
    gaining = released.select(F.col("product_instance_id_fk").alias("_gains")).distinct()
    theirs = charges.join(gaining, F.col("product_instance_id_fk") == F.col("_gains"), "left_semi")
    numbers = rating.charge_counter(theirs.drop("charge_counter")).select(F.col("charge_id_pk").alias("_id"), F.col("charge_counter").alias("_n"))
    batches = theirs.select(F.col(inc.BATCH).alias("_batch")).distinct()
    rewritten = (charges.join(batches, F.col(inc.BATCH) == F.col("_batch"), "left_semi")
                 .join(numbers, F.col("charge_id_pk") == F.col("_id"), "left")
                 .withColumn("charge_counter", F.coalesce("_n", "charge_counter")).drop("_id", "_n"))
    (stored(rewritten, f"{work}/renumbered").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(inc.BATCH).parquet(f"{clean}/charge"))


def replay_quarantine(spark: SparkSession, layer_root: str) -> DataFrame:
    """Store quarantined rows whose parents have been stored since, and take them out of the quarantine.

    Only rows that were rejected for a missing parent alone are tried, subscriptions before the facts that need them.  Returns
    each row tried: ``table_name``, ``row_key``, ``parent_key`` and ``released``.  A run that was cut short can be repeated: a row that
    it had stored already only leaves the quarantine.
    """
    clean, work, label, tried_rows = f"{layer_root}/clean", run_folder(spark, "quarantine-replay"), inc.new_label("replay"), []
    for name, parents in _PARENTS.items():
        key, quarantine = schemas.KEYS[name], f"{layer_root}/quarantine/{name}"
        kept = inc.read_stored(spark, quarantine, T.StructType([*schemas.CLEAN[name].fields, T.StructField("reason", T.StringType())]))
        judged = kept.withColumn("tried", F.col("reason").rlike(_ONLY_ORPHANED))
        found = F.col("tried")
        for column, parent, parent_key in parents:
            known = inc.clean_table(spark, clean, parent).select(F.col(parent_key).alias(f"_{column}")).distinct()
            judged = judged.join(known, F.col(column) == F.col(f"_{column}"), "left")
            found = found & F.col(f"_{column}").isNotNull()
        judged = stored(judged.select(*kept.columns, "tried", found.alias("released")), f"{work}/{name}")
        tried_rows.append(judged.where("tried").select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
                                                       F.col(parents[0][0]).alias("parent_key"), "released"))
        released = judged.where("released").drop("tried", "released", "reason", inc.BATCH)
        if released.isEmpty():
            continue
        fresh = inc.unseen(released, key, inc.clean_table(spark, clean, name), label)
        inc.write_batch(stored(_complete(spark, name, fresh, clean), f"{work}/{name}-released"), f"{clean}/{name}", label)
        if name == "charge":
            _renumber_charges(spark, released, clean, work)
        replace_partitioned(judged.where("NOT released").drop("tried", "released"), quarantine, [inc.BATCH])
    return union_all(tried_rows)


def quarantine_replay(spark: SparkSession, tables_root: str, layer_root: str | None = None) -> DataFrame:
    """Fill a clean layer, deliver further customers to it, and try again what had been waiting for them."""
    layer_root = layer_root or run_folder(spark, "quarantine_replay")
    layers.clean_layer_bootstrap(spark, tables_root, layer_root)
    deliver_customers(spark, tables_root, layer_root)
    return replay_quarantine(spark, layer_root)


def _tried_sql(name: str, released: str) -> str:
    key = schemas.KEYS[name]
    whole = " AND ".join(f"{c} IS NOT NULL" for c in schemas.REQUIRED[name])
    return f"""{name}_tried AS (
  SELECT *, {released} AS released FROM {name}_rows WHERE {whole} AND {key} NOT IN (SELECT {key} FROM {name}_ok)
  QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"""


_SUBSCRIPTION_NOW_KNOWN = "product_instance_id_fk IN (SELECT product_instance_id_pk FROM product_instance_tried WHERE released)"

QUARANTINE_REPLAY_SQL = with_ctes(
    *layers.accepted_rows_sql(),
    "subscriber_later AS (" + deliveries.SUBSCRIBER_FILE_INGEST_SQL.replace("FROM subscriber)", "FROM subscriber_ok)") + ")",
    "customers AS (SELECT customer_id FROM subscriber_ok UNION ALL SELECT customer_id FROM subscriber_later)",
    _tried_sql("product_instance", "customer_id_fk IN (SELECT customer_id FROM customers) AND product_id_fk IN (SELECT product_id FROM product_ok)"),
    _tried_sql("costed_event", _SUBSCRIPTION_NOW_KNOWN), _tried_sql("charge", _SUBSCRIPTION_NOW_KNOWN),
    _tried_sql("payment", "customer_id_fk IN (SELECT customer_id FROM customers)"),
) + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, {schemas.KEYS[n]} AS row_key, {parents[0][0]} AS parent_key, released FROM {n}_tried"
    for n, parents in _PARENTS.items())
