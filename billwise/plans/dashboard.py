"""The dashboard mart: every charge with its subscription's usage, customer and product.

The mart's meaning, kept from the original weekly job, is

    charge LEFT JOIN (product_instance INNER JOIN costed_event
                      LEFT JOIN customer LEFT JOIN product)

on the subscription key.  A subscription with e >= 1 usage records and c
charges gives e x c rows; a charge whose subscription has no usage (or does
not exist) gives one row with only ``charge_date`` set.  Usage without a
charge never appears.

Plan shape, chosen for scale:

* the subscription dimension (subscriptions + customer + catalogue) is
  built once and joined to the charges, which are far fewer than the usage,
  so usage is never gathered by subscription: a busy one would fill a task;
* the outer join is split into an inner join (rows with usage) and an anti
  join (charges without usage);
* the inner join is spread by the rows that come out, usage times charges,
  so a subscription with much of both is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators.arrivals import earliest_arrival
from billwise.operators.fanout import join_in_cells, pair_counts
from billwise.operators.layers import latest_snapshot
from billwise.plans.common_sql import FIRST_CHARGES, FIRST_EVENTS, with_ctes
from billwise.session import mart_folder
from billwise.sources.files import overwrite_sink
from billwise.sources.scratch import setting
from billwise.sources.tables import Tables

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "termination_date",
                    "email", "age", "geo", "msisdn"]
PRODUCT_COLUMNS = ["product_id", "allowance_data", "product_type"]
USAGE_COLUMNS = ["direction", "event_type", "calling_msisdn", "event_date"]
DASHBOARD_COLUMNS = CUSTOMER_COLUMNS + PRODUCT_COLUMNS + USAGE_COLUMNS + ["charge_date"]
COMPACT_COLUMNS = [c for c in DASHBOARD_COLUMNS if c not in ("age", "geo")]


def dashboard(customer: DataFrame, product_instance: DataFrame, product: DataFrame,
              events: DataFrame, charges: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Build the dashboard rows from deduplicated usage and charges.

    ``counts`` says how much usage and how many charges each subscription has, if that is cheaper to know than by counting here.
    """
    sub = "product_instance_id_fk"
    counts = pair_counts(charges, sub, events, sub) if counts is None else counts
    pi = product_instance.select("product_instance_id_pk", "customer_id_fk", "product_id_fk")
    cust = customer.select(*CUSTOMER_COLUMNS)
    cat = product.select(*PRODUCT_COLUMNS)
    subs = (pi.join(cust, pi["customer_id_fk"] == cust["customer_id"], "left")
            .join(cat, pi["product_id_fk"] == cat["product_id"], "left")
            .drop("customer_id_fk", "product_id_fk"))
    usage = events.select(
        F.col("product_instance_id_fk").alias("_usage_sub"), F.col("event_id_pk").alias("_event"), "direction", "event_type",
        "calling_msisdn", F.col("date_costed_event").alias("event_date"))
    ch = charges.select(F.col("product_instance_id_fk").alias("_charge_sub"), F.col("charge_id_pk").alias("_charge"),
                        F.col("date_charge").alias("charge_date"))
    described = ch.join(subs, ch["_charge_sub"] == subs["product_instance_id_pk"], "inner")
    matched = join_in_cells(described, "_charge_sub", "_charge", usage, "_usage_sub", "_event", counts)
    # Only keys are needed to tell which subscriptions have usage.
    used_subs = usage.select("_usage_sub").distinct().join(pi, F.col("_usage_sub") == pi["product_instance_id_pk"], "left_semi")
    unmatched = ch.join(used_subs, ch["_charge_sub"] == used_subs["_usage_sub"], "left_anti")
    typed_nulls = {c: F.lit(None).cast(matched.schema[c].dataType).alias(c)
                   for c in DASHBOARD_COLUMNS if c != "charge_date"}
    return (matched.select(*DASHBOARD_COLUMNS)
            .unionByName(unmatched.select(*[typed_nulls.get(c, F.col(c)) for c in DASHBOARD_COLUMNS])))


def _dashboard_inputs(t: Tables, customer: DataFrame) -> DataFrame:
    return dashboard(customer, t.product_instance, t.product,
                     earliest_arrival(t.costed_event, "event_id_pk"),
                     earliest_arrival(t.charge, "charge_id_pk"),
                     # Repeated arrivals may count here: only the spread over tasks depends on it.
                     pair_counts(t.charge, "product_instance_id_fk", t.costed_event, "product_instance_id_fk"))


def write_mart(rows: DataFrame, target: str) -> None:
    """Replace a mart.  Spark splits a hot subscription here even if the session does not ask for it."""
    with setting(rows.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"):
        overwrite_sink(rows, target)


def dashboard_mart(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """Rebuild the dashboard mart whole and return it as written."""
    t = Tables(spark, tables_root)
    target = target or mart_folder(spark, "dashboard")
    write_mart(_dashboard_inputs(t, t.subscriber), target)
    return spark.read.parquet(target)


def dashboard_compact(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """The dashboard rows without ``age`` and ``geo``, written as their own mart."""
    t = Tables(spark, tables_root)
    target = target or mart_folder(spark, "dashboard_compact")
    write_mart(_dashboard_inputs(t, t.subscriber).select(*COMPACT_COLUMNS), target)
    return spark.read.parquet(target)


def latest_snapshot_customers(snapshot: DataFrame) -> DataFrame:
    """Customers of the newest upload, repeats once, ``age`` back to plain-digit text."""
    latest = snapshot.where(F.col("date_of_upload").isNotNull()).select(F.max("date_of_upload")).scalar()
    return (snapshot.where(F.col("date_of_upload") == latest).drop("date_of_upload").distinct()
            .withColumn("age", F.col("age").cast("string")))


def dashboard_from_raw(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """The dashboard built from the raw layer: customers from the newest subscriber snapshot."""
    t = Tables(spark, tables_root)
    target = target or mart_folder(spark, "dashboard_from_raw")
    write_mart(_dashboard_inputs(t, latest_snapshot_customers(t.subscriber_snapshot)), target)
    return spark.read.parquet(target)


def dashboard_from_raw_layer(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """The dashboard rebuilt from a raw layer of stamped snapshots, the newest snapshot of every table.

    ``raw_root`` holds the six raw tables as the snapshot job writes them,
    partitioned by ``date_of_upload``.  Each is cut to its newest upload
    before the joins (a filter on the partition column, so only that
    partition is read), so the mart reflects one consistent copy of the
    clean layer, whose facts are already stored once per id.
    """
    return _from_snapshots(spark, {name: spark.read.parquet(f"{raw_root}/{name}") for name in RAW_TABLES}, target)


def dashboard_from_snapshots(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """The same mart from the stamped tables ``<name>_snapshot`` under ``tables_root``."""
    t = Tables(spark, tables_root)
    return _from_snapshots(spark, {name: t.get(f"{name}_snapshot") for name in RAW_TABLES}, target)


RAW_TABLES = ("subscriber", "product_instance", "product", "costed_event", "charge")


def _from_snapshots(spark: SparkSession, snapshots: dict[str, DataFrame], target: str | None) -> DataFrame:
    newest = {name: latest_snapshot(rows).drop("date_of_upload").distinct() for name, rows in snapshots.items()}
    customers = newest["subscriber"].withColumn("age", F.col("age").cast("string"))
    target = target or mart_folder(spark, "dashboard_from_raw_layer")
    write_mart(dashboard(customers, newest["product_instance"], newest["product"],
                             newest["costed_event"], newest["charge"]), target)
    return spark.read.parquet(target)


_DASHBOARD_SELECT = """SELECT s.customer_id, s.first_name, s.last_name, s.termination_date, s.email,
       {age} AS age, s.geo, s.msisdn, p.product_id, p.allowance_data, p.product_type,
       u.direction, u.event_type, u.calling_msisdn, u.date_costed_event AS event_date,
       c.date_charge AS charge_date
FROM first_charges c
LEFT JOIN (product_instance pi
           JOIN first_events u ON u.product_instance_id_fk = pi.product_instance_id_pk
           LEFT JOIN {customers} s ON pi.customer_id_fk = s.customer_id
           LEFT JOIN product p ON pi.product_id_fk = p.product_id)
  ON c.product_instance_id_fk = pi.product_instance_id_pk"""

DASHBOARD_SQL = with_ctes(FIRST_EVENTS, FIRST_CHARGES) + _DASHBOARD_SELECT.format(
    age="s.age", customers="subscriber")

DASHBOARD_COMPACT_SQL = ("SELECT " + ", ".join(COMPACT_COLUMNS) + " FROM (\n"
                         + DASHBOARD_SQL + "\n) d")

DASHBOARD_FROM_RAW_SQL = with_ctes(
    FIRST_EVENTS, FIRST_CHARGES,
    """latest_customers AS (
  SELECT DISTINCT * EXCLUDE (date_of_upload) FROM subscriber_snapshot
  WHERE date_of_upload = (SELECT max(date_of_upload) FROM subscriber_snapshot))""",
) + _DASHBOARD_SELECT.format(age="CAST(s.age AS VARCHAR)", customers="latest_customers")

DASHBOARD_FROM_SNAPSHOTS_SQL = "WITH " + ",\n".join(
    f"""{view} AS (SELECT DISTINCT * EXCLUDE (date_of_upload) FROM {name}_snapshot
  WHERE date_of_upload = (SELECT max(date_of_upload) FROM {name}_snapshot))"""
    for view, name in [("latest_customers", "subscriber"), ("latest_subscriptions", "product_instance"),
                       ("latest_products", "product"), ("first_events", "costed_event"), ("first_charges", "charge")]
) + _DASHBOARD_SELECT.format(age="CAST(s.age AS VARCHAR)", customers="latest_customers").replace(
    "(product_instance pi", "(latest_subscriptions pi").replace("JOIN product p", "JOIN latest_products p").replace(
    "SELECT", "\nSELECT", 1)
