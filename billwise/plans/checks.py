"""Validation jobs over the delivered tables.

``check_not_null``, ``check_primary_key`` and ``check_foreign_keys`` decide
whether a load may proceed (any row blocks it); the others report broken
business rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwise import schemas
from billwise.operators import validation as v
from billwise.plans.billing import first_events
from billwise.plans.common_sql import FIRST_EVENTS, with_ctes
from billwise.schemas import CLEAN_TABLES
from billwise.sources.tables import Tables


def _six(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in CLEAN_TABLES}


def check_not_null(spark: SparkSession, tables_root: str) -> DataFrame:
    """NULLs in the columns the clean layer requires, across the six tables."""
    return v.check_not_null(_six(Tables(spark, tables_root)))


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT table_name, row_key, column_name FROM (
  SELECT 'product' AS table_name, product_id AS row_key, unnest([
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN product_name IS NULL THEN 'product_name' END]) AS column_name FROM product
  UNION ALL SELECT 'subscriber', customer_id, unnest([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN first_name IS NULL THEN 'first_name' END,
    CASE WHEN last_name IS NULL THEN 'last_name' END,
    CASE WHEN gender IS NULL THEN 'gender' END]) FROM subscriber
  UNION ALL SELECT 'product_instance', product_instance_id_pk, unnest([
    CASE WHEN product_instance_id_pk IS NULL THEN 'product_instance_id_pk' END,
    CASE WHEN customer_id_fk IS NULL THEN 'customer_id_fk' END,
    CASE WHEN product_id_fk IS NULL THEN 'product_id_fk' END]) FROM product_instance
  UNION ALL SELECT 'costed_event', event_id_pk, unnest([
    CASE WHEN event_id_pk IS NULL THEN 'event_id_pk' END,
    CASE WHEN product_instance_id_fk IS NULL THEN 'product_instance_id_fk' END]) FROM costed_event
  UNION ALL SELECT 'charge', charge_id_pk, unnest([
    CASE WHEN charge_id_pk IS NULL THEN 'charge_id_pk' END,
    CASE WHEN product_instance_id_fk IS NULL THEN 'product_instance_id_fk' END]) FROM charge
  UNION ALL SELECT 'payment', payment_id_pk, unnest([
    CASE WHEN payment_id_pk IS NULL THEN 'payment_id_pk' END,
    CASE WHEN customer_id_fk IS NULL THEN 'customer_id_fk' END]) FROM payment
) x WHERE column_name IS NOT NULL"""


def check_primary_key(spark: SparkSession, tables_root: str) -> DataFrame:
    """Keys that are NULL or shared by rows that differ (re-deliveries are not conflicts)."""
    return v.check_primary_key(_six(Tables(spark, tables_root)))


def _pk_sql(table: str, key: str, drop_arrival: bool) -> str:
    cols = "* EXCLUDE (received_at)" if drop_arrival else "*"
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS distinct_rows "
            f"FROM (SELECT DISTINCT {cols} FROM {table}) GROUP BY {key} "
            f"HAVING {key} IS NULL OR count(*) >= 2")


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL ".join([
    _pk_sql("product", "product_id", False), _pk_sql("subscriber", "customer_id", False),
    _pk_sql("product_instance", "product_instance_id_pk", False),
    _pk_sql("costed_event", "event_id_pk", True), _pk_sql("charge", "charge_id_pk", True),
    _pk_sql("payment", "payment_id_pk", True)])


def check_foreign_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    """Orphans on the five relationships of the billing model."""
    return v.check_foreign_keys(_six(Tables(spark, tables_root)))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT DISTINCT '{c}.{col}' AS relationship, x.{c_key} AS row_key, x.{col} AS missing_key "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, col, p, pk, c_key in [
        ("product_instance", "customer_id_fk", "subscriber", "customer_id", "product_instance_id_pk"),
        ("product_instance", "product_id_fk", "product", "product_id", "product_instance_id_pk"),
        ("costed_event", "product_instance_id_fk", "product_instance", "product_instance_id_pk", "event_id_pk"),
        ("charge", "product_instance_id_fk", "product_instance", "product_instance_id_pk", "charge_id_pk"),
        ("payment", "customer_id_fk", "subscriber", "customer_id", "payment_id_pk")])


def check_exclusive_overlap(spark: SparkSession, tables_root: str) -> DataFrame:
    """Overlapping subscriptions of one customer within an exclusive group (default: tariffs)."""
    t = Tables(spark, tables_root)
    return v.exclusive_overlaps(t.product_instance, t.product)


CHECK_EXCLUSIVE_OVERLAP_SQL = """
WITH s AS (
  SELECT pi.* FROM product_instance pi JOIN product p ON pi.product_id_fk = p.product_id
  WHERE p.product_type = 'Tariff' AND pi.activation_date IS NOT NULL)
SELECT a.customer_id_fk, 'Tariff' AS group_name, a.product_instance_id_pk AS first_id,
       b.product_instance_id_pk AS second_id
FROM s a JOIN s b ON a.customer_id_fk = b.customer_id_fk
 AND a.product_instance_id_pk < b.product_instance_id_pk
 AND (b.termination_date IS NULL OR a.activation_date < b.termination_date)
 AND (a.termination_date IS NULL OR b.activation_date < a.termination_date)"""


def check_open_tariff(spark: SparkSession, tables_root: str) -> DataFrame:
    """Active customers holding subscriptions but not exactly one open tariff."""
    t = Tables(spark, tables_root)
    return v.open_tariff_violations(t.subscriber, t.product_instance, t.product)


CHECK_OPEN_TARIFF_SQL = """
SELECT s.customer_id, count(*) AS subscriptions,
  count(*) FILTER (WHERE p.product_type = 'Tariff' AND pi.termination_date IS NULL) AS open_tariffs
FROM subscriber s JOIN product_instance pi ON pi.customer_id_fk = s.customer_id
LEFT JOIN product p ON pi.product_id_fk = p.product_id
WHERE s.status = 'active'
GROUP BY s.customer_id
HAVING count(*) FILTER (WHERE p.product_type = 'Tariff' AND pi.termination_date IS NULL) <> 1"""


def check_inactive_closed(spark: SparkSession, tables_root: str) -> DataFrame:
    """Open subscriptions held by inactive customers."""
    t = Tables(spark, tables_root)
    return v.inactive_with_open(t.subscriber, t.product_instance)


CHECK_INACTIVE_CLOSED_SQL = """
SELECT product_instance_id_pk, customer_id_fk, product_id_fk, activation_date FROM product_instance
WHERE termination_date IS NULL
  AND customer_id_fk IN (SELECT customer_id FROM subscriber WHERE status = 'inactive')"""


def check_self_calls(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage whose calling and called numbers are the same."""
    return v.self_calls(first_events(Tables(spark, tables_root)))


CHECK_SELF_CALLS_SQL = with_ctes(FIRST_EVENTS) + """
SELECT event_id_pk, calling_msisdn, event_type FROM first_events WHERE calling_msisdn = called_msisdn"""


def check_usage_measures(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage with an unknown type, or measures and direction that do not fit its type."""
    return v.usage_measure_problems(first_events(Tables(spark, tables_root)))


CHECK_USAGE_MEASURES_SQL = with_ctes(FIRST_EVENTS) + """
, flagged AS (
  SELECT event_id_pk, event_type, unnest([
    CASE WHEN event_type IS NULL OR event_type NOT IN ('call', 'sms', 'data') THEN 'unknown_type' END,
    CASE WHEN (event_type = 'call' AND duration IS NULL) OR (event_type = 'sms' AND number_of_sms IS NULL)
              OR (event_type = 'data' AND number_of_data IS NULL) THEN 'missing_measure' END,
    CASE WHEN event_type IN ('call', 'sms', 'data') AND (
              (event_type <> 'call' AND duration IS NOT NULL) OR (event_type <> 'sms' AND number_of_sms IS NOT NULL)
              OR (event_type <> 'data' AND number_of_data IS NOT NULL)) THEN 'foreign_measure' END,
    CASE WHEN (event_type = 'data' AND direction IS NOT NULL)
              OR (event_type IN ('call', 'sms') AND direction IS NULL) THEN 'direction' END]) AS problem
  FROM first_events)
SELECT event_id_pk, event_type, problem FROM flagged WHERE problem IS NOT NULL"""


def check_ineligible_usage(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usage on a product that cannot bill that type, which would rate to nothing."""
    t = Tables(spark, tables_root)
    return v.ineligible_usage(first_events(t), t.product_instance, t.product)


CHECK_INELIGIBLE_USAGE_SQL = with_ctes(FIRST_EVENTS) + """
SELECT e.event_id_pk, e.product_instance_id_fk, p.product_id, e.event_type
FROM first_events e
JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
JOIN product p ON pi.product_id_fk = p.product_id
WHERE e.event_type IN ('call', 'sms', 'data')
  AND CASE e.event_type WHEN 'call' THEN p.cost_for_call WHEN 'sms' THEN p.cost_for_sms
      ELSE p.cost_for_data END IS NULL"""


class LoadBlocked(RuntimeError):
    """A blocking check found rows, so the load must not run."""


def require_loadable(spark: SparkSession, tables_root: str) -> None:
    """Run the three blocking checks; raise ``LoadBlocked`` naming each that returns a row.

    Each check is only asked whether it has a row (a limit-1 job), so a
    failing check costs no more than finding its first finding; the caller
    can write the check's full result as a report when the load is blocked.
    """
    blocking = {"check_not_null": check_not_null, "check_primary_key": check_primary_key,
                "check_foreign_keys": check_foreign_keys}
    failing = [name for name, check in blocking.items() if not check(spark, tables_root).isEmpty()]
    if failing:
        raise LoadBlocked(f"load blocked by {', '.join(failing)} over {tables_root}")


def load_gate(spark: SparkSession, tables_root: str) -> DataFrame:
    """For each table, what the three blocking checks find, and whether the load may run at all."""
    checks = {"missing_values": check_not_null(spark, tables_root).select("table_name"),
              "broken_keys": check_primary_key(spark, tables_root).select("table_name"),
              "orphans": check_foreign_keys(spark, tables_root).select(F.substring_index("relationship", ".", 1).alias("table_name"))}
    found = None
    for name, rows in checks.items():
        part = rows.select("table_name", *[F.lit(int(c == name)).alias(c) for c in checks])
        found = part if found is None else found.unionByName(part)
    counts = found.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in checks])
    tables = spark.createDataFrame([(n,) for n in schemas.CLEAN_TABLES], "table_name string")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in checks]
    report = (tables.join(counts, "table_name", "left").select("table_name", *numbers)
              .withColumn("loadable", F.expr(" + ".join(checks) + " = 0")))
    return report.withColumn("load_allowed", F.every("loadable").over(Window.partitionBy()))  # six rows


LOAD_GATE_SQL = """
WITH found AS (
  SELECT table_name, 1 AS m, 0 AS b, 0 AS o FROM (""" + CHECK_NOT_NULL_SQL + """)
  UNION ALL SELECT table_name, 0, 1, 0 FROM (""" + CHECK_PRIMARY_KEY_SQL + """)
  UNION ALL SELECT split_part(relationship, '.', 1), 0, 0, 1 FROM (""" + CHECK_FOREIGN_KEYS_SQL + """)
  UNION ALL SELECT unnest(['product', 'subscriber', 'product_instance', 'costed_event', 'charge', 'payment']), 0, 0, 0),
n AS (SELECT table_name, CAST(sum(m) AS BIGINT) AS missing_values, CAST(sum(b) AS BIGINT) AS broken_keys,
        CAST(sum(o) AS BIGINT) AS orphans FROM found GROUP BY 1)
SELECT *, missing_values + broken_keys + orphans = 0 AS loadable,
  bool_and(missing_values + broken_keys + orphans = 0) OVER () AS load_allowed FROM n"""
