"""Layer jobs: raw snapshots, the clean-layer bootstrap, exports and SQL marts."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise import schemas
from billwise.functions.billing import format_clock_timestamp
from billwise.operators import increments as inc
from billwise.operators import layers as ops
from billwise.operators import rating
from billwise.operators.arrivals import earliest_arrival
from billwise.plans.common_sql import FIRST_PAYMENTS, with_ctes
from billwise.session import run_folder
from billwise.sources import files
from billwise.sources.tables import Tables

# Upload stamp used when a caller gives none; a scheduled run passes its own.
DEFAULT_AS_OF = dt.datetime(2022, 1, 1, 0, 0, 0)

SNAPSHOT_COLUMNS = schemas.SUBSCRIBER_SNAPSHOT.fieldNames()


def latest_snapshot(spark: SparkSession, tables_root: str) -> DataFrame:
    """All rows of the newest subscriber snapshot, repeats as they are."""
    return ops.latest_snapshot(Tables(spark, tables_root).subscriber_snapshot)


LATEST_SNAPSHOT_SQL = """
SELECT * FROM subscriber_snapshot WHERE date_of_upload = (SELECT max(date_of_upload) FROM subscriber_snapshot)"""


def latest_upload(spark: SparkSession, tables_root: str) -> DataFrame:
    """The newest upload stamp, its row count and the number of uploads."""
    raw = Tables(spark, tables_root).subscriber_snapshot.select(ops.STAMP)
    per_upload = (raw.where(F.col(ops.STAMP).isNotNull())
                  .groupBy(ops.STAMP).agg(F.count(F.lit(1)).alias("_rows")))
    return per_upload.agg(F.max(ops.STAMP).alias("latest"),
                          F.coalesce(F.max_by("_rows", ops.STAMP), F.lit(0)).alias("row_count"),
                          F.count(F.lit(1)).alias("uploads"))


LATEST_UPLOAD_SQL = """
SELECT max(date_of_upload) AS latest,
  count(*) FILTER (WHERE date_of_upload = (SELECT max(date_of_upload) FROM subscriber_snapshot)) AS row_count,
  count(DISTINCT date_of_upload) AS uploads
FROM subscriber_snapshot"""


def dedup_snapshot_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Repeated rows removed within each snapshot, never across snapshots."""
    return Tables(spark, tables_root).subscriber_snapshot.distinct()


DEDUP_SNAPSHOT_ROWS_SQL = "SELECT DISTINCT * FROM subscriber_snapshot"


def snapshot_changes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Customers added, removed or changed between the two newest snapshots."""
    return ops.snapshot_changes(Tables(spark, tables_root).subscriber_snapshot)


_COMPARED = [c for c in SNAPSHOT_COLUMNS if c != "date_of_upload"]

SNAPSHOT_CHANGES_SQL = """
WITH st AS (SELECT DISTINCT date_of_upload FROM subscriber_snapshot WHERE date_of_upload IS NOT NULL),
r AS (SELECT date_of_upload, row_number() OVER (ORDER BY date_of_upload DESC) AS k FROM st),
o AS (SELECT DISTINCT s.* EXCLUDE (date_of_upload) FROM subscriber_snapshot s JOIN r USING (date_of_upload)
      WHERE k = 2),
n AS (SELECT DISTINCT s.* EXCLUDE (date_of_upload) FROM subscriber_snapshot s JOIN r USING (date_of_upload)
      WHERE k = 1),
j AS (SELECT o.customer_id AS oid, n.customer_id AS nid, list_filter([""" + ", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL)
      AS diffs
      FROM o FULL JOIN n ON o.customer_id = n.customer_id)
SELECT coalesce(nid, oid) AS customer_id,
  CASE WHEN oid IS NULL THEN 'added' WHEN nid IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
  CASE WHEN oid IS NULL OR nid IS NULL THEN []::VARCHAR[] ELSE diffs END AS changed_columns
FROM j WHERE oid IS NULL OR nid IS NULL OR len(diffs) > 0"""


def subscriber_history(spark: SparkSession, tables_root: str) -> DataFrame:
    """Versioned history of each customer from the raw snapshots."""
    return ops.snapshot_history(Tables(spark, tables_root).subscriber_snapshot)


SUBSCRIBER_HISTORY_SQL = """
WITH st AS (SELECT DISTINCT date_of_upload FROM subscriber_snapshot WHERE date_of_upload IS NOT NULL),
u AS (SELECT date_of_upload, row_number() OVER (ORDER BY date_of_upload) AS seq FROM st),
r AS (SELECT DISTINCT s.* FROM subscriber_snapshot s WHERE date_of_upload IS NOT NULL),
x AS (SELECT r.*, u.seq,
        lag(u.seq) OVER w AS pseq,
        lag(struct_pack(""" + ", ".join(f"{c} := r.{c}" for c in _COMPARED) + """)) OVER w AS pbody,
        struct_pack(""" + ", ".join(f"{c} := r.{c}" for c in _COMPARED) + """) AS body
      FROM r JOIN u USING (date_of_upload)
      WINDOW w AS (PARTITION BY r.customer_id ORDER BY u.seq)),
y AS (SELECT *, sum(CASE WHEN pseq IS NULL OR pseq <> seq - 1 OR pbody IS DISTINCT FROM body THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM x),
runs AS (SELECT customer_id, v, min(seq) AS f, max(seq) AS l, any_value(status) AS status,
                any_value(email) AS email, any_value(termination_date) AS termination_date
         FROM y GROUP BY customer_id, v)
SELECT runs.customer_id, a.date_of_upload AS valid_from, b.date_of_upload AS valid_to,
       runs.status, runs.email, runs.termination_date
FROM runs JOIN u a ON a.seq = runs.f LEFT JOIN u b ON b.seq = runs.l + 1"""


def snapshot_replace(spark: SparkSession, tables_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     target: str | None = None) -> DataFrame:
    """Replace the raw subscriber table with one stamped copy of the clean table."""
    t = Tables(spark, tables_root)
    target = target or f"{run_folder(spark, 'snapshot_replace')}/raw/subscriber"
    stamped = ops.stamp_upload(ops.to_raw_types("subscriber", t.subscriber), as_of)
    files.replace_partitioned(stamped.select(*SNAPSHOT_COLUMNS), target, [ops.STAMP])
    return spark.read.schema(schemas.SUBSCRIBER_SNAPSHOT).parquet(target).select(*SNAPSHOT_COLUMNS)


_AGE_INT = ("CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim(age, ' ') AS INTEGER) END")

SNAPSHOT_REPLACE_SQL = ("SELECT " + ", ".join(_AGE_INT + " AS age" if c == "age" else c for c in _COMPARED)
                        + ", TIMESTAMP '2022-01-01 00:00:00' AS date_of_upload FROM subscriber")


def raw_snapshot_append(spark: SparkSession, tables_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        raw_root: str | None = None) -> DataFrame:
    """Append one stamped full copy of each clean table to the raw layer.

    Each raw table is partitioned by ``date_of_upload``; the write replaces
    only the partition of this run's stamp, so a retry adds nothing and
    earlier snapshots stay as they are.  Returns rows written per table.
    """
    t = Tables(spark, tables_root)
    raw_root = raw_root or f"{run_folder(spark, 'raw_snapshot_append')}/raw"
    stamp = as_of.replace(microsecond=0)
    counts = []
    for name in schemas.CLEAN_TABLES:
        snapshot = ops.stamp_upload(ops.to_raw_types(name, ops.clean_rows(t.get(name))).distinct(), stamp)
        files.overwrite_sink(snapshot, f"{raw_root}/{name}", partition_by=[ops.STAMP])
        # Read with the declared schema: an empty snapshot writes no partition file.
        written = (spark.read.schema(snapshot.schema).parquet(f"{raw_root}/{name}")
                   .where(F.col(ops.STAMP) == F.lit(stamp).cast("timestamp_ntz")))
        counts.append(written.agg(F.lit(name).alias("table_name"),
                                  F.lit(stamp).cast("timestamp_ntz").alias("date_of_upload"),
                                  F.count(F.lit(1)).alias("rows_written")))
    return ops.union_all(counts)


RAW_SNAPSHOT_APPEND_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, TIMESTAMP '2022-01-01 00:00:00' AS date_of_upload, count(*) AS rows_written "
    f"FROM (SELECT DISTINCT {cols} FROM {n})"
    for n, cols in [
        ("product", "*"),
        ("subscriber", ", ".join(_AGE_INT + " AS age" if c == "age" else c for c in _COMPARED)),
        ("product_instance", "*"), ("costed_event", "* EXCLUDE (received_at)"),
        ("charge", "* EXCLUDE (received_at)"), ("payment", "* EXCLUDE (received_at)")])


def clean_layer_restore(spark: SparkSession, tables_root: str, as_of: dt.datetime = dt.datetime(2021, 12, 15),
                        clean_root: str | None = None) -> DataFrame:
    """Replace the clean tables by their newest raw snapshots that are not after ``as_of``.

    Rows come back as they were uploaded, each once.  A table without such a snapshot keeps its present content.
    Returns the upload used and the rows written per table.
    """
    t = Tables(spark, tables_root)
    clean_root = clean_root or f"{run_folder(spark, 'clean_layer_restore')}/clean"
    report = []
    for name in schemas.CLEAN_TABLES:
        raw = t.get(f"{name}_snapshot")
        stamp = raw.where(F.col(ops.STAMP) <= F.lit(as_of).cast("timestamp_ntz")).agg(F.max(ops.STAMP)).first()[0]
        restored = 0
        if stamp is not None:
            rows = raw.where(F.col(ops.STAMP) == F.lit(stamp).cast("timestamp_ntz")).drop(ops.STAMP).distinct()
            if name == "subscriber":
                rows = rows.withColumn("age", F.col("age").cast("string"))
            files.replace_partitioned(rows.withColumn(inc.BATCH, F.lit(inc.RESTORED)), f"{clean_root}/{name}", [inc.BATCH])
            restored = inc.clean_table(spark, clean_root, name).count()
        report.append((name, stamp, restored))
    return spark.createDataFrame(report, "table_name string, date_of_upload timestamp_ntz, restored_rows bigint")


CLEAN_LAYER_RESTORE_SQL = "\nUNION ALL ".join(f"""
SELECT '{n}' AS table_name, max(date_of_upload) AS date_of_upload, count(*) AS restored_rows
FROM (SELECT DISTINCT * FROM {n}_snapshot WHERE date_of_upload =
      (SELECT max(date_of_upload) FROM {n}_snapshot WHERE date_of_upload <= TIMESTAMP '2021-12-15'))""" for n in schemas.CLEAN_TABLES)


# The parent and the time of each fact.
FACT_COLUMNS = {"costed_event": ("product_instance_id_fk", "date_costed_event"), "charge": ("product_instance_id_fk", "date_charge"),
                "payment": ("customer_id_fk", "date_payment")}


def recovered_facts(raw: DataFrame, key: str) -> DataFrame:
    """Every id of overlapping uploads once, as its newest upload has it, with ``last_upload`` and the number of ``uploads``."""
    values = [c for c in raw.columns if c not in (key, ops.STAMP)]
    newest = raw.groupBy(key).agg(F.max(F.struct(ops.STAMP, *values)).alias("_row"), F.size(F.collect_set(ops.STAMP)).cast("bigint").alias("uploads"))
    return newest.select(key, *[F.col(f"_row.{c}") for c in values], F.col(f"_row.{ops.STAMP}").alias("last_upload"), "uploads")


def raw_fact_history(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """Write the whole history of usage, charges and payments from raw copies that each hold the latest weeks.

    The recovered tables go to ``<target>/<name>`` with all their columns.  Returns one row per fact.
    """
    t = Tables(spark, tables_root)
    target = target or f"{run_folder(spark, 'raw_fact_history')}/recovered"
    facts = []
    for name, (parent, time) in FACT_COLUMNS.items():
        key = schemas.KEYS[name]
        rows = recovered_facts(t.get(f"{name}_snapshot"), key)
        files.overwrite_sink(rows, f"{target}/{name}")
        facts.append(spark.read.schema(rows.schema).parquet(f"{target}/{name}").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.col(parent).alias("parent_key"), F.col(time).alias("happened_at"),
            "last_upload", "uploads"))
    return ops.union_all(facts)


RAW_FACT_HISTORY_SQL = "\nUNION ALL ".join(f"""
SELECT '{name}' AS table_name, {schemas.KEYS[name]} AS row_key, {parent} AS parent_key, {time} AS happened_at, date_of_upload AS last_upload, uploads
FROM (SELECT DISTINCT * FROM {name}_snapshot) JOIN (SELECT {schemas.KEYS[name]}, max(date_of_upload) AS date_of_upload, count(DISTINCT date_of_upload) AS uploads
  FROM {name}_snapshot GROUP BY 1) USING ({schemas.KEYS[name]}, date_of_upload)""" for name, (parent, time) in FACT_COLUMNS.items())


def create_only_copy(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """Copy the catalogue to a new location; fail, leaving it as it was, if it exists."""
    target = target or f"{run_folder(spark, 'create_only_copy')}/product"
    files.create_only_sink(Tables(spark, tables_root).product, target)
    return spark.read.schema(schemas.PRODUCT).parquet(target)


CREATE_ONLY_COPY_SQL = "SELECT * FROM product"


def export_payments_csv(spark: SparkSession, tables_root: str, target: str | None = None) -> DataFrame:
    """Export payments as CSV in the delivery format and return the file's rows as text."""
    pay = earliest_arrival(Tables(spark, tables_root).payment, "payment_id_pk")
    out = pay.select(F.col("payment_id_pk").cast("string"), F.col("customer_id_fk").cast("string"),
                     "payment_method", format_clock_timestamp(F.col("date_payment")).alias("date_payment"),
                     F.col("amount").cast("string"))
    target = target or f"{run_folder(spark, 'export_payments_csv')}/payment_csv"
    files.csv_sink(out, target)
    text = schemas._schema(*[(c, schemas.T.StringType()) for c in out.columns])
    return files.csv_scan(spark, target, text)


EXPORT_PAYMENTS_CSV_SQL = with_ctes(FIRST_PAYMENTS) + """
SELECT CAST(payment_id_pk AS VARCHAR) AS payment_id_pk, CAST(customer_id_fk AS VARCHAR) AS customer_id_fk,
  payment_method, strftime(date_payment, '%Y-%m-%d %I:%M %p') AS date_payment,
  CAST(amount AS VARCHAR) AS amount
FROM first_payments"""


def register_layer(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _six(t: Tables) -> dict[str, DataFrame]:
    return {n: t.get(n) for n in schemas.CLEAN_TABLES}


# A mart defined by SQL: usage per product, type and month over the chosen layer.
USAGE_BY_PRODUCT_MART = """
SELECT pi.product_id_fk AS product_id, e.event_type, trunc(e.date_costed_event, 'MM') AS month,
       count(*) AS usage_rows, count(DISTINCT e.event_id_pk) AS events
FROM costed_event e JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
GROUP BY pi.product_id_fk, e.event_type, trunc(e.date_costed_event, 'MM')"""


def materialize_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, target: str) -> DataFrame:
    """Run caller SQL over the layer's six tables and replace the mart at ``target`` with it."""
    register_layer(spark, tables)
    files.overwrite_sink(spark.sql(query), target)
    return spark.read.parquet(target)


def sql_mart_materialize(spark: SparkSession, tables_root: str, query: str = USAGE_BY_PRODUCT_MART,
                         target: str | None = None) -> DataFrame:
    """Materialise a SQL-defined mart over the six tables under ``tables_root``."""
    target = target or f"{run_folder(spark, 'sql_mart')}/datamart/usage_by_product"
    return materialize_sql(spark, _six(Tables(spark, tables_root)), query, target)


SQL_MART_MATERIALIZE_SQL = """
SELECT pi.product_id_fk AS product_id, e.event_type, date_trunc('month', e.date_costed_event)::DATE AS month,
       count(*) AS usage_rows, count(DISTINCT e.event_id_pk) AS events
FROM costed_event e JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
GROUP BY ALL"""

# A stored query with named parameters: usage of one product's subscriptions in a time window.
PRODUCT_USAGE_WINDOW = """
SELECT e.event_type, count(DISTINCT e.event_id_pk) AS events, sum(e.duration) AS seconds,
       sum(e.number_of_data) AS megabytes
FROM IDENTIFIER(:events_table) e
JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
WHERE pi.product_id_fk = :product_id AND e.date_costed_event >= :start AND e.date_costed_event < :stop
GROUP BY e.event_type"""


def parameterized_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str,
                      params: dict[str, object]) -> DataFrame:
    """Run one stored query text against a layer with parameters bound by the caller."""
    register_layer(spark, tables)
    return spark.sql(text, args=params)


def parameterized_query(spark: SparkSession, tables_root: str, product_id: int = 1,
                        start: dt.datetime = dt.datetime(2021, 1, 1),
                        stop: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """The stored product-usage query bound to one product and time window."""
    params = {"events_table": "costed_event", "product_id": product_id, "start": start, "stop": stop}
    return parameterized_sql(spark, _six(Tables(spark, tables_root)), PRODUCT_USAGE_WINDOW, params)


PARAMETERIZED_QUERY_SQL = """
SELECT e.event_type, count(DISTINCT e.event_id_pk) AS events, sum(e.duration) AS seconds,
       sum(e.number_of_data) AS megabytes
FROM costed_event e JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
WHERE pi.product_id_fk = 1 AND e.date_costed_event >= TIMESTAMP '2021-01-01'
  AND e.date_costed_event < TIMESTAMP '2022-01-01'
GROUP BY e.event_type"""


def ensure_tables(spark: SparkSession, clean_root: str) -> list[str]:
    """Create each of the six typed clean tables that does not exist yet, empty; return those created.

    Existing tables are left as they are, whatever they hold.
    """
    created = []
    for name, schema in schemas.CLEAN.items():
        try:
            spark.read.schema(schema).parquet(f"{clean_root}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{clean_root}/{name}")
            created.append(name)
    return created


def bootstrap_clean_layer(spark: SparkSession, inputs: dict[str, DataFrame], clean_root: str,
                          quarantine_root: str) -> DataFrame:
    """Load the six delivered tables into the clean layer, parents first, only into empty tables.

    Each table's rows are validated against the parents accepted (or
    already stored) before it; rejected rows go to the quarantine with
    their reason.  Usage is stored rated and charges priced, numbered and
    flagged.  Returns loaded, rejected and skipped per table.
    """
    parents_of = {
        "product_instance": [("customer_id_fk", "subscriber", "customer_id"),
                             ("product_id_fk", "product", "product_id")],
        "costed_event": [("product_instance_id_fk", "product_instance", "product_instance_id_pk")],
        "charge": [("product_instance_id_fk", "product_instance", "product_instance_id_pk")],
        "payment": [("customer_id_fk", "subscriber", "customer_id")],
    }
    created = set(ensure_tables(spark, clean_root))
    stored: dict[str, DataFrame] = {}
    report = []
    for name in schemas.CLEAN_TABLES:
        target = f"{clean_root}/{name}"
        existing = inc.clean_table(spark, clean_root, name)
        # A table created just now is empty; only tables that were already there need the test.
        if name not in created and not existing.isEmpty():
            stored[name] = existing
            report.append((name, 0, 0, True))
            continue
        rows = ops.clean_rows(inputs[name])
        parents = [(c, stored[p], k) for c, p, k in parents_of.get(name, [])]
        # Judged once and kept (spilling to disk) for both the clean and the quarantine write.
        judged = ops.judge_for_load(name, rows, parents).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, rejected = ops.split_judged(judged)
            if name == "costed_event":
                accepted = rating.rate_usage(accepted, stored["product_instance"],
                                             stored["product"]).drop("product_id")
            elif name == "charge":
                priced = rating.price_charges(accepted, stored["product_instance"], stored["product"])
                accepted = rating.charge_counter(priced).drop("product_id")
            # Rejects first: a table that holds rows is skipped by the next run, which would then miss them.
            files.replace_partitioned(rejected.withColumn(inc.BATCH, F.lit(inc.BOOTSTRAP)), f"{quarantine_root}/{name}", [inc.BATCH])
            files.replace_partitioned(accepted.withColumn(inc.BATCH, F.lit(inc.BOOTSTRAP)), target, [inc.BATCH])
            # Rating and numbering keep one row per accepted row, so the cached verdicts give both counts.
            tally = {r["ok"]: r["n"] for r in judged.groupBy((F.col("reason") == "").alias("ok"))
                     .agg(F.count(F.lit(1)).alias("n")).collect()}
        finally:
            judged.unpersist()
        stored[name] = inc.clean_table(spark, clean_root, name)
        report.append((name, tally.get(True, 0), tally.get(False, 0), False))
    return spark.createDataFrame(report, "table_name string, loaded_rows bigint, rejected_rows bigint, skipped boolean")


def clean_layer_bootstrap(spark: SparkSession, tables_root: str, layer_root: str | None = None) -> DataFrame:
    """Bootstrap an empty clean layer from the six delivered tables."""
    t = Tables(spark, tables_root)
    layer_root = layer_root or run_folder(spark, "clean_layer_bootstrap")
    return bootstrap_clean_layer(spark, _six(t), f"{layer_root}/clean", f"{layer_root}/quarantine")


def _ok(table: str, key: str, required: list[str], parents: list[tuple[str, str, str]]) -> str:
    conds = [f"{c} IS NOT NULL" for c in required]
    conds.append(f"{key} NOT IN (SELECT {key} FROM {table}_rows WHERE {key} IS NOT NULL "
                 f"GROUP BY {key} HAVING count(*) >= 2)")
    conds += [f"{c} IN (SELECT {k} FROM {p}_ok)" for c, p, k in parents]
    return f"{table}_ok AS (SELECT * FROM {table}_rows WHERE " + " AND ".join(conds) + ")"


def accepted_rows_sql(arrived: str = "true") -> list[str]:
    """For every table ``<name>_rows``, the distinct rows delivered (of facts those that ``arrived``), and ``<name>_ok``, the accepted ones."""
    subscription = [("product_instance_id_fk", "product_instance", "product_instance_id_pk")]
    customer = [("customer_id_fk", "subscriber", "customer_id")]
    parents = {"product_instance": [*customer, ("product_id_fk", "product", "product_id")],
               "costed_event": subscription, "charge": subscription, "payment": customer}
    return ([f"{n}_rows AS (SELECT DISTINCT * EXCLUDE (received_at) FROM {n} WHERE {arrived})" if n in schemas.FACT_TABLES
             else f"{n}_rows AS (SELECT DISTINCT * FROM {n})" for n in schemas.CLEAN_TABLES]
            + [_ok(n, schemas.KEYS[n], schemas.REQUIRED[n], parents.get(n, [])) for n in schemas.CLEAN_TABLES])


CLEAN_LAYER_BOOTSTRAP_SQL = with_ctes(*accepted_rows_sql()) + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}_ok) AS loaded_rows, "
    f"(SELECT count(*) FROM {n}_rows) - (SELECT count(*) FROM {n}_ok) AS rejected_rows, false AS skipped"
    for n in schemas.CLEAN_TABLES)
