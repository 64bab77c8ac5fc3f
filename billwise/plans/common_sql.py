"""Shared SQL fragments for the reference queries (written for DuckDB).

Each job's reference SQL states what the job returns, over the input tables
registered as views under their own names.  Tests run it and compare.
"""

# Facts count once per id, from the id's earliest arrival; exact copies collapse.
FIRST_EVENTS = """first_events AS (
  SELECT DISTINCT e.* FROM costed_event e
  JOIN (SELECT event_id_pk, min(received_at) AS first_at FROM costed_event GROUP BY event_id_pk) f
    ON e.event_id_pk = f.event_id_pk AND e.received_at = f.first_at)"""

FIRST_CHARGES = """first_charges AS (
  SELECT DISTINCT c.* FROM charge c
  JOIN (SELECT charge_id_pk, min(received_at) AS first_at FROM charge GROUP BY charge_id_pk) f
    ON c.charge_id_pk = f.charge_id_pk AND c.received_at = f.first_at)"""

FIRST_PAYMENTS = """first_payments AS (
  SELECT DISTINCT p.* FROM payment p
  JOIN (SELECT payment_id_pk, min(received_at) AS first_at FROM payment GROUP BY payment_id_pk) f
    ON p.payment_id_pk = f.payment_id_pk AND p.received_at = f.first_at)"""

# Usage rated from the subscription's product (needs first_events).
RATED_EVENTS = """rated_events AS (
  SELECT e.*, p.product_id,
    CAST(CASE
      WHEN e.event_type = 'call' THEN p.cost_for_call * (CAST(trunc(e.duration / 60) AS INTEGER) + 1)
      WHEN e.event_type = 'sms' THEN p.cost_for_sms * e.number_of_sms
      WHEN e.event_type = 'data' THEN p.cost_for_data * e.number_of_data
    END AS DECIMAL(18,4)) AS cost
  FROM first_events e
  LEFT JOIN product_instance pi ON e.product_instance_id_fk = pi.product_instance_id_pk
  LEFT JOIN product p ON pi.product_id_fk = p.product_id)"""

# Charges priced at the product's full price (needs first_charges).
PRICED_CHARGES = """priced_charges AS (
  SELECT c.*, p.product_id, CAST(p.price AS DECIMAL(18,4)) AS cost,
         p.recurrent = 'regularly' AS recurring
  FROM first_charges c
  LEFT JOIN product_instance pi ON c.product_instance_id_fk = pi.product_instance_id_pk
  LEFT JOIN product p ON pi.product_id_fk = p.product_id)"""

# Completed years and marketing band of a birth date at 2022-01-01.
AGE_BAND_CASE = """CASE
      WHEN {years} IS NULL THEN NULL
      WHEN {years} <= 25 THEN '<=25' WHEN {years} <= 35 THEN '26-35'
      WHEN {years} <= 45 THEN '36-45' WHEN {years} <= 55 THEN '46-55'
      ELSE '>=56' END"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def uniform_sql(seed: int, salt: str, key: str) -> str:
    """The seeded uniform draw: md5('seed:salt:key'), first 8 hex digits / 2^32."""
    return (f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"
            f" / 4294967296.0)")
