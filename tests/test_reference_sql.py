"""Every job with reference SQL returns exactly the SQL's rows (as a multiset) and columns."""

from __future__ import annotations

import os

import duckdb
import pytest

from billwise.catalog import JOBS, REFERENCE_SQL
from tests.conftest import bag

TABLES = ["product", "province", "subscriber", "subscriber_snapshot", "product_instance",
          "costed_event", "charge", "payment", "subscriber_delivery", "sms_message", "product_snapshot",
          "product_instance_snapshot", "costed_event_snapshot", "charge_snapshot", "payment_snapshot"]


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = JOBS[name](spark, folder)
    got = df.collect()
    res = duck.execute(REFERENCE_SQL[name])
    assert df.columns == [c[0] for c in res.description]
    assert bag(got) == bag(res.fetchall())
