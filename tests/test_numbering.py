"""Consecutive numbering stays exact across partitions and with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from billwise.operators.numbering import number_rows, number_within_groups


def test_number_rows_is_consecutive_in_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, t int").repartition(7)
    out = number_rows(df, [F.asc_nulls_last("t"), F.asc("id")], 101, "row_id").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    got = sorted(out, key=lambda r: r.row_id)
    assert [r.row_id for r in got] == list(range(101, 2101))
    assert [(r.id, r.t) for r in got] == expected


def test_group_numbering_with_a_hot_group(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1, 10 ** 6), 3000)
    rows = [(i, 8 if rng.random() < 0.4 else rng.randint(1, 30)) for i in ids]
    df = spark.createDataFrame(rows, "charge_id_pk long, product_instance_id_fk long").repartition(5)
    out = number_within_groups(df, "product_instance_id_fk", "charge_id_pk", "n", range_width=1000).collect()
    expected = {}
    for g in {g for _, g in rows}:
        for k, i in enumerate(sorted(i for i, gg in rows if gg == g), 1):
            expected[i] = k
    assert {r.charge_id_pk: r.n for r in out} == expected
