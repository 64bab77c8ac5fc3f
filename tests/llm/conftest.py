"""Small made-up document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, document string, node string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", "z") for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_rows():
    draw = random.Random(1)
    words = ["alpha", "Beta", "gamma,", "délta", " ", "e\x1ff", "12", "#tag", "über.", "x"]
    prose = lambda n: draw.choice([" ", "\n", "  ", "\t"]).join(draw.choices(words, k=n))
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, prose(draw.randrange(1, 60)), f"s{i % 4}") for i in range(40)]
    rows += [(100 + i, f"{prose(9)} {passage} {prose(5)}", "s0") for i in range(6)]
    rows += [(200 + i, rows[3][1], None) for i in range(5)] + [rows[3], rows[3]]
    rows += [(None, passage, "s1"), (None, None, None), (300, None, "s2"), (301, "", "s2"), (302, " \n ", ""), (303, prose(60_000), "s3")]
    return rows
