"""CSV lines that do not fit, and the choice of the newest delivery."""

from __future__ import annotations

import os

from billwise import schemas
from billwise.sources import files

SCHEMA = schemas._schema(("id", schemas.T.LongType()), ("name", schemas.T.StringType()))


def test_lines_that_do_not_fit_keep_their_text(spark, tmp_path):
    # Made-up lines: one fits, the others are short, long, or have text for a number.
    (tmp_path / "x.csv").write_text("id,name\n1,a\n2\n3,c,d\nfour,e\n")
    rows = files.csv_scan(spark, str(tmp_path / "x.csv"), SCHEMA, bad_line="line").collect()
    assert [r.line for r in rows] == [None, "2", "3,c,d", "four,e"] and (rows[0].id, rows[0].name) == (1, "a")


def test_only_the_newest_delivery_is_opened(spark, tmp_path):
    for day, text in (("a", "id,name\n1,old\n"), ("b", "id,name\n2,new\n"), ("c", "id,name\n3,older\n")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "y.csv").write_text(text)
        os.utime(tmp_path / day / "y.csv", (1_600_000_000 + 60 * "cab".index(day),) * 2)
    rows = files.landing_scan(spark, str(tmp_path), "y.csv", SCHEMA)
    assert [os.path.basename(f) for f in rows.inputFiles()] == ["y.csv"]
    assert [(r.id, r.name, r.source_file[-7:]) for r in rows.collect()] == [(2, "new", "b/y.csv")]
    missing = files.landing_scan(spark, str(tmp_path), "z.csv", SCHEMA)
    assert missing.columns == rows.columns and missing.isEmpty()
