"""Coverage gaps agree with a brute-force merge of each owner's periods."""

from __future__ import annotations

import datetime as dt
import random

from billwise.operators.intervals import coverage_gaps

FAR = dt.date(9999, 12, 31)


def _brute_gaps(rows):
    by_owner: dict = {}
    for owner, start, end in rows:
        end = end or FAR
        if end > start:
            by_owner.setdefault(owner, []).append((start, end))
    gaps = set()
    for owner, periods in by_owner.items():
        periods.sort()
        reach = periods[0][1]
        for start, end in periods[1:]:
            if start > reach:
                gaps.add((owner, reach, start, (start - reach).days))
            reach = max(reach, end)
    return gaps


def test_coverage_gaps_match_brute_force(spark):
    day = dt.date(2021, 1, 1)
    rows = [
        (1, day, day + dt.timedelta(10)), (1, day, day + dt.timedelta(30)),       # same start, longer wins
        (1, day + dt.timedelta(20), day + dt.timedelta(25)),                      # nested
        (1, day + dt.timedelta(40), day + dt.timedelta(50)),                      # gap 30..40
        (1, day + dt.timedelta(50), None),                                        # touching, open
        (1, day + dt.timedelta(90), day + dt.timedelta(95)),                      # inside the open one
        (2, day, day), (2, day + dt.timedelta(5), day + dt.timedelta(6)),         # empty period covers nothing
        (3, day, day + dt.timedelta(1)),
    ]
    rng = random.Random(3)
    for _ in range(400):                                                          # one busy owner, many ties
        s = day + dt.timedelta(rng.randrange(0, 200))
        rows.append((4, s, None if rng.random() < 0.01 else s + dt.timedelta(rng.randrange(0, 4))))
    df = spark.createDataFrame(rows, "owner long, start date, end date")
    got = {(r.owner, r.gap_start, r.gap_end, r.gap_days)
           for r in coverage_gaps(df, "owner", "start", "end").collect()}
    assert got == _brute_gaps(rows)
    assert (1, day + dt.timedelta(30), day + dt.timedelta(40), 10) in got
