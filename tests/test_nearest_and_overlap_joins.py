"""As-of, interval and similarity joins against plain loops over all pairs."""

from __future__ import annotations

import datetime as dt
import random

from tendertrace.operators.intervals import overlapping_pairs

DAY = dt.date(2014, 1, 1)


def _day(n):
    return None if n is None else DAY + dt.timedelta(n)


def test_overlapping_pairs_match_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.choice("xy"), i, rng.randrange(900), rng.randrange(-5, 400)) for i in range(120)]
    rows = [(k, i, _day(s), _day(s + n)) for k, i, s, n in rows] + [("x", 500, _day(3), dt.date(9999, 12, 31)), ("x", 501, None, _day(9)), ("x", 502, _day(1), None)]
    df = spark.createDataFrame(rows, "k string, i int, s date, e date")
    want = {
        (k, i, j, max(s, t), min(e, f))
        for k, i, s, e in rows for m, j, t, f in rows
        if k == m and i < j and None not in (s, e, t, f) and s <= e and t <= f and s <= f and t <= e
    }
    for days in (7, 91):
        got = [tuple(r) for r in overlapping_pairs(df, ["k"], ["i"], "s", "e", days).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert overlapping_pairs(df.limit(0), ["k"], ["i"], "s", "e").count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
