"""Limits of the quality rules against exact quantiles of small groups. The texts are invented."""

from __future__ import annotations

import numpy as np
import pytest

from tendertrace.llm import quality_rules as rules


def _limit(values, unit):
    """The middle of the first clear gap above the median."""
    values = np.sort(values)
    at = lambda q: values[max(0, int(np.ceil(q * len(values))) - 1)]
    for low, high in zip(map(at, rules.UPPER), map(at, rules.UPPER[1:]), strict=False):
        if high - low >= rules.CLEAR * (low - at(0.1) + unit):
            return (low + high) / 2
    return None


def test_limits_lie_in_the_gaps_of_each_group(spark):
    rng = np.random.default_rng(7)
    groups = {"none": rng.integers(0, 5, 90), "clear": np.append(rng.integers(0, 3, 80), rng.integers(60, 90, 9)), "two": np.append(np.zeros(85, int), [30, 31, 400, 420])}
    rows = [(g, " ".join(f"word{i}" for i in range(100)) + "#" * int(n)) for g, counts in groups.items() for n in counts]
    docs = spark.createDataFrame(rows, "source string, text string").selectExpr("'x' AS lang", "*")
    found = {r.source: r.limits for r in rules.limits(rules.measured(docs, "c"), "c", least=10).collect()}
    for group, counts in groups.items():
        want = _limit(counts / 100, rules.MEASURES[0].unit)
        assert found[group][0] == (None if want is None else pytest.approx(want))
    assert found["none"][0] is None and 0.03 < found["clear"][0] < 0.6 and found["two"][0] < 0.3
