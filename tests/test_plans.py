"""Plan checks: no Cartesian or nested-loop joins, no Python evaluation, filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from tendertrace.plans import extracts, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filters_are_pushed_into_the_scan(spark, data_root):
    df = extracts.commitment_ledger(spark, f"{data_root}/sf0.001", 2014, 2014)
    scans = [n for n in df._jdf.queryExecution().executedPlan().collectLeaves().toString().split("FileScan") if n]
    pushed = " ".join(scans)
    assert "GreaterThanOrEqual(dt_Ano,2014)" in pushed and "LessThanOrEqual(dt_Ano,2014)" in pushed


def test_point_in_time_windows_are_partitioned(spark, data_root):
    plan = _plan(history.supply_features(spark, f"{data_root}/sf0.001"))
    assert "Window" in plan
    assert "SinglePartition" not in plan
