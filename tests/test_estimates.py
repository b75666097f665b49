"""Approximate and sampled results stay within their stated bounds, checked against exact counts."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from tendertrace.operators import market
from tendertrace.sources import tables

from builders import m, table


def test_approx_distinct_creditors_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {(r.cd_UGestora, r.dt_Ano): r.qt_Credores for r in
           market.approx_suppliers_per_unit(tables(spark, root).empenhos).collect()}
    exact = duckdb.sql(
        f"SELECT cd_UGestora, dt_Ano, count(DISTINCT cd_Credor) FROM '{root}/empenhos.parquet' GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for unit, year, n in exact:
        assert abs(got[(unit, year)] - n) <= 0.05 * n


def test_contract_value_quantiles_within_one_percent_of_rank(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = market.contract_value_quantiles(tables(spark, root).contratos).collect()
    values = duckdb.sql(
        f"SELECT dt_Ano, list(CAST(vl_TotalContrato AS DOUBLE) ORDER BY vl_TotalContrato) "
        f"FROM '{root}/contratos.parquet' WHERE vl_TotalContrato IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_year = dict(values)
    for row in out:
        ordered = by_year[row.dt_Ano]
        n = len(ordered)
        assert row.qt_Contratos == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, (row.dt_Ano, name)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_stratified_reproducible_and_partition_independent(spark, data_root):
    root = f"{data_root}/sf0.01"
    contratos = tables(spark, root).contratos
    first = market.contract_sample_by_year(contratos)
    again = market.contract_sample_by_year(contratos.repartition(5, "nu_CPFCNPJ"))
    assert sorted(first.collect()) == sorted(again.collect())
    sizes = {r.dt_Ano: r["count"] for r in contratos.groupBy("dt_Ano").count().collect()}
    taken = {r.dt_Ano: r["count"] for r in first.groupBy("dt_Ano").count().collect()}
    for year, n in sizes.items():
        expected = 0.01 * n
        assert 1 <= taken.get(year, 0) <= expected + 3 * math.sqrt(expected) + 1
    # Compared as whole rows with their number of copies; a join would miss rows with a missing value.
    assert first.exceptAll(contratos.select(*first.columns)).count() == 0
    assert first.where(F.col("dt_Ano").isNull()).count() == 0


def test_a_bid_at_exactly_three_times_the_median_is_no_outlier(spark):
    bids = [{"cd_UGestora": "000001", "nu_Licitacao": "000012014", "tp_Licitacao": 1, "cd_Item": "1", "nu_CPFCNPJ": s, "vl_Ofertado": m(v)}
            for s, v in (("a", "0.15"), ("b", "0.15"), ("c", "0.45"), ("d", "0.46"))]
    assert [r.nu_CPFCNPJ for r in market.outlier_bids(table(spark, "propostas", bids)).collect()] == ["d"]
