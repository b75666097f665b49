"""Large tables are dealt over more tasks, with the same results."""

from __future__ import annotations

import pytest

from tendertrace.functions import partitions
from tendertrace.plans import history, indicators
from tendertrace.sources import tables
from tendertrace.streaming.refresh import LedgerStore


def _refreshed(spark, root, path):
    t = tables(spark, root)
    store = LedgerStore(spark, path, t.empenhos)
    for i in (0, 1):
        store.merge(f"b{i}", t.pagamentos.where(f"pmod(hash(nu_Empenho), 2) = {i}"), t.estorno_pagamento.where(f"pmod(hash(vl_Estorno), 2) = {i}"))
    return store.ledger()


@pytest.mark.parametrize("job", ["asof", "report", "refresh"])
def test_large_tables_take_more_tasks(spark, data_root, tmp_path, monkeypatch, job):
    root = f"{data_root}/sf0.001"
    make = {
        "asof": lambda: history.ledger_asof(spark, root, 2003, 2016),
        "report": lambda: indicators.key_integrity_report(spark, root),
        "refresh": lambda: _refreshed(spark, root, str(tmp_path / str(partitions.TASK_ROWS))),
    }[job]
    usual = make()
    want = sorted(map(str, usual.collect()))
    assert want and "REPARTITION_BY_NUM" not in usual._jdf.queryExecution().toString()
    monkeypatch.setattr(partitions, "TASK_ROWS", 20)
    many = make()
    assert sorted(map(str, many.collect())) == want
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().toString()
