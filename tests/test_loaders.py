"""Loading again replaces a table, a stopped load changes nothing, and odd inputs load."""

from __future__ import annotations

from tendertrace.schemas import TK, schema
from tendertrace.sources.loaders import load, read_load

from builders import table


def _tender(number, unit="000001"):
    return {"cd_UGestora": unit, "nu_Licitacao": number, "tp_Licitacao": 1, "dt_Ano": 2014, "de_Objeto": "made-up test tender"}


def _load(spark, target, rows):
    return load(table(spark, "licitacao", rows), target, TK, schema("licitacao").names, unique_key=TK)


def _counts(result):
    return {r.medida: r.quantidade for r in result.report.collect()}


def test_loading_again_replaces_the_table(spark, tmp_path):
    target = str(tmp_path / "tenders")
    _load(spark, target, [_tender("000012014"), _tender("000022014")])
    _load(spark, target, [_tender("000032014")])
    # Rows of a load that was stopped before it was listed as completed.
    table(spark, "licitacao", [_tender("000042014")]).write.parquet(f"{target}/stopped/rows")
    now = read_load(spark, target, schema("licitacao"))
    assert [r.nu_Licitacao for r in now.table.collect()] == ["000032014"]


def test_empty_and_fully_quarantined_sources(spark, tmp_path):
    empty = _load(spark, str(tmp_path / "a"), [])
    assert empty.table.count() == 0 and _counts(empty) == {"qt_Entrada": 0, "qt_Gravadas": 0, "qt_Quarentena": 0}
    bad = _load(spark, str(tmp_path / "b"), [_tender("000012014"), _tender("000012014"), _tender("000022014", None)])
    assert bad.table.count() == 0 and _counts(bad) == {"qt_Entrada": 3, "qt_Gravadas": 0, "qt_Quarentena": 3}
    assert sorted(r.motivo for r in bad.quarantine.collect()) == ["duplicate_key", "duplicate_key", "null_key"]
