"""Sanction registry rules: trimming, start-year filter, first-row choice and snapshot comparison."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tendertrace.operators import sanctions
from tendertrace.streaming.registries import RegistryHistory

from builders import table

FIELDS = ["tipo_pessoa", "cpf_cnpj_sancionado", "nome_informado_orgao", "razao_social_receita", "numero_processo",
          "categoria_sancao", "data_inicio_sancao", "data_final_sancao", "orgao_sancionador", "uf_orgao_sancionador"]


def _row(cpf, name, start, end=None, case="1", body="ORGAO", state="PB"):
    # Made-up registry rows for the test.
    return dict(zip(FIELDS, ["J", cpf, name, None, case, "Inidoneidade", start, end, body, state]))


def test_start_year_filter_first_row_and_trimming(spark):
    rows = [
        _row("  12345678000190 ", "ZETA LTDA", "10/05/2015", "10/05/2016"),
        _row("12345678000190", "ALFA LTDA", "10/05/2015", ""),  # same start, smaller name wins
        _row("12345678000190", "AAA", "01/01/2017"),  # outside the year range
        _row("98765432000100", "BETA", "2015-03-01"),  # ISO date: dropped by the year test
        _row("***.123.456-**", "PESSOA", "31/12/2016", None),  # masked ids are their own values
        _row("55555555000155", "GAMA", "01/02/2016", "01/02/2020"),
        _row("55555555000155", "GAMA", "01/02/2016", "01/02/2018"),  # same start and name: earlier end wins
    ]
    out = {r.cd_Sancionado: r for r in sanctions.sanctions_in_years(table(spark, "registro_ceis", rows)).collect()}
    assert set(out) == {"12345678000190", "***.123.456-**", "55555555000155"}
    assert (out["12345678000190"].no_Sancionado, out["12345678000190"].dt_Final) == ("ALFA LTDA", None)
    assert out["55555555000155"].dt_Final == "01/02/2018"


def test_labels_list_a_party_once_per_registry(spark):
    ceis = table(spark, "registro_ceis", [_row("1", "A", "01/01/2015")])
    cnep = table(spark, "registro_cnep", [_row("1", "A", "02/01/2015"), _row("2", "B", "02/01/2016")])
    labels = sorted((r.cd_Sancionado, r.tp_Origem) for r in sanctions.sanction_labels(ceis, cnep).collect())
    assert labels == [("1", "CEIS"), ("1", "CNEP"), ("2", "CNEP")]
    flags = {r.cd_Sancionado: (r.em_CEIS, r.em_CNEP) for r in
             sanctions.sanction_flags(sanctions.sanction_labels(ceis, cnep)).collect()}
    assert flags == {"1": (True, True), "2": (False, True)}


IDENTITY = ["cpf_cnpj_sancionado", "numero_processo", "categoria_sancao", "orgao_sancionador", "data_inicio_sancao"]


def _brute_changes(old_rows, new_rows):
    def state(rows):
        out = {}
        for r in rows:
            clean = {k: (v.strip() or None) if isinstance(v, str) else v for k, v in r.items()}
            shown = clean["nome_informado_orgao"], clean["data_final_sancao"]
            out.setdefault(tuple(clean[c] for c in IDENTITY), []).append(shown)
        return {k: min(v, key=lambda x: [(y is None, y or "") for y in x]) for k, v in out.items()}

    a, b = state(old_rows), state(new_rows)
    changes = {}
    for key in a.keys() | b.keys():
        kind = "adicionada" if key not in a else "removida" if key not in b else "alterada"
        if a.get(key) != b.get(key):
            (name, end), (new_name, new_end) = a.get(key, (None, None)), b.get(key, (None, None))
            changes[key] = kind, end, new_end, name, new_name
    return changes


def test_snapshot_changes_match_a_brute_force_comparison(spark):
    rng = random.Random(3)
    base = [_row(f"{i:014d}", f"EMPRESA {i}", f"0{1 + i % 9}/01/2015", None if i % 3 else "01/01/2019",
                 case=str(i % 4)) for i in range(60)]
    base += base[:5]  # repeated rows are not changes
    old = [r for r in base if rng.random() > 0.1]
    new = []
    for r in base:
        roll = rng.random()
        if roll < 0.1:
            continue
        if roll < 0.2:
            r = {**r, "data_final_sancao": "31/12/2030"}
        elif roll < 0.25:
            r = {**r, "nome_informado_orgao": f"  {r['nome_informado_orgao']} "}  # padding is not a change
        new.append(r)
    out = sanctions.snapshot_changes(table(spark, "registro_ceis", old), table(spark, "registro_ceis", new))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in out.collect()}
    assert got == _brute_changes(old, new)
    assert out.count() == len(got)
    assert sanctions.snapshot_changes(table(spark, "registro_ceis", new), table(spark, "registro_ceis", new)).count() == 0


def test_history_restarts_and_returning_sanctions_begin_anew(spark, tmp_path):
    shown = lambda *rows: sanctions.identified_sanctions(table(spark, "registro_ceis", rows)).withColumn("tp_Origem", F.lit("CEIS"))
    a, b = _row("1", "A", "01/01/2015"), _row("2", None, "01/01/2015", "01/01/2020")
    days = [dt.date(2020, 1, i) for i in range(1, 6)]
    snapshots = [[a, b], [a], [a, a, b], [{**a, "data_final_sancao": "02/02/2022"}, b], []]
    for day, rows in zip(days, snapshots, strict=True):
        store = RegistryHistory(spark, str(tmp_path / "history"))
        before = sorted(map(str, store.history().collect()))
        store._stage(day, shown(*rows), store._latest()[1])  # a merge that stopped before its marker
        assert sorted(map(str, store.history().collect())) == before
        assert store.merge(day, shown(*rows))
        assert not store.merge(day, shown(a))
    got = sorted((r.cd_Sancionado, r.dt_De.day, r.dt_Ate.day, r.no_Sancionado, r.dt_Final) for r in store.history().collect())
    assert got == [("1", 1, 3, "A", None), ("1", 4, 4, "A", "02/02/2022"), ("2", 1, 1, None, "01/01/2020"), ("2", 3, 4, None, "01/01/2020")]
    with pytest.raises(ValueError, match="older"):
        store.merge(dt.date(2019, 1, 1), shown(a))
