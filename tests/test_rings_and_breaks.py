"""Bidding rings and changes of spending against searches through all possibilities."""

from __future__ import annotations

import itertools
import random

import numpy as np

from builders import payment, table
from tendertrace.operators.graph import bidding_rings
from tendertrace.operators.series import best_cuts, spending_breaks
from tendertrace.sources import tables


def _rings(entered, least=3):
    """Every set of suppliers that all entered some tenders, found by intersecting tenders until nothing is new."""
    tenders = {}
    for tender, supplier in entered:
        tenders.setdefault(tender, set()).add(supplier)
    sets = list({frozenset(s) for s in tenders.values() if len(s) >= 3})
    found, new = set(sets), set(sets)
    while new:
        new = {c for a in new for b in sets if len(c := a & b) >= 3} - found
        found |= new
    common = {s: sum(s <= t for t in tenders.values()) for s in found}
    return {(tuple(sorted(s)), len(s), n) for s, n in common.items() if n >= least}


def _got(df):
    return [(tuple(r.fornecedores), r.qt_Fornecedores, r.qt_Comuns) for r in df.collect()]


def test_rings_match_all_intersections(spark, data_root):
    rng = random.Random(5)
    ring = [f"{i:02}" for i in range(40, 58)]  # suppliers that only bid together: their subsets must not be listed
    tenders = [rng.sample([f"{i:02}" for i in range(12)], rng.randrange(1, 8)) for _ in range(60)] + [ring] * 4
    rows = [{"cd_UGestora": "1", "nu_Licitacao": f"{t:09}", "tp_Licitacao": 1, "dt_Ano": 2014, "nu_CPFCNPJ": s} for t, who in enumerate(tenders, 1) for s in [*who, who[0]]]
    rows += [{"cd_UGestora": str(u), "nu_Licitacao": "000000000", "tp_Licitacao": 0, "dt_Ano": 2014, "nu_CPFCNPJ": s} for u in range(5) for s in "abc"]
    df = table(spark, "participantes", rows)
    want = _rings([(t, s) for t, who in enumerate(tenders) for s in who])
    got = _got(bidding_rings(df))
    assert len(got) == len(want) and set(got) == want and (tuple(ring), 18, 4) in want
    assert bidding_rings(df.limit(0)).count() == 0
    given = tables(spark, f"{data_root}/sf0.01").participantes
    entered = {((r.cd_UGestora, r.nu_Licitacao, r.tp_Licitacao), r.nu_CPFCNPJ) for r in given.collect() if r.nu_Licitacao != "000000000"}
    assert set(_got(bidding_rings(given))) == _rings(entered)


def test_only_whole_rings_are_searched(spark):
    # Of 40 suppliers, the first ones stop bidding one by one. Billions of subsets have common tenders, but few are whole.
    rows = [{"cd_UGestora": "1", "nu_Licitacao": f"{t:09}", "tp_Licitacao": 1, "dt_Ano": 2014, "nu_CPFCNPJ": f"{s:02}"} for t in range(1, 41) for s in range(t, 41)]
    want = {(tuple(f"{s:02}" for s in range(t, 41)), 41 - t, t) for t in range(3, 39)}
    assert sorted(_got(bidding_rings(table(spark, "participantes", rows)))) == sorted(want)


def _cost(x, cuts, price):
    return sum(((s - s.mean()) ** 2).sum() for s in np.split(x, cuts)) + price * len(cuts)


def test_cuts_cost_least():
    rng = np.random.default_rng(6)
    for n in (5, 11, 12, 20, 24):
        for levels in (1, 2, 3):
            x = rng.normal(0, 0.3, n) + np.repeat(rng.integers(0, 4, levels), -(-n // levels))[:n]
            price = 3 * np.log(n) * (np.diff(x) ** 2).mean() / 2
            options = [c for k in range(n // 6) for c in itertools.combinations(range(6, n - 5), k) if all(b - a >= 6 for a, b in itertools.pairwise(c))]
            best = min((round(_cost(x, list(c), price), 9), len(c), c) for c in options) if n >= 12 else (0, 0, ())
            assert best_cuts(x) == list(best[2])
    assert best_cuts(np.zeros(60)) == []


def test_breaks_of_each_unit(spark):
    spent = lambda ug, months, value: [payment(ug=ug, num=f"{ug}{m}", date=f"{2010 + m // 12}-{m % 12 + 1:02}-15", value=value + m % 2) for m in months]
    rows = spent("A", range(12), 100) + spent("A", range(12, 30), 9000) + spent("B", range(11), 5) + spent("C", range(30), 70)
    rows += [payment(ug="A", date=None), payment(ug="A", date="2011-02-01", value=None), payment(ug="A", date="2025-02-01"), payment(ug="C", num="x", date="2010-01-15", value=-5000)]
    got = [tuple(r) for r in spending_breaks(table(spark, "pagamentos", rows)).collect()]
    assert [(ug, str(m), before, after) for ug, m, before, after in got] == [("A", "2011-01-01", 100.5, 9000.5)]
