"""Co-bidding pairs against brute force, and connected components on known graphs."""

from __future__ import annotations

import itertools
import random

from tendertrace.operators import graph

from builders import table


def _participations(rng):
    rows = []
    for t in range(40):
        entrants = {f"S{rng.randrange(12):02d}" for _ in range(rng.randrange(1, 6))}
        entrants.add("DOMINANT")  # one supplier enters every tender
        for s in entrants:
            rows.append({"cd_UGestora": "000001", "nu_Licitacao": f"{t:05d}2014", "tp_Licitacao": 1,
                         "dt_Ano": 2014, "nu_CPFCNPJ": s})
    rows.append({"cd_UGestora": "000001", "nu_Licitacao": "000000000", "tp_Licitacao": 0, "dt_Ano": 2014,
                 "nu_CPFCNPJ": "S01"})
    return rows


def test_pairs_match_brute_force(spark):
    rows = _participations(random.Random(5))
    tenders = {}
    for r in rows:
        if r["nu_Licitacao"] != "000000000":
            tenders.setdefault(r["nu_CPFCNPJ"], set()).add(r["nu_Licitacao"])
    expected = {}
    for a, b in itertools.combinations(sorted(tenders), 2):
        common = len(tenders[a] & tenders[b])
        if common >= 3:
            expected[(a, b)] = (common, len(tenders[a]), len(tenders[b]))
    out = graph.cobidding_pairs(table(spark, "participantes", rows + rows[:10]), 3).collect()
    got = {(r.fornecedor_a, r.fornecedor_b): (r.qt_Comuns, r.qt_A, r.qt_B) for r in out}
    assert got == expected
    for r in out:
        assert abs(r.jaccard - r.qt_Comuns / (r.qt_A + r.qt_B - r.qt_Comuns)) < 1e-12


def test_components_label_with_the_smallest_member(spark):
    edges = [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b"), ("x", "y"), ("z", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    out = {r.vertex: r.component for r in graph.connected_components(df, "test").collect()}
    assert out == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "a", "x": "x", "y": "x", "z": "x"}
    shuffled = spark.createDataFrame(list(reversed(edges)), "src string, dst string").repartition(3)
    again = {r.vertex: r.component for r in graph.connected_components(shuffled, "test").collect()}
    assert again == out


def test_cobidding_components_group_similar_suppliers(spark):
    rows = []
    for t in range(4):
        for s in ["P1", "P2", "P3"]:
            rows.append({"cd_UGestora": "000002", "nu_Licitacao": f"{t:05d}2015", "tp_Licitacao": 1,
                         "dt_Ano": 2015, "nu_CPFCNPJ": s})
    rows.append({"cd_UGestora": "000002", "nu_Licitacao": "000992015", "tp_Licitacao": 1, "dt_Ano": 2015,
                 "nu_CPFCNPJ": "LONE"})
    out = graph.cobidding_components(table(spark, "participantes", rows))
    assert sorted(tuple(r) for r in out.collect()) == [("P1", "P1", 3), ("P2", "P1", 3), ("P3", "P1", 3)]


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    keep = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, job: rounds.append(job) or keep(df, job))
    order = random.Random(3).sample(range(300), 300)
    chain = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src long, dst long")
    out = {r.vertex: r.component for r in graph.connected_components(chain, "test").collect()}
    assert out == dict.fromkeys(range(300), 0)
    assert len(rounds) <= 12


def _plain_cores(edges):
    """Core numbers and groups by taking away the vertices with too few neighbours, for each k anew."""
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    left, out, k = set(around), {}, 1
    while left:
        while weak := {v for v in left if len(around[v] & left) < k}:
            left -= weak
        seen = set()
        for v in sorted(left):
            if v not in seen:
                part, queue = {v}, [v]
                while queue:
                    new = (around[queue.pop()] & left) - part
                    part |= new
                    queue += new
                seen |= part
                out |= {u: (len(around[u]), k, v) for u in part}
        k += 1
    return out


def test_cores_match_plain_peeling(spark):
    rng = random.Random(11)
    edges = {tuple(sorted(rng.sample(range(low, low + size), 2))) for low, size, n in [(0, 12, 50), (20, 9, 34), (40, 60, 80)] for _ in range(n)}
    edges |= {(0, 25), (3, 45), (28, 50)} | {(5, i) for i in range(200, 240)}  # weak links between dense parts, and a star
    edges |= {(a, b) for a in range(300, 306) for b in range(a + 1, 306)} | {(305, 320), (320, 28)}
    frame = spark.createDataFrame([(f"{a:03d}", f"{b:03d}") for a, b in edges], "src string, dst string")
    cores = graph.core_numbers(frame).cache()
    group = {r.vertex: r.component for r in graph.core_components(frame, cores).collect()}
    got = {int(r.vertex): (r.degree, r.core, int(group[r.vertex])) for r in cores.collect()}
    assert got == _plain_cores(edges)
    assert len({c for _, c, _ in got.values()}) > 3


def test_cores_of_suppliers_and_of_none(spark):
    rows = _participations(random.Random(5))
    pairs = [(r.fornecedor_a, r.fornecedor_b) for r in graph.cobidding_pairs(table(spark, "participantes", rows), 3).collect()]
    out = graph.cobidding_cores(table(spark, "participantes", rows))
    assert {r.nu_CPFCNPJ: (r.qt_Vizinhos, r.nr_Nucleo, r.id_Grupo) for r in out.collect()} == _plain_cores(pairs)
    assert graph.cobidding_cores(table(spark, "participantes", [])).collect() == []
