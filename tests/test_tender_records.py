"""Published tender records against plain joins of the source tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tendertrace.operators.records import BID, COMMITMENT, CONTRACT
from tendertrace.plans import extracts, publishing

from helpers import duck_over

TENDER = "cd_UGestora, nu_Licitacao, tp_Licitacao"


def _nulls_first(row):
    return [(False, 0) if v is None else (True, v) for v in row]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_hold_everything_that_cites_the_tender(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con, records = duck_over(root), publishing.tender_records(spark, root).collect()
    tenders = con.execute("SELECT * FROM licitacao WHERE nu_Licitacao <> '000000000'").fetchall()
    assert Counter(tuple(r)[:7] for r in records) == Counter(tenders) and records

    ledger = extracts.commitment_ledger_sql(0, 9999)
    key = "cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho"
    con.execute(f"CREATE TABLE paid AS SELECT DISTINCT {key}, vl_Pago, vl_Estornado FROM ({ledger})")
    wanted = {
        "propostas": f"SELECT {TENDER}, {', '.join(BID)} FROM propostas",
        "contratos": f"SELECT DISTINCT {TENDER}, {', '.join(CONTRACT)} FROM contratos",
        "empenhos": f"SELECT {TENDER}, {', '.join(COMMITMENT)} FROM empenhos LEFT JOIN paid USING ({key})",
        "participantes": f"SELECT DISTINCT {TENDER}, nu_CPFCNPJ FROM participantes WHERE nu_CPFCNPJ IS NOT NULL",
    }
    for name, sql in wanted.items():
        citing = {}
        for row in con.execute(sql).fetchall():
            citing.setdefault(row[:3], []).append(row[3:])
        for r in records:
            got = [(x,) if name == "participantes" else tuple(x) for x in r[name]]
            assert got == sorted(citing.get(tuple(r)[:3], []), key=_nulls_first)
