"""Load jobs: each validates one raw source and writes it as a typed table.

Every job has its own folder in the session's shared directory and returns the
table it wrote there, read back; running it again replaces the table.
Quarantined rows (with ``motivo``) and a count report sit beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators.ledger import reversals
from tendertrace.operators.sanctions import CEIS, CNEP, sanction_table
from tendertrace.plans.workspace import job_dir
from tendertrace.schemas import CK, CLERICAL_CONTRACT_COLUMNS, IK, TK, schema
from tendertrace.sources import read_sanction_snapshots, tables
from tendertrace.sources.loaders import load


def _columns(table: str) -> list[str]:
    return [f.name for f in schema(table).fields]


def load_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Typed tenders with a non-null, unique tender key, partitioned by tender year."""
    cols = _columns("licitacao")
    return load(tables(spark, root).licitacao, job_dir(spark, "load_tenders"), TK, cols, unique_key=TK).table


def _unknown_tender(rows: DataFrame, licitacao: DataFrame) -> DataFrame:
    return rows.join(licitacao.select(*TK), TK, "left_anti")


def load_participants(spark: SparkSession, root: str) -> DataFrame:
    """Typed participations (repeats kept), partitioned by tender year; unknown tenders are counted."""
    t = tables(spark, root)
    cols = _columns("participantes")
    side = {"qt_LicitacaoDesconhecida": _unknown_tender(t.participantes, t.licitacao)}
    return load(t.participantes, job_dir(spark, "load_participants"), [*TK, "nu_CPFCNPJ"], cols, side_counts=side).table


def load_bids(spark: SparkSession, root: str) -> DataFrame:
    """Typed item bids, repeated bids kept.

    The load has no shuffle at all, so the supplier that places a tenth of
    all bids costs no more than any other.
    """
    cols = _columns("propostas")
    return load(
        tables(spark, root).propostas, job_dir(spark, "load_bids"), [*TK, "cd_Item", "nu_CPFCNPJ"], cols,
        partition_by=None,
    ).table


def load_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed contracts without clerical columns and without exact repeats, partitioned by signing year."""
    cols = [c for c in _columns("contratos") if c not in CLERICAL_CONTRACT_COLUMNS]
    return load(
        tables(spark, root).contratos, job_dir(spark, "load_contracts"),
        ["cd_UGestora", "dt_Ano", "nu_Contrato", "nu_CPFCNPJ"], cols, distinct=True,
    ).table


def load_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Typed commitments with a non-null, unique commitment key, partitioned by fiscal year."""
    cols = [c for c in _columns("empenhos") if c != "de_Historico"]
    return load(tables(spark, root).empenhos, job_dir(spark, "load_commitments"), CK, cols, unique_key=CK).table


def load_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments with a non-null, unique instalment key; payments without commitment are counted."""
    t = tables(spark, root)
    cols = _columns("pagamentos")
    side = {"qt_SemEmpenho": t.pagamentos.join(t.empenhos.select(*CK), CK, "left_anti")}
    return load(t.pagamentos, job_dir(spark, "load_payments"), IK, cols, unique_key=IK, side_counts=side).table


def load_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Typed reversals under the payment key names, every row kept; reversals without payment are counted."""
    t = tables(spark, root)
    rev = reversals(t.estorno_pagamento)
    cols = [*IK, "dt_Estorno", "vl_Estorno"]
    side = {"qt_SemPagamento": rev.join(t.pagamentos.select(*IK), IK, "left_anti")}
    return load(rev, job_dir(spark, "load_reversals"), IK, cols, side_counts=side).table


SANCTION_COLUMNS = ["tp_Origem", "cd_Sancionado", "no_Sancionado", "dt_Inicio", "dt_Final"]


def _load_sanctions(ceis: DataFrame, cnep: DataFrame, job: str) -> DataFrame:
    both = sanction_table(ceis, CEIS).unionByName(sanction_table(cnep, CNEP))
    target = job_dir(ceis.sparkSession, job)
    return load(both, target, ["tp_Origem"], SANCTION_COLUMNS, partition_by="tp_Origem").table


def load_sanction_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Both registries as one typed sanction table: registry, trimmed id, name and dates as text."""
    t = tables(spark, root)
    return _load_sanctions(t.registro_ceis, t.registro_cnep, "load_sanction_snapshots")


def load_registry_archives(spark: SparkSession, ceis_archives: str, cnep_archives: str) -> DataFrame:
    """The same sanction table from the registries' published ZIP archives (folders or globs).

    Columns are found by their header names, so archives may order them
    differently.
    """
    ceis, cnep = (read_sanction_snapshots(spark, path, "zip") for path in (ceis_archives, cnep_archives))
    return _load_sanctions(ceis, cnep, "load_registry_archives")


_TK_SET = "cd_UGestora IS NOT NULL AND nu_Licitacao IS NOT NULL AND tp_Licitacao IS NOT NULL"
_CK_SET = "cd_UGestora IS NOT NULL AND dt_Ano IS NOT NULL AND cd_UnidOrcamentaria IS NOT NULL AND nu_Empenho IS NOT NULL"
_CK_COLS = "cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho"

LOAD_TENDERS_SQL = f"""
SELECT * FROM licitacao WHERE {_TK_SET} AND (cd_UGestora, nu_Licitacao, tp_Licitacao) IN (
    SELECT (cd_UGestora, nu_Licitacao, tp_Licitacao) FROM licitacao GROUP BY ALL HAVING count(*) = 1)
"""
LOAD_PARTICIPANTS_SQL = f"SELECT * FROM participantes WHERE {_TK_SET} AND nu_CPFCNPJ IS NOT NULL"
LOAD_BIDS_SQL = f"SELECT * FROM propostas WHERE {_TK_SET} AND cd_Item IS NOT NULL AND nu_CPFCNPJ IS NOT NULL"
LOAD_CONTRACTS_SQL = """
SELECT DISTINCT cd_UGestora, dt_Ano, nu_Contrato, dt_Assinatura, pr_Vigencia, nu_CPFCNPJ, nu_Licitacao, tp_Licitacao,
       vl_TotalContrato, dt_MesAno
FROM contratos
WHERE cd_UGestora IS NOT NULL AND dt_Ano IS NOT NULL AND nu_Contrato IS NOT NULL AND nu_CPFCNPJ IS NOT NULL
"""
LOAD_COMMITMENTS_SQL = f"""
SELECT {_CK_COLS}, nu_Licitacao, tp_Licitacao, cd_Credor, no_Credor, dt_Empenho, vl_Empenho FROM empenhos
WHERE {_CK_SET} AND ({_CK_COLS}) IN (SELECT ({_CK_COLS}) FROM empenhos GROUP BY ALL HAVING count(*) = 1)
"""
LOAD_PAYMENTS_SQL = f"""
SELECT * FROM pagamentos
WHERE {_CK_SET} AND nu_Parcela IS NOT NULL AND tp_Lancamento IS NOT NULL
  AND ({_CK_COLS}, nu_Parcela, tp_Lancamento) IN (
      SELECT ({_CK_COLS}, nu_Parcela, tp_Lancamento) FROM pagamentos GROUP BY ALL HAVING count(*) = 1)
"""
LOAD_REVERSALS_SQL = """
SELECT cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_EmpenhoEstorno AS nu_Empenho, nu_ParcelaEstorno AS nu_Parcela,
       tp_Lancamento, dt_Estorno, vl_Estorno
FROM estorno_pagamento
WHERE cd_UGestora IS NOT NULL AND dt_Ano IS NOT NULL AND cd_UnidOrcamentaria IS NOT NULL
  AND nu_EmpenhoEstorno IS NOT NULL AND nu_ParcelaEstorno IS NOT NULL AND tp_Lancamento IS NOT NULL
"""


def _trimmed_registry_sql(table: str, registry: str) -> str:
    return rf"""
SELECT '{registry}' AS tp_Origem,
       nullif(regexp_replace(cpf_cnpj_sancionado, '^\s+|\s+$', '', 'g'), '') AS cd_Sancionado,
       nullif(regexp_replace(nome_informado_orgao, '^\s+|\s+$', '', 'g'), '') AS no_Sancionado,
       nullif(regexp_replace(data_inicio_sancao, '^\s+|\s+$', '', 'g'), '') AS dt_Inicio,
       nullif(regexp_replace(data_final_sancao, '^\s+|\s+$', '', 'g'), '') AS dt_Final
FROM {table}"""


LOAD_SANCTION_SNAPSHOTS_SQL = (
    _trimmed_registry_sql("registro_ceis", "CEIS") + " UNION ALL " + _trimmed_registry_sql("registro_cnep", "CNEP")
)
