"""Extract jobs: tenders, participations, winners, bids, contracts and ledgers.

Each job reads the tables of one data folder and returns a lazy DataFrame.
The SQL constants state the same results as plain SQL over the source tables
(registered as views under their table names); the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.operators import contracts as contract_ops
from tendertrace.operators import ledger as ledger_ops
from tendertrace.operators import tenders as tender_ops
from tendertrace.sources import tables


def tenders_in_years(spark: SparkSession, root: str, y0: int = 2011, y1: int = 2016) -> DataFrame:
    """Tenders whose tender year lies in ``[y0, y1]``."""
    return tender_ops.tenders(tables(spark, root).licitacao, y0, y1)


TENDERS_IN_YEARS_SQL = """
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, dt_Ano, dt_Homologacao, vl_Licitacao
FROM licitacao WHERE dt_Ano BETWEEN 2011 AND 2016
"""


def supplier_participations(spark: SparkSession, root: str) -> DataFrame:
    """Every participation of the suppliers that hold commitments.

    The supplier set is a DataFrame (the distinct creditors of the commitment
    table), applied as a semi join, so it may be as large as the data.
    """
    t = tables(spark, root)
    creditors = t.empenhos.select("cd_Credor").where(F.col("cd_Credor").isNotNull()).distinct()
    return tender_ops.participants(t.participantes, creditors)


SUPPLIER_PARTICIPATIONS_SQL = """
SELECT * FROM participantes
WHERE nu_CPFCNPJ IN (SELECT cd_Credor FROM empenhos WHERE cd_Credor IS NOT NULL)
"""


def tender_winners(spark: SparkSession, root: str, y0: int = 2011, y1: int = 2016) -> DataFrame:
    """Creditors holding commitments on tenders of ``[y0, y1]``."""
    t = tables(spark, root)
    return tender_ops.tender_winners(t.licitacao, t.empenhos, y0, y1)


def tender_winners_sql(y0: int, y1: int) -> str:
    """SQL of ``tender_winners`` for a tender-year range."""
    return f"""
SELECT e.cd_UGestora, e.nu_Licitacao, e.tp_Licitacao, e.cd_Credor,
       CASE WHEN count(e.dt_Empenho) = count(*) THEN min(e.dt_Empenho) END AS min_dt_Empenho,
       1 AS venceu
FROM empenhos e
WHERE (e.cd_UGestora, e.nu_Licitacao, e.tp_Licitacao) IN (
    SELECT (cd_UGestora, nu_Licitacao, tp_Licitacao) FROM licitacao WHERE dt_Ano BETWEEN {y0} AND {y1})
GROUP BY e.cd_UGestora, e.nu_Licitacao, e.tp_Licitacao, e.cd_Credor
"""


TENDER_WINNERS_SQL = tender_winners_sql(2011, 2016)


def tender_bids(spark: SparkSession, root: str, y0: int = 2011, y1: int = 2016) -> DataFrame:
    """Item bids on tenders of ``[y0, y1]`` with the tender's approval date and year."""
    t = tables(spark, root)
    return tender_ops.tender_bids(t.licitacao, t.propostas, y0, y1)


TENDER_BIDS_SQL = """
SELECT p.cd_UGestora, p.nu_Licitacao, p.tp_Licitacao, l.dt_Homologacao, l.dt_Ano,
       p.cd_Item, p.cd_SubGrupoItem, p.nu_CPFCNPJ, p.vl_Ofertado
FROM propostas p JOIN licitacao l USING (cd_UGestora, nu_Licitacao, tp_Licitacao)
WHERE l.dt_Ano BETWEEN 2011 AND 2016
"""


def contracts_in_years(spark: SparkSession, root: str) -> DataFrame:
    """2014 contracts worth at least 140,000.00, without clerical columns."""
    return contract_ops.contracts_in_years(tables(spark, root).contratos, 2014, 2014, "140000")


CONTRACTS_IN_YEARS_SQL = """
SELECT cd_UGestora, dt_Ano, nu_Contrato, dt_Assinatura, pr_Vigencia, nu_CPFCNPJ, nu_Licitacao,
       tp_Licitacao, vl_TotalContrato, dt_MesAno
FROM contratos WHERE dt_Ano BETWEEN 2014 AND 2014 AND vl_TotalContrato >= 140000
"""


def contract_totals(spark: SparkSession, root: str) -> DataFrame:
    """Contracted value per tender and supplier over 2014 contracts."""
    return contract_ops.contract_totals(tables(spark, root).contratos, 2014, 2014)


CONTRACT_TOTALS_SQL = """
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, nu_CPFCNPJ, sum(vl_TotalContrato) AS vl_SomaContratos
FROM contratos WHERE dt_Ano BETWEEN 2014 AND 2014
GROUP BY cd_UGestora, nu_Licitacao, tp_Licitacao, nu_CPFCNPJ
"""


def contract_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (supplier, contract start) pairs of 2014 contracts worth at least 140,000.00."""
    return contract_ops.contract_spine(tables(spark, root).contratos, 2014, 2014, "140000")


CONTRACT_SPINE_SQL = """
SELECT DISTINCT nu_CPFCNPJ, dt_Assinatura AS dt_Inicio FROM contratos
WHERE dt_Ano BETWEEN 2014 AND 2014 AND vl_TotalContrato >= 140000
  AND nu_CPFCNPJ IS NOT NULL AND dt_Assinatura IS NOT NULL
"""


def commitment_ledger(
    spark: SparkSession, root: str, y0: int | None = 2014, y1: int | None = 2014
) -> DataFrame:
    """Paid and reversed totals per paid commitment of fiscal years ``[y0, y1]``."""
    t = tables(spark, root)
    return ledger_ops.commitment_ledger(t.empenhos, t.pagamentos, t.estorno_pagamento, y0, y1)


def commitment_ledger_sql(y0: int, y1: int) -> str:
    """SQL of ``commitment_ledger`` for a fiscal-year range."""
    return f"""
WITH rev AS (
    SELECT cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_EmpenhoEstorno AS nu_Empenho,
           nu_ParcelaEstorno AS nu_Parcela, tp_Lancamento, sum(vl_Estorno) AS vl_Estorno
    FROM estorno_pagamento GROUP BY ALL),
pay AS (
    SELECT p.cd_UGestora, p.dt_Ano, p.cd_UnidOrcamentaria, p.nu_Empenho,
           sum(p.vl_Pagamento) AS vl_Pago, sum(r.vl_Estorno) AS vl_Estornado
    FROM pagamentos p LEFT JOIN rev r
      USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho, nu_Parcela, tp_Lancamento)
    GROUP BY p.cd_UGestora, p.dt_Ano, p.cd_UnidOrcamentaria, p.nu_Empenho)
SELECT e.cd_UGestora, e.dt_Ano, e.cd_UnidOrcamentaria, e.nu_Empenho, e.nu_Licitacao, e.tp_Licitacao,
       e.cd_Credor, e.no_Credor, pay.vl_Pago, pay.vl_Estornado
FROM empenhos e JOIN pay USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
WHERE e.dt_Ano BETWEEN {y0} AND {y1}
"""


COMMITMENT_LEDGER_SQL = commitment_ledger_sql(2014, 2014)


def supplier_tender_earnings(spark: SparkSession, root: str, skip_nulls: bool = False) -> DataFrame:
    """Net earnings per tender, fiscal year and supplier over the 2014 ledger.

    By default one commitment without reversals zeroes its group's reversal
    total, the historical figure; ``skip_nulls=True`` sums the reversals that
    exist (see ``supplier_tender_earnings_corrected``).
    """
    return ledger_ops.supplier_tender_earnings(commitment_ledger(spark, root, 2014, 2014), skip_nulls)


def supplier_tender_earnings_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Net earnings per tender, fiscal year and supplier with every reversal counted."""
    return supplier_tender_earnings(spark, root, skip_nulls=True)


def _earnings_sql(reversed_total: str) -> str:
    return f"""
WITH l AS ({COMMITMENT_LEDGER_SQL}),
g AS (
    SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, dt_Ano, cd_Credor,
           arg_min(no_Credor, (cd_UGestora, CAST(dt_Ano AS VARCHAR), cd_UnidOrcamentaria, nu_Empenho))
               AS no_Credor,
           count(*) AS qt_Empenhos,
           CASE WHEN count(vl_Pago) = count(*) THEN sum(vl_Pago) END AS vl_Pago,
           {reversed_total} AS vl_Estornado
    FROM l GROUP BY cd_UGestora, nu_Licitacao, tp_Licitacao, dt_Ano, cd_Credor)
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, dt_Ano, cd_Credor, no_Credor, qt_Empenhos, vl_Pago,
       coalesce(vl_Estornado, 0) AS vl_Estornado, vl_Pago - coalesce(vl_Estornado, 0) AS vl_Ganho
FROM g
"""


SUPPLIER_TENDER_EARNINGS_SQL = _earnings_sql(
    "CASE WHEN count(vl_Estornado) = count(*) THEN sum(vl_Estornado) END"
)
SUPPLIER_TENDER_EARNINGS_CORRECTED_SQL = _earnings_sql("sum(vl_Estornado)")
