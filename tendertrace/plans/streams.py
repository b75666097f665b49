"""Jobs that maintain tables from arriving payment and reversal files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendertrace.plans.extracts import commitment_ledger_sql
from tendertrace.plans.workspace import run_dir
from tendertrace.sources import tables
from tendertrace.streaming import alerts
from tendertrace.streaming import ledger as stream_ledger


def _arrivals(root: str, table: str) -> str:
    """Glob of the files of a table in a data folder, including files that arrive later."""
    return f"{root.rstrip('/')}/{table}*.parquet"


def commitment_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """The commitment ledger of all fiscal years, maintained from payment and reversal streams.

    Runs the stream until every file present has been processed, then
    returns the maintained table.
    """
    work = run_dir(spark, "commitment_ledger_stream")
    query = stream_ledger.run_commitment_ledger_stream(
        spark, _arrivals(root, "pagamentos"), _arrivals(root, "estorno_pagamento"), tables(spark, root).empenhos, work
    )
    query.awaitTermination()
    return stream_ledger.read_ledger(spark, work)


COMMITMENT_LEDGER_STREAM_SQL = commitment_ledger_sql(0, 9999)


def supplier_daily_receipts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and payment day, money received, maintained from the payment stream."""
    work = run_dir(spark, "supplier_daily_receipts_stream")
    query = stream_ledger.run_daily_receipts_stream(
        spark, _arrivals(root, "pagamentos"), tables(spark, root).empenhos, work
    )
    query.awaitTermination()
    return stream_ledger.read_daily_receipts(spark, work)


SUPPLIER_DAILY_RECEIPTS_STREAM_SQL = """
SELECT e.cd_Credor, p.dt_Pagamento, count(*) AS qt_Pagamentos, coalesce(sum(p.vl_Pagamento), 0) AS vl_Pago
FROM pagamentos p JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
WHERE p.dt_Pagamento IS NOT NULL GROUP BY 1, 2
"""


def overpayment_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """One alert per commitment whose payments exceed its value, from the payment stream."""
    work = run_dir(spark, "overpayment_alerts_stream")
    alerts.run_overpayment_alerts(spark, _arrivals(root, "pagamentos"), tables(spark, root).empenhos, work).awaitTermination()
    return alerts.read_overpayment_alerts(spark, work)


OVERPAYMENT_ALERTS_STREAM_SQL = """
WITH d AS (SELECT cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho, dt_Pagamento, sum(vl_Pagamento) AS v
           FROM pagamentos WHERE dt_Pagamento IS NOT NULL AND vl_Pagamento IS NOT NULL GROUP BY ALL),
s AS (SELECT * EXCLUDE (v), sum(v) OVER (PARTITION BY cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho
                                         ORDER BY dt_Pagamento) AS pago FROM d)
SELECT cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho, e.cd_Credor, e.vl_Empenho, min(dt_Pagamento) AS dt_Alerta,
       arg_min(pago, dt_Pagamento) AS vl_Pago
FROM s JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho) WHERE pago > e.vl_Empenho GROUP BY ALL
"""


def prompt_reversals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payments that were reversed within 90 days, from the streams of payments and reversals."""
    work = run_dir(spark, "prompt_reversals_stream")
    alerts.run_prompt_reversals(spark, _arrivals(root, "pagamentos"), _arrivals(root, "estorno_pagamento"), work).awaitTermination()
    return alerts.read_prompt_reversals(spark, work)


PROMPT_REVERSALS_STREAM_SQL = """
SELECT p.cd_UGestora, p.dt_Ano, p.cd_UnidOrcamentaria, p.nu_Empenho, p.nu_Parcela, p.tp_Lancamento, p.dt_Pagamento,
       p.vl_Pagamento, r.dt_Estorno, r.vl_Estorno, r.dt_Estorno - p.dt_Pagamento AS qt_Dias
FROM pagamentos p JOIN estorno_pagamento r
  ON p.cd_UGestora = r.cd_UGestora AND p.dt_Ano = r.dt_Ano AND p.cd_UnidOrcamentaria = r.cd_UnidOrcamentaria
 AND p.nu_Empenho = r.nu_EmpenhoEstorno AND p.nu_Parcela = r.nu_ParcelaEstorno AND p.tp_Lancamento = r.tp_Lancamento
WHERE r.dt_Estorno - p.dt_Pagamento BETWEEN 0 AND 90
"""
