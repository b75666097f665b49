"""Point-in-time jobs over the contract spine.

The spine is every distinct (supplier, signing date) of the 2014 contracts
worth at least 140,000.00. For each pair the jobs describe what the supplier
had been paid, had entered, won, bid on and signed strictly before that date.
History runs from 2003 (the first year of the spending records) to 2016.

The SQL constants state each result as plain range joins and ``GROUP BY``
over the source tables; the Spark jobs compute the same numbers with running
sums instead (see ``operators.pointintime``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.operators import features as feature_ops
from tendertrace.operators import ledger as ledger_ops
from tendertrace.operators import pointintime
from tendertrace.operators import quality as quality_ops
from tendertrace.plans.extracts import CONTRACT_SPINE_SQL, contract_spine, contracts_in_years, tender_winners_sql
from tendertrace.schemas import CK
from tendertrace.sources import tables

HISTORY_START = 2003
HISTORY_END = 2016

_CK = "cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho"
_IK = f"{_CK}, nu_Parcela, tp_Lancamento"


def _payment_events(t) -> DataFrame:
    """Payments with their commitment's creditor: the event table of the as-of helpers."""
    return t.pagamentos.join(t.empenhos.select(*CK, "cd_Credor"), CK, "inner").select(
        *CK, "nu_Parcela", "tp_Lancamento", "dt_Pagamento", "vl_Pagamento", "cd_Credor"
    )


def ledger_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Each commitment's totals just before the spine's latest date, for that date's suppliers."""
    t = tables(spark, root)
    return ledger_ops.ledger_at_date(contract_spine(spark, root), t.empenhos, t.pagamentos, t.estorno_pagamento)


LEDGER_AT_DATE_SQL = f"""
WITH s AS ({CONTRACT_SPINE_SQL}),
cut AS (SELECT max(dt_Inicio) AS t FROM s),
emp AS (SELECT e.* FROM empenhos e
        WHERE e.cd_Credor IN (SELECT nu_CPFCNPJ FROM s, cut WHERE s.dt_Inicio = cut.t)),
pay AS (SELECT p.* FROM pagamentos p, cut WHERE p.dt_Pagamento < cut.t),
rev AS (SELECT r.cd_UGestora, r.dt_Ano, r.cd_UnidOrcamentaria, r.nu_EmpenhoEstorno AS nu_Empenho,
               r.nu_ParcelaEstorno AS nu_Parcela, r.tp_Lancamento,
               CASE WHEN count(r.vl_Estorno) = count(*) THEN sum(r.vl_Estorno) END AS v
        FROM estorno_pagamento r, cut WHERE r.dt_Estorno < cut.t
        GROUP BY r.cd_UGestora, r.dt_Ano, r.cd_UnidOrcamentaria, r.nu_EmpenhoEstorno, r.nu_ParcelaEstorno,
                 r.tp_Lancamento),
per_pay AS (SELECT pay.cd_UGestora, pay.dt_Ano, pay.cd_UnidOrcamentaria, pay.nu_Empenho, pay.vl_Pagamento,
                   CASE WHEN rev.nu_Empenho IS NULL THEN 0 ELSE rev.v END AS est
            FROM pay LEFT JOIN rev USING ({_IK})),
agg AS (SELECT {_CK},
               CASE WHEN count(vl_Pagamento) = count(*) THEN sum(vl_Pagamento) END AS vl_Pago,
               CASE WHEN count(est) = count(*) THEN sum(est) END AS vl_Estornado
        FROM per_pay GROUP BY {_CK})
SELECT e.cd_Credor, e.cd_UGestora, e.dt_Ano, e.cd_UnidOrcamentaria, e.nu_Empenho, e.nu_Licitacao,
       e.tp_Licitacao, e.no_Credor, agg.vl_Pago, agg.vl_Estornado
FROM emp e JOIN agg USING ({_CK})
"""


def ledger_asof(spark: SparkSession, root: str, y0: int = 2014, y1: int = 2014) -> DataFrame:
    """The as-of ledger at every cut-off of the spine, for commitments of fiscal years ``[y0, y1]``."""
    t = tables(spark, root)
    return ledger_ops.ledger_asof(contract_spine(spark, root), t.empenhos, t.pagamentos, t.estorno_pagamento, y0, y1)


def ledger_asof_sql(y0: int, y1: int) -> str:
    """SQL of ``ledger_asof`` for a fiscal-year range of commitments."""
    return f"""
WITH s AS ({CONTRACT_SPINE_SQL}),
emp AS (SELECT s.dt_Inicio, e.* FROM s JOIN empenhos e ON e.cd_Credor = s.nu_CPFCNPJ
        WHERE e.dt_Ano BETWEEN {y0} AND {y1}),
pay AS (SELECT emp.dt_Inicio, p.* FROM emp JOIN pagamentos p USING ({_CK})
        WHERE p.dt_Pagamento < emp.dt_Inicio),
rev AS (SELECT pay.dt_Inicio, pay.cd_UGestora, pay.dt_Ano, pay.cd_UnidOrcamentaria, pay.nu_Empenho,
               pay.nu_Parcela, pay.tp_Lancamento,
               CASE WHEN count(r.vl_Estorno) = count(*) THEN sum(r.vl_Estorno) END AS v
        FROM pay JOIN estorno_pagamento r
          ON r.cd_UGestora = pay.cd_UGestora AND r.dt_Ano = pay.dt_Ano
         AND r.cd_UnidOrcamentaria = pay.cd_UnidOrcamentaria AND r.nu_EmpenhoEstorno = pay.nu_Empenho
         AND r.nu_ParcelaEstorno = pay.nu_Parcela AND r.tp_Lancamento = pay.tp_Lancamento
        WHERE r.dt_Estorno < pay.dt_Inicio
        GROUP BY pay.dt_Inicio, pay.cd_UGestora, pay.dt_Ano, pay.cd_UnidOrcamentaria, pay.nu_Empenho,
                 pay.nu_Parcela, pay.tp_Lancamento),
per_pay AS (SELECT pay.dt_Inicio, pay.cd_UGestora, pay.dt_Ano, pay.cd_UnidOrcamentaria, pay.nu_Empenho,
                   pay.vl_Pagamento, CASE WHEN rev.nu_Empenho IS NULL THEN 0 ELSE rev.v END AS est
            FROM pay LEFT JOIN rev USING (dt_Inicio, {_IK})),
agg AS (SELECT dt_Inicio, {_CK},
               CASE WHEN count(vl_Pagamento) = count(*) THEN sum(vl_Pagamento) END AS vl_Pago,
               CASE WHEN count(est) = count(*) THEN sum(est) END AS vl_Estornado
        FROM per_pay GROUP BY dt_Inicio, {_CK})
SELECT emp.dt_Inicio, emp.cd_Credor, emp.cd_UGestora, emp.dt_Ano, emp.cd_UnidOrcamentaria, emp.nu_Empenho,
       emp.nu_Licitacao, emp.tp_Licitacao, emp.no_Credor, agg.vl_Pago, agg.vl_Estornado
FROM emp JOIN agg USING (dt_Inicio, {_CK})
"""


LEDGER_ASOF_SQL = ledger_asof_sql(2014, 2014)


def supply_features(spark: SparkSession, root: str) -> DataFrame:
    """Prior earnings, municipalities and buying units of every spine supplier."""
    t = tables(spark, root)
    return feature_ops.supply_features(
        contract_spine(spark, root), t.empenhos, t.pagamentos, t.estorno_pagamento, HISTORY_START, HISTORY_END
    )


SUPPLY_FEATURES_SQL = f"""
WITH l AS ({ledger_asof_sql(HISTORY_START, HISTORY_END)}),
y AS (SELECT cd_Credor, dt_Inicio, dt_Ano,
             count(DISTINCT right(cd_UGestora, 3)) AS m, count(DISTINCT cd_UGestora) AS u,
             CASE WHEN count(vl_Pago) = count(*) AND count(vl_Estornado) = count(*)
                  THEN sum(vl_Pago - vl_Estornado) END AS net
      FROM l GROUP BY cd_Credor, dt_Inicio, dt_Ano),
a AS (SELECT cd_Credor, dt_Inicio, avg(m) AS md_Municipios, sum(m) AS qt_Municipios,
             avg(u) AS md_UGestoras, sum(u) AS qt_UGestoras,
             CASE WHEN count(net) = count(*) THEN avg(net) END AS md_Ganho,
             CASE WHEN count(net) = count(*) THEN sum(net) END AS vl_Ganho
      FROM y GROUP BY cd_Credor, dt_Inicio),
latest AS (SELECT nu_CPFCNPJ AS cd_Credor, max(dt_Inicio) AS dt_Inicio FROM ({CONTRACT_SPINE_SQL}) GROUP BY 1),
names AS (SELECT l.cd_Credor,
                 arg_min(l.no_Credor, (l.cd_UGestora, CAST(l.dt_Ano AS VARCHAR), l.cd_UnidOrcamentaria, l.nu_Empenho))
                     AS no_Credor
          FROM l JOIN latest USING (cd_Credor, dt_Inicio) GROUP BY l.cd_Credor)
SELECT a.cd_Credor, names.no_Credor, a.dt_Inicio, a.md_Municipios, a.qt_Municipios, a.md_UGestoras,
       a.qt_UGestoras, a.md_Ganho, a.vl_Ganho
FROM a LEFT JOIN names USING (cd_Credor)
"""


def tender_features(spark: SparkSession, root: str) -> DataFrame:
    """Prior tender participations, wins, value won and win rate of every spine pair."""
    t = tables(spark, root)
    return feature_ops.tender_features(
        contract_spine(spark, root), t.licitacao, t.participantes, t.empenhos, HISTORY_START, HISTORY_END
    )


TENDER_FEATURES_SQL = f"""
WITH s AS ({CONTRACT_SPINE_SQL}),
ten AS (SELECT * FROM licitacao WHERE dt_Ano BETWEEN {HISTORY_START} AND {HISTORY_END}),
p AS (SELECT DISTINCT s.nu_CPFCNPJ, s.dt_Inicio, ten.cd_UGestora, ten.nu_Licitacao, ten.tp_Licitacao, ten.dt_Ano
      FROM s JOIN participantes pa ON pa.nu_CPFCNPJ = s.nu_CPFCNPJ
      JOIN ten ON ten.cd_UGestora = pa.cd_UGestora AND ten.nu_Licitacao = pa.nu_Licitacao
              AND ten.tp_Licitacao = pa.tp_Licitacao
      WHERE ten.dt_Homologacao < s.dt_Inicio),
w AS (SELECT s.nu_CPFCNPJ, s.dt_Inicio, v.cd_UGestora, v.nu_Licitacao, v.tp_Licitacao, v.min_dt_Empenho,
             ten.vl_Licitacao
      FROM s JOIN ({tender_winners_sql(HISTORY_START, HISTORY_END)}) v ON v.cd_Credor = s.nu_CPFCNPJ
      JOIN ten ON ten.cd_UGestora = v.cd_UGestora AND ten.nu_Licitacao = v.nu_Licitacao
              AND ten.tp_Licitacao = v.tp_Licitacao
      WHERE v.min_dt_Empenho < s.dt_Inicio AND v.nu_Licitacao <> '000000000'),
pc AS (SELECT nu_CPFCNPJ, dt_Inicio, count(*) AS qp, count(DISTINCT dt_Ano) AS yp FROM p GROUP BY 1, 2),
wc AS (SELECT nu_CPFCNPJ, dt_Inicio, count(*) AS qw, count(DISTINCT year(min_dt_Empenho)) AS yw,
              CASE WHEN count(vl_Licitacao) = count(*) THEN sum(vl_Licitacao) ELSE 0 END AS v
       FROM w GROUP BY 1, 2),
u AS (SELECT nu_CPFCNPJ, dt_Inicio, count(*) AS n FROM (
        SELECT nu_CPFCNPJ, dt_Inicio, cd_UGestora, nu_Licitacao, tp_Licitacao FROM p
        UNION SELECT nu_CPFCNPJ, dt_Inicio, cd_UGestora, nu_Licitacao, tp_Licitacao FROM w) GROUP BY 1, 2)
SELECT pc.nu_CPFCNPJ, pc.dt_Inicio, pc.qp AS qt_LicitacoesParticipou, coalesce(wc.qw, 0) AS qt_LicitacoesVenceu,
       coalesce(wc.v, 0) AS vl_TotalLicitacoesVenceu, coalesce(wc.qw, 0) / u.n AS pr_Vitorias,
       pc.qp / pc.yp AS md_LicitacoesParticipou, wc.qw / wc.yw AS md_LicitacoesVenceu
FROM pc JOIN u USING (nu_CPFCNPJ, dt_Inicio) LEFT JOIN wc USING (nu_CPFCNPJ, dt_Inicio)
"""


def bid_features(spark: SparkSession, root: str) -> DataFrame:
    """Prior distinct item bids of every spine pair, in total and per active tender year."""
    t = tables(spark, root)
    return feature_ops.bid_features(contract_spine(spark, root), t.licitacao, t.propostas, HISTORY_START, HISTORY_END)


BID_FEATURES_SQL = f"""
WITH s AS ({CONTRACT_SPINE_SQL}),
b AS (SELECT DISTINCT s.nu_CPFCNPJ, s.dt_Inicio, p.cd_UGestora, p.nu_Licitacao, p.tp_Licitacao, p.cd_Item,
             p.cd_SubGrupoItem, l.dt_Ano
      FROM s JOIN propostas p ON p.nu_CPFCNPJ = s.nu_CPFCNPJ
      JOIN licitacao l ON l.cd_UGestora = p.cd_UGestora AND l.nu_Licitacao = p.nu_Licitacao
                      AND l.tp_Licitacao = p.tp_Licitacao
      WHERE l.dt_Ano BETWEEN {HISTORY_START} AND {HISTORY_END} AND l.dt_Homologacao < s.dt_Inicio),
y AS (SELECT nu_CPFCNPJ, dt_Inicio, dt_Ano, count(*) AS n FROM b GROUP BY 1, 2, 3),
a AS (SELECT nu_CPFCNPJ, dt_Inicio, sum(n) AS q, avg(n) AS m FROM y GROUP BY 1, 2)
SELECT s.nu_CPFCNPJ, s.dt_Inicio, coalesce(a.q, 0) AS qt_Propostas, coalesce(a.m, 0) AS md_Propostas
FROM s LEFT JOIN a USING (nu_CPFCNPJ, dt_Inicio)
"""


def contract_features(spark: SparkSession, root: str) -> DataFrame:
    """Each large 2014 contract's size against prior earnings, and the supplier's prior contracts.

    Earnings come from ``supply_features`` at the contract's signing date;
    a pair absent there earned nothing before (0), while a NULL earning stays
    NULL and makes the ratio NULL.
    """
    t = tables(spark, root)
    contracts = contracts_in_years(spark, root).withColumnRenamed("dt_Assinatura", "dt_Inicio")
    earned = supply_features(spark, root).select(
        F.col("cd_Credor").alias("nu_CPFCNPJ"), "dt_Inicio", "vl_Ganho", F.lit(True).alias("_seen")
    )
    rows = contracts.join(earned, ["nu_CPFCNPJ", "dt_Inicio"], "left").withColumn(
        "vl_Ganho", F.when(F.col("_seen"), F.col("vl_Ganho")).otherwise(F.lit(0).cast("decimal(28,2)"))
    )
    return feature_ops.contract_features(rows, t.contratos, HISTORY_START, HISTORY_END, 0)


CONTRACT_FEATURES_SQL = f"""
WITH c AS (SELECT cd_UGestora, nu_Contrato, nu_CPFCNPJ, dt_Assinatura AS dt_Inicio, vl_TotalContrato
           FROM contratos WHERE dt_Ano = 2014 AND vl_TotalContrato >= 140000),
sf AS ({SUPPLY_FEATURES_SQL}),
g AS (SELECT c.*, CASE WHEN sf.cd_Credor IS NULL THEN 0 ELSE sf.vl_Ganho END AS vl_Ganho
      FROM c LEFT JOIN sf ON sf.cd_Credor = c.nu_CPFCNPJ AND sf.dt_Inicio = c.dt_Inicio),
pairs AS (SELECT DISTINCT nu_CPFCNPJ, dt_Inicio FROM c),
h AS (SELECT DISTINCT pairs.nu_CPFCNPJ, pairs.dt_Inicio, k.dt_Ano, k.cd_UGestora, k.nu_Contrato
      FROM pairs JOIN contratos k ON k.nu_CPFCNPJ = pairs.nu_CPFCNPJ
      WHERE k.dt_Ano BETWEEN {HISTORY_START} AND {HISTORY_END} AND k.dt_Assinatura < pairs.dt_Inicio
        AND k.vl_TotalContrato >= 0),
y AS (SELECT nu_CPFCNPJ, dt_Inicio, dt_Ano, count(*) AS n FROM h GROUP BY 1, 2, 3),
a AS (SELECT nu_CPFCNPJ, dt_Inicio, sum(n) AS q, avg(n) AS m FROM y GROUP BY 1, 2)
SELECT g.cd_UGestora, g.nu_Contrato, g.nu_CPFCNPJ, g.dt_Inicio,
       CASE WHEN g.vl_TotalContrato + g.vl_Ganho <> 0
            THEN CAST(g.vl_TotalContrato AS DOUBLE) / CAST(g.vl_TotalContrato + g.vl_Ganho AS DOUBLE) END
           AS pr_ContratoTotalGanho,
       coalesce(a.m, 0) AS md_Contratos, coalesce(a.q, 0) AS qt_Contratos
FROM g LEFT JOIN a USING (nu_CPFCNPJ, dt_Inicio)
"""


def creditor_year_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per spine pair and commitment fiscal year: paid and reversed before the cut-off, each by its own date."""
    t = tables(spark, root)
    return ledger_ops.creditor_year_audit(contract_spine(spark, root), t.empenhos, t.pagamentos, t.estorno_pagamento)


CREDITOR_YEAR_AUDIT_SQL = f"""
WITH s AS (SELECT nu_CPFCNPJ AS cd_Credor, dt_Inicio FROM ({CONTRACT_SPINE_SQL})),
emp AS (SELECT s.cd_Credor, s.dt_Inicio, e.cd_UGestora, e.dt_Ano, e.cd_UnidOrcamentaria, e.nu_Empenho
        FROM s JOIN empenhos e ON e.cd_Credor = s.cd_Credor),
pay AS (SELECT emp.cd_Credor, emp.dt_Inicio, emp.dt_Ano,
               CASE WHEN count(p.vl_Pagamento) = count(*) THEN sum(p.vl_Pagamento) END AS vl_Pago
        FROM emp JOIN pagamentos p USING ({_CK}) WHERE p.dt_Pagamento < emp.dt_Inicio GROUP BY 1, 2, 3),
rev AS (SELECT emp.cd_Credor, emp.dt_Inicio, emp.dt_Ano,
               CASE WHEN count(r.vl_Estorno) = count(*) THEN sum(r.vl_Estorno) END AS vl_Estornado
        FROM emp JOIN pagamentos p USING ({_CK})
        JOIN estorno_pagamento r ON r.cd_UGestora = p.cd_UGestora AND r.dt_Ano = p.dt_Ano
         AND r.cd_UnidOrcamentaria = p.cd_UnidOrcamentaria AND r.nu_EmpenhoEstorno = p.nu_Empenho
         AND r.nu_ParcelaEstorno = p.nu_Parcela AND r.tp_Lancamento = p.tp_Lancamento
        WHERE r.dt_Estorno < emp.dt_Inicio GROUP BY 1, 2, 3)
SELECT coalesce(pay.cd_Credor, rev.cd_Credor) AS cd_Credor, coalesce(pay.dt_Inicio, rev.dt_Inicio) AS dt_Inicio,
       coalesce(pay.dt_Ano, rev.dt_Ano) AS dt_Ano, pay.vl_Pago, rev.vl_Estornado
FROM pay FULL OUTER JOIN rev USING (cd_Credor, dt_Inicio, dt_Ano)
"""


def history_before(spark: SparkSession, root: str) -> DataFrame:
    """Every spine pair with all of its supplier's earlier payments (a range join)."""
    t = tables(spark, root)
    return pointintime.history_before(
        contract_spine(spark, root), _payment_events(t), {"nu_CPFCNPJ": "cd_Credor"}, "dt_Inicio", "dt_Pagamento"
    )


_SPINE_PAYMENTS = f"""
s AS ({CONTRACT_SPINE_SQL}),
h AS (SELECT s.nu_CPFCNPJ, s.dt_Inicio, p.cd_UGestora, p.dt_Ano, p.cd_UnidOrcamentaria, p.nu_Empenho,
             p.nu_Parcela, p.tp_Lancamento, p.dt_Pagamento, p.vl_Pagamento
      FROM s JOIN empenhos e ON e.cd_Credor = s.nu_CPFCNPJ
      JOIN pagamentos p USING ({_CK})
      WHERE p.dt_Pagamento < s.dt_Inicio)
"""

HISTORY_BEFORE_SQL = f"WITH {_SPINE_PAYMENTS} SELECT * FROM h"


def totals_before(spark: SparkSession, root: str) -> DataFrame:
    """Per spine pair, the number and sum of the supplier's earlier payments."""
    t = tables(spark, root)
    return pointintime.totals_before(
        contract_spine(spark, root), _payment_events(t), {"nu_CPFCNPJ": "cd_Credor"}, "dt_Inicio", "dt_Pagamento",
        {"vl_Pago": "vl_Pagamento"}, count_name="qt_Pagamentos",
    )


TOTALS_BEFORE_SQL = f"""
WITH {_SPINE_PAYMENTS},
a AS (SELECT nu_CPFCNPJ, dt_Inicio, count(*) AS n,
             CASE WHEN count(vl_Pagamento) = count(*) THEN sum(vl_Pagamento) END AS v
      FROM h GROUP BY 1, 2)
SELECT s.nu_CPFCNPJ, s.dt_Inicio, coalesce(a.n, 0) AS qt_Pagamentos,
       CASE WHEN a.n IS NULL THEN 0 ELSE a.v END AS vl_Pago
FROM s LEFT JOIN a USING (nu_CPFCNPJ, dt_Inicio)
"""


def distinct_before(spark: SparkSession, root: str) -> DataFrame:
    """Per spine pair, distinct buying units that paid the supplier before the cut-off."""
    t = tables(spark, root)
    return pointintime.distinct_before(
        contract_spine(spark, root), _payment_events(t), {"nu_CPFCNPJ": "cd_Credor"}, "dt_Inicio", "dt_Pagamento",
        ["cd_UGestora"], period="dt_Ano",
        names=("qt_UGestorasDistintas", "qt_UGestorasAno", "md_UGestorasAno"),
    )


DISTINCT_BEFORE_SQL = f"""
WITH {_SPINE_PAYMENTS},
o AS (SELECT nu_CPFCNPJ, dt_Inicio, count(DISTINCT cd_UGestora) AS n FROM h GROUP BY 1, 2),
y AS (SELECT nu_CPFCNPJ, dt_Inicio, dt_Ano, count(DISTINCT cd_UGestora) AS n FROM h GROUP BY 1, 2, 3),
a AS (SELECT nu_CPFCNPJ, dt_Inicio, sum(n) AS q, count(*) AS years FROM y GROUP BY 1, 2)
SELECT s.nu_CPFCNPJ, s.dt_Inicio, coalesce(o.n, 0) AS qt_UGestorasDistintas, coalesce(a.q, 0) AS qt_UGestorasAno,
       a.q / a.years AS md_UGestorasAno
FROM s LEFT JOIN o USING (nu_CPFCNPJ, dt_Inicio) LEFT JOIN a USING (nu_CPFCNPJ, dt_Inicio)
"""


def feature_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Spine pairs whose supply-feature earnings disagree with the independent per-year audit."""
    return quality_ops.feature_consistency_check(
        supply_features(spark, root), creditor_year_audit(spark, root), HISTORY_START, HISTORY_END
    )


FEATURE_CONSISTENCY_CHECK_SQL = f"""
WITH sf AS ({SUPPLY_FEATURES_SQL}),
au AS ({CREDITOR_YEAR_AUDIT_SQL}),
a AS (SELECT cd_Credor, dt_Inicio, sum(coalesce(vl_Pago, 0) - coalesce(vl_Estornado, 0)) AS v
      FROM au WHERE dt_Ano BETWEEN {HISTORY_START} AND {HISTORY_END} GROUP BY 1, 2)
SELECT sf.cd_Credor, sf.dt_Inicio, sf.vl_Ganho, coalesce(a.v, 0) AS vl_Auditoria,
       coalesce(a.v, 0) - sf.vl_Ganho AS diferenca
FROM sf LEFT JOIN a USING (cd_Credor, dt_Inicio)
WHERE sf.vl_Ganho IS NOT NULL AND sf.vl_Ganho <> coalesce(a.v, 0)
"""
