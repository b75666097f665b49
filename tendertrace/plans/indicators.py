"""Market indicators and audit reports over the whole procurement tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import market, quality, series, sketches
from tendertrace.plans.extracts import commitment_ledger, commitment_ledger_sql, tender_winners, tender_winners_sql
from tendertrace.plans.workspace import stored
from tendertrace.sources import tables

ALL_YEARS = (2003, 2018)

_LEDGER_ALL_SQL = commitment_ledger_sql(*ALL_YEARS)
_WINNERS_ALL_SQL = tender_winners_sql(*ALL_YEARS)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return commitment_ledger(spark, root, None, None)


def municipality_year_spending(spark: SparkSession, root: str) -> DataFrame:
    """Net money paid per municipality and fiscal year, with commitment and creditor counts."""
    return market.municipality_year_spending(_ledger(spark, root))


MUNICIPALITY_YEAR_SPENDING_SQL = f"""
SELECT right(cd_UGestora, 3) AS cd_Municipio, dt_Ano, count(*) AS qt_Empenhos,
       count(DISTINCT cd_Credor) AS qt_Credores, coalesce(sum(vl_Pago), 0) AS vl_Pago,
       coalesce(sum(vl_Estornado), 0) AS vl_Estornado,
       coalesce(sum(vl_Pago), 0) - coalesce(sum(vl_Estornado), 0) AS vl_Liquido
FROM ({_LEDGER_ALL_SQL}) GROUP BY 1, 2
"""


def top_suppliers_per_municipality(spark: SparkSession, root: str) -> DataFrame:
    """The ten creditors with the highest net receipts in each municipality."""
    return market.top_suppliers_per_municipality(_ledger(spark, root), 10)


TOP_SUPPLIERS_PER_MUNICIPALITY_SQL = f"""
WITH n AS (SELECT right(cd_UGestora, 3) AS cd_Municipio, cd_Credor,
                  sum(coalesce(vl_Pago, 0) - coalesce(vl_Estornado, 0)) AS vl_Liquido
           FROM ({_LEDGER_ALL_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cd_Municipio ORDER BY vl_Liquido DESC, cd_Credor) AS posicao FROM n)
SELECT cd_Municipio, CAST(posicao AS INTEGER) AS posicao, cd_Credor, vl_Liquido FROM r WHERE posicao <= 10
"""


def unit_supplier_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl index and largest supplier share of each buying unit's yearly payments."""
    t = tables(spark, root)
    return market.unit_supplier_concentration(t.empenhos, t.pagamentos)


UNIT_SUPPLIER_CONCENTRATION_SQL = """
WITH s AS (SELECT p.cd_UGestora, p.dt_Ano, e.cd_Credor, sum(p.vl_Pagamento) AS v
           FROM pagamentos p JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
           WHERE p.vl_Pagamento > 0 GROUP BY 1, 2, 3),
t AS (SELECT cd_UGestora, dt_Ano, sum(v) AS total FROM s GROUP BY 1, 2)
SELECT cd_UGestora, dt_Ano, count(*) AS qt_Fornecedores, any_value(total) AS vl_Total,
       sum((CAST(v AS DOUBLE) / CAST(total AS DOUBLE)) ^ 2) AS hhi,
       max(CAST(v AS DOUBLE) / CAST(total AS DOUBLE)) AS pr_Maior
FROM s JOIN t USING (cd_UGestora, dt_Ano) WHERE total > 0 GROUP BY 1, 2
"""


def single_bidder_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Tenders entered by exactly one distinct supplier."""
    t = tables(spark, root)
    return market.single_bidder_tenders(t.licitacao, t.participantes)


SINGLE_BIDDER_TENDERS_SQL = """
WITH p AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, min(nu_CPFCNPJ) AS nu_CPFCNPJ
           FROM participantes GROUP BY 1, 2, 3 HAVING count(DISTINCT nu_CPFCNPJ) = 1)
SELECT l.cd_UGestora, l.nu_Licitacao, l.tp_Licitacao, l.dt_Ano, l.vl_Licitacao, p.nu_CPFCNPJ
FROM licitacao l JOIN p USING (cd_UGestora, nu_Licitacao, tp_Licitacao)
WHERE l.nu_Licitacao <> '000000000'
"""


def bid_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per tender item and lot: bids, distinct suppliers and the spread of prices."""
    return market.bid_price_spread(tables(spark, root).propostas)


BID_PRICE_SPREAD_SQL = """
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem, count(*) AS qt_Lances,
       count(DISTINCT nu_CPFCNPJ) AS qt_Fornecedores, min(vl_Ofertado) AS vl_Min, max(vl_Ofertado) AS vl_Max,
       CASE WHEN min(vl_Ofertado) <> 0
            THEN CAST(max(vl_Ofertado) - min(vl_Ofertado) AS DOUBLE) / CAST(min(vl_Ofertado) AS DOUBLE) END
           AS pr_Spread
FROM propostas GROUP BY 1, 2, 3, 4, 5
"""


def winner_bid_rank(spark: SparkSession, root: str) -> DataFrame:
    """How each inferred winner's item bids ranked against the competing bids."""
    t = tables(spark, root)
    return market.winner_bid_rank(tender_winners(spark, root, *ALL_YEARS), t.propostas)


WINNER_BID_RANK_SQL = f"""
WITH lo AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem, nu_CPFCNPJ,
                   min(vl_Ofertado) AS m
            FROM propostas WHERE vl_Ofertado IS NOT NULL GROUP BY ALL),
w AS ({_WINNERS_ALL_SQL}),
mine AS (SELECT lo.* FROM lo JOIN w ON w.cd_UGestora = lo.cd_UGestora AND w.nu_Licitacao = lo.nu_Licitacao
                                  AND w.tp_Licitacao = lo.tp_Licitacao AND w.cd_Credor = lo.nu_CPFCNPJ),
ranked AS (SELECT mine.*, 1 + (SELECT count(*) FROM lo o
                               WHERE o.cd_UGestora = mine.cd_UGestora AND o.nu_Licitacao = mine.nu_Licitacao
                                 AND o.tp_Licitacao = mine.tp_Licitacao AND o.cd_Item = mine.cd_Item
                                 AND o.cd_SubGrupoItem IS NOT DISTINCT FROM mine.cd_SubGrupoItem
                                 AND o.nu_CPFCNPJ <> mine.nu_CPFCNPJ AND o.m < mine.m) AS posicao
           FROM mine)
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, nu_CPFCNPJ AS cd_Credor, count(*) AS qt_Itens,
       count(*) FILTER (WHERE posicao = 1) AS qt_Primeiro,
       count(*) FILTER (WHERE posicao = 1) / count(*) AS pr_Primeiro
FROM ranked GROUP BY 1, 2, 3, 4
"""


def supplier_canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned display name per creditor."""
    return market.supplier_canonical_names(tables(spark, root).empenhos)


SUPPLIER_CANONICAL_NAMES_SQL = r"""
WITH n AS (SELECT cd_Credor, upper(regexp_replace(regexp_replace(no_Credor, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                  AS nome, count(*) AS c
           FROM empenhos WHERE no_Credor IS NOT NULL GROUP BY 1, 2),
best AS (SELECT cd_Credor, arg_min(nome, (-c, nome)) AS no_Canonico FROM n GROUP BY 1),
g AS (SELECT cd_Credor, count(DISTINCT no_Credor) AS qt_Grafias FROM empenhos GROUP BY 1)
SELECT g.cd_Credor, best.no_Canonico, g.qt_Grafias FROM g LEFT JOIN best USING (cd_Credor)
"""


def tender_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from tender approval to its first commitment, per buying unit and tender year."""
    t = tables(spark, root)
    return market.tender_cycle_time(t.licitacao, t.empenhos)


TENDER_CYCLE_TIME_SQL = """
WITH f AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, min(dt_Empenho) AS d
           FROM empenhos WHERE dt_Empenho IS NOT NULL GROUP BY 1, 2, 3),
x AS (SELECT l.cd_UGestora, l.dt_Ano, date_diff('day', l.dt_Homologacao, f.d) AS dias
      FROM licitacao l JOIN f USING (cd_UGestora, nu_Licitacao, tp_Licitacao) WHERE l.dt_Homologacao IS NOT NULL)
SELECT cd_UGestora, dt_Ano, count(*) AS qt_Licitacoes, avg(dias) AS md_Dias, CAST(max(dias) AS INTEGER) AS max_Dias
FROM x GROUP BY 1, 2
"""


def approx_suppliers_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct creditors per buying unit and fiscal year (HyperLogLog++)."""
    return market.approx_suppliers_per_unit(tables(spark, root).empenhos)


def contract_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of contract value per signing year."""
    return market.contract_value_quantiles(tables(spark, root).contratos)


def contract_sample_by_year(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible stratified sample of about 1% of each signing year's contracts."""
    return market.contract_sample_by_year(tables(spark, root).contratos)


def monthly_spending_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Paid amounts by municipality, year and month with subtotals and a grand total."""
    return market.monthly_spending_rollup(tables(spark, root).pagamentos)


MONTHLY_SPENDING_ROLLUP_SQL = """
WITH p AS (SELECT right(cd_UGestora, 3) AS m, CAST(year(dt_Pagamento) AS INTEGER) AS a,
                  CAST(month(dt_Pagamento) AS INTEGER) AS mo, vl_Pagamento
           FROM pagamentos WHERE dt_Pagamento IS NOT NULL)
SELECT m AS cd_Municipio, a AS ano, mo AS mes, 0 AS nivel, count(*) AS qt_Pagamentos,
       coalesce(sum(vl_Pagamento), 0) AS vl_Pago FROM p GROUP BY 1, 2, 3
UNION ALL SELECT m, a, NULL, 1, count(*), coalesce(sum(vl_Pagamento), 0) FROM p GROUP BY 1, 2
UNION ALL SELECT m, NULL, NULL, 2, count(*), coalesce(sum(vl_Pagamento), 0) FROM p GROUP BY 1
UNION ALL SELECT NULL, NULL, NULL, 3, count(*), coalesce(sum(vl_Pagamento), 0) FROM p
"""


def supplier_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and year: participations, bids, wins, contracts and net receipts."""
    t = tables(spark, root)
    return market.supplier_year_activity(
        t.licitacao, t.participantes, t.propostas, t.contratos,
        tender_winners(spark, root, *ALL_YEARS), _ledger(spark, root),
    )


SUPPLIER_YEAR_ACTIVITY_SQL = f"""
WITH pa AS (SELECT nu_CPFCNPJ, dt_Ano AS ano, count(*) AS n FROM (
              SELECT DISTINCT cd_UGestora, nu_Licitacao, tp_Licitacao, dt_Ano, nu_CPFCNPJ FROM participantes)
            GROUP BY 1, 2),
bi AS (SELECT p.nu_CPFCNPJ, l.dt_Ano AS ano, count(*) AS n
       FROM propostas p JOIN licitacao l USING (cd_UGestora, nu_Licitacao, tp_Licitacao) GROUP BY 1, 2),
wi AS (SELECT cd_Credor AS nu_CPFCNPJ, CAST(year(min_dt_Empenho) AS INTEGER) AS ano, count(*) AS n
       FROM ({_WINNERS_ALL_SQL}) WHERE nu_Licitacao <> '000000000' AND min_dt_Empenho IS NOT NULL GROUP BY 1, 2),
co AS (SELECT nu_CPFCNPJ, dt_Ano AS ano, count(*) AS n FROM contratos GROUP BY 1, 2),
mo AS (SELECT cd_Credor AS nu_CPFCNPJ, dt_Ano AS ano, coalesce(sum(vl_Pago - coalesce(vl_Estornado, 0)), 0) AS v
       FROM ({_LEDGER_ALL_SQL}) GROUP BY 1, 2),
k AS (SELECT nu_CPFCNPJ, ano FROM pa UNION SELECT nu_CPFCNPJ, ano FROM bi UNION SELECT nu_CPFCNPJ, ano FROM wi
      UNION SELECT nu_CPFCNPJ, ano FROM co UNION SELECT nu_CPFCNPJ, ano FROM mo)
SELECT k.nu_CPFCNPJ, k.ano, coalesce(pa.n, 0) AS qt_Participacoes, coalesce(bi.n, 0) AS qt_Lances,
       coalesce(wi.n, 0) AS qt_Vitorias, coalesce(co.n, 0) AS qt_Contratos, coalesce(mo.v, 0) AS vl_Liquido
FROM k LEFT JOIN pa USING (nu_CPFCNPJ, ano) LEFT JOIN bi USING (nu_CPFCNPJ, ano)
LEFT JOIN wi USING (nu_CPFCNPJ, ano) LEFT JOIN co USING (nu_CPFCNPJ, ano) LEFT JOIN mo USING (nu_CPFCNPJ, ano)
WHERE k.ano IS NOT NULL
"""


def outlier_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bids priced above three times the lower median of their item's prices."""
    return market.outlier_bids(tables(spark, root).propostas)


OUTLIER_BIDS_SQL = """
WITH pr AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem, vl_Ofertado,
                   row_number() OVER w AS rn, count(*) OVER (PARTITION BY cd_UGestora, nu_Licitacao, tp_Licitacao,
                                                             cd_Item, cd_SubGrupoItem) AS n
            FROM propostas WHERE vl_Ofertado IS NOT NULL
            WINDOW w AS (PARTITION BY cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem
                         ORDER BY vl_Ofertado)),
md AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem, vl_Ofertado AS vl_Mediana
       FROM pr WHERE n >= 3 AND rn = CAST(ceil(n / 2.0) AS BIGINT) AND vl_Ofertado <> 0)
SELECT p.cd_UGestora, p.nu_Licitacao, p.tp_Licitacao, p.cd_Item, p.cd_SubGrupoItem, p.nu_CPFCNPJ, p.vl_Ofertado,
       md.vl_Mediana, CAST(p.vl_Ofertado AS DOUBLE) / CAST(md.vl_Mediana AS DOUBLE) AS razao
FROM propostas p JOIN md ON md.cd_UGestora = p.cd_UGestora AND md.nu_Licitacao = p.nu_Licitacao
  AND md.tp_Licitacao = p.tp_Licitacao AND md.cd_Item = p.cd_Item
  AND md.cd_SubGrupoItem IS NOT DISTINCT FROM p.cd_SubGrupoItem
WHERE p.vl_Ofertado > 3 * md.vl_Mediana
"""


def supplier_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The first dated appearance of each supplier and the source it was seen in."""
    t = tables(spark, root)
    return market.supplier_first_seen(t.licitacao, t.participantes, t.empenhos, t.contratos)


SUPPLIER_FIRST_SEEN_SQL = """
WITH a AS (
    SELECT p.nu_CPFCNPJ, l.dt_Homologacao AS d, 0 AS o
    FROM participantes p JOIN licitacao l USING (cd_UGestora, nu_Licitacao, tp_Licitacao)
    WHERE l.dt_Homologacao IS NOT NULL
    UNION ALL SELECT cd_Credor, dt_Empenho, 1 FROM empenhos WHERE dt_Empenho IS NOT NULL
    UNION ALL SELECT nu_CPFCNPJ, dt_Assinatura, 2 FROM contratos WHERE dt_Assinatura IS NOT NULL),
f AS (SELECT nu_CPFCNPJ, min({'d': d, 'o': o}) AS x FROM a WHERE nu_CPFCNPJ IS NOT NULL GROUP BY 1)
SELECT nu_CPFCNPJ, x.d AS dt_Primeira, ['participacao', 'empenho', 'contrato'][x.o + 1] AS origem FROM f
"""


def key_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys, surplus repeated rows and orphans of each source table."""
    t = tables(spark, root)
    return quality.key_integrity_report(
        t.licitacao, t.participantes, t.propostas, t.contratos, t.empenhos, t.pagamentos, t.estorno_pagamento
    )


def _unkeyed_report(table: str, key: str, parent: str, join: str, exclude_placeholder: bool) -> str:
    placeholder = "AND (c.nu_Licitacao IS NULL OR c.nu_Licitacao <> '000000000')" if exclude_placeholder else ""
    return f"""
SELECT '{table}' AS tabela, (SELECT count(*) FROM {table}) AS qt_Linhas,
       (SELECT count(*) FROM {table} WHERE {key}) AS qt_ChaveNula,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS qt_Repetidas,
       (SELECT count(*) FROM {table} c WHERE NOT EXISTS (SELECT 1 FROM {parent} q WHERE {join}) {placeholder})
           AS qt_SemPai"""


def _keyed_report(table: str, cols: str, nulls: str, orphans: str) -> str:
    return f"""
SELECT '{table}' AS tabela, (SELECT count(*) FROM {table}) AS qt_Linhas,
       (SELECT count(*) FROM {table} WHERE {nulls}) AS qt_ChaveNula,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE NOT ({nulls})))
           AS qt_Repetidas,
       {orphans} AS qt_SemPai"""


_TK_JOIN = "q.cd_UGestora = c.cd_UGestora AND q.nu_Licitacao = c.nu_Licitacao AND q.tp_Licitacao = c.tp_Licitacao"
_TK_NULL = "cd_UGestora IS NULL OR nu_Licitacao IS NULL OR tp_Licitacao IS NULL"
_CK_NULL = "cd_UGestora IS NULL OR dt_Ano IS NULL OR cd_UnidOrcamentaria IS NULL OR nu_Empenho IS NULL"
_CK_JOIN = ("q.cd_UGestora = c.cd_UGestora AND q.dt_Ano = c.dt_Ano AND q.cd_UnidOrcamentaria = c.cd_UnidOrcamentaria"
            " AND q.nu_Empenho = c.nu_Empenho")

KEY_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _keyed_report("licitacao", "cd_UGestora, nu_Licitacao, tp_Licitacao", _TK_NULL, "0"),
    _unkeyed_report("participantes", _TK_NULL, "licitacao", _TK_JOIN, True),
    _unkeyed_report("propostas", _TK_NULL, "licitacao", _TK_JOIN, True),
    _unkeyed_report("contratos", _TK_NULL, "licitacao", _TK_JOIN, True),
    _keyed_report(
        "empenhos", "cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho", _CK_NULL,
        f"(SELECT count(*) FROM empenhos c WHERE NOT EXISTS (SELECT 1 FROM licitacao q WHERE {_TK_JOIN})"
        " AND (c.nu_Licitacao IS NULL OR c.nu_Licitacao <> '000000000'))",
    ),
    _keyed_report(
        "pagamentos", "cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho, nu_Parcela, tp_Lancamento",
        f"{_CK_NULL} OR nu_Parcela IS NULL OR tp_Lancamento IS NULL",
        f"(SELECT count(*) FROM pagamentos c WHERE NOT EXISTS (SELECT 1 FROM empenhos q WHERE {_CK_JOIN}))",
    ),
    _unkeyed_report(
        "estorno_pagamento",
        "cd_UGestora IS NULL OR dt_Ano IS NULL OR cd_UnidOrcamentaria IS NULL OR nu_EmpenhoEstorno IS NULL"
        " OR nu_ParcelaEstorno IS NULL OR tp_Lancamento IS NULL",
        "pagamentos",
        "q.cd_UGestora = c.cd_UGestora AND q.dt_Ano = c.dt_Ano AND q.cd_UnidOrcamentaria = c.cd_UnidOrcamentaria"
        " AND q.nu_Empenho = c.nu_EmpenhoEstorno AND q.nu_Parcela = c.nu_ParcelaEstorno"
        " AND q.tp_Lancamento = c.tp_Lancamento",
        False,
    ),
])


def orphan_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Reversals that point to no paid instalment."""
    t = tables(spark, root)
    return quality.orphan_reversals(t.pagamentos, t.estorno_pagamento)


ORPHAN_REVERSALS_SQL = """
SELECT r.* FROM estorno_pagamento r WHERE NOT EXISTS (
    SELECT 1 FROM pagamentos p WHERE p.cd_UGestora = r.cd_UGestora AND p.dt_Ano = r.dt_Ano
      AND p.cd_UnidOrcamentaria = r.cd_UnidOrcamentaria AND p.nu_Empenho = r.nu_EmpenhoEstorno
      AND p.nu_Parcela = r.nu_ParcelaEstorno AND p.tp_Lancamento = r.tp_Lancamento)
"""


def reversal_before_payment(spark: SparkSession, root: str) -> DataFrame:
    """Reversals dated before the payment they reverse."""
    t = tables(spark, root)
    return quality.reversal_before_payment(t.pagamentos, t.estorno_pagamento)


REVERSAL_BEFORE_PAYMENT_SQL = """
SELECT p.cd_UGestora, p.dt_Ano, p.cd_UnidOrcamentaria, p.nu_Empenho, p.nu_Parcela, p.tp_Lancamento,
       p.dt_Pagamento, r.dt_Estorno, r.vl_Estorno, CAST(date_diff('day', r.dt_Estorno, p.dt_Pagamento) AS INTEGER) AS dias
FROM estorno_pagamento r JOIN pagamentos p ON p.cd_UGestora = r.cd_UGestora AND p.dt_Ano = r.dt_Ano
  AND p.cd_UnidOrcamentaria = r.cd_UnidOrcamentaria AND p.nu_Empenho = r.nu_EmpenhoEstorno
  AND p.nu_Parcela = r.nu_ParcelaEstorno AND p.tp_Lancamento = r.tp_Lancamento
WHERE r.dt_Estorno < p.dt_Pagamento
"""


def repeated_participations(spark: SparkSession, root: str) -> DataFrame:
    """Participation rows that occur more than once."""
    return quality.repeated_participations(tables(spark, root).participantes)


REPEATED_PARTICIPATIONS_SQL = """
SELECT *, count(*) AS qt_Ocorrencias FROM participantes GROUP BY ALL HAVING count(*) >= 2
"""


def repeated_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bid keys on which one supplier has several rows, with their price range."""
    return quality.repeated_bids(tables(spark, root).propostas)


REPEATED_BIDS_SQL = """
SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, cd_Item, cd_SubGrupoItem, nu_CPFCNPJ, count(*) AS qt_Lances,
       min(vl_Ofertado) AS vl_Min, max(vl_Ofertado) AS vl_Max
FROM propostas GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 2
"""


def commitments_without_tender(spark: SparkSession, root: str) -> DataFrame:
    """Commitments citing a tender that the tender table lacks."""
    t = tables(spark, root)
    return quality.commitments_without_tender(t.licitacao, t.empenhos)


COMMITMENTS_WITHOUT_TENDER_SQL = """
SELECT cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho, nu_Licitacao, tp_Licitacao, cd_Credor
FROM empenhos e WHERE e.nu_Licitacao <> '000000000' AND NOT EXISTS (
    SELECT 1 FROM licitacao l WHERE l.cd_UGestora = e.cd_UGestora AND l.nu_Licitacao = e.nu_Licitacao
      AND l.tp_Licitacao = e.tp_Licitacao)
"""


def winners_without_participation(spark: SparkSession, root: str) -> DataFrame:
    """Inferred tender winners that never entered the tender as participants."""
    t = tables(spark, root)
    return quality.winners_without_participation(tender_winners(spark, root, *ALL_YEARS), t.participantes)


WINNERS_WITHOUT_PARTICIPATION_SQL = f"""
SELECT w.* FROM ({_WINNERS_ALL_SQL}) w
WHERE w.nu_Licitacao <> '000000000' AND NOT EXISTS (
    SELECT 1 FROM participantes p WHERE p.cd_UGestora = w.cd_UGestora AND p.nu_Licitacao = w.nu_Licitacao
      AND p.tp_Licitacao = w.tp_Licitacao AND p.nu_CPFCNPJ = w.cd_Credor)
"""


def overpaid_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Commitments whose net payments exceed the committed amount."""
    return quality.overpaid_commitments(_ledger(spark, root), tables(spark, root).empenhos)


OVERPAID_COMMITMENTS_SQL = f"""
WITH l AS ({_LEDGER_ALL_SQL})
SELECT l.cd_UGestora, l.dt_Ano, l.cd_UnidOrcamentaria, l.nu_Empenho, l.cd_Credor, e.vl_Empenho,
       l.vl_Pago - coalesce(l.vl_Estornado, 0) AS vl_Liquido,
       l.vl_Pago - coalesce(l.vl_Estornado, 0) - e.vl_Empenho AS excesso
FROM l JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
WHERE l.vl_Pago IS NOT NULL AND l.vl_Pago - coalesce(l.vl_Estornado, 0) > e.vl_Empenho
"""


def late_fiscal_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year, payments made after the year ended."""
    return quality.late_fiscal_payments(tables(spark, root).pagamentos)


LATE_FISCAL_PAYMENTS_SQL = """
SELECT dt_Ano, count(*) AS qt_Pagamentos, count(*) FILTER (WHERE year(dt_Pagamento) > dt_Ano) AS qt_Tardios,
       coalesce(sum(vl_Pagamento) FILTER (WHERE year(dt_Pagamento) > dt_Ano), 0) AS vl_Tardios,
       count(*) FILTER (WHERE year(dt_Pagamento) > dt_Ano) / count(*) AS pr_Tardios
FROM pagamentos WHERE dt_Pagamento IS NOT NULL GROUP BY 1
"""


def reused_contract_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Contract numbers a buying unit used in more than one fiscal year."""
    return quality.reused_contract_numbers(tables(spark, root).contratos)


REUSED_CONTRACT_NUMBERS_SQL = """
SELECT cd_UGestora, nu_Contrato, count(DISTINCT dt_Ano) AS qt_Anos, count(DISTINCT nu_CPFCNPJ) AS qt_Fornecedores
FROM contratos GROUP BY 1, 2 HAVING count(DISTINCT dt_Ano) >= 2
"""


def contract_term_overruns(spark: SparkSession, root: str) -> DataFrame:
    """Payments to a supplier on a tender after the end of term of all its contracts there."""
    t = tables(spark, root)
    return market.contract_term_overruns(t.contratos, t.empenhos, t.pagamentos)


CONTRACT_TERM_OVERRUNS_SQL = """
WITH terms AS (SELECT cd_UGestora, nu_Licitacao, tp_Licitacao, nu_CPFCNPJ AS cd_Credor, max(pr_Vigencia) AS fim
               FROM contratos WHERE nu_Licitacao <> '000000000' GROUP BY 1, 2, 3, 4
               HAVING count(pr_Vigencia) = count(*)),
paid AS (SELECT e.cd_UGestora, e.nu_Licitacao, e.tp_Licitacao, e.cd_Credor, p.dt_Pagamento, p.vl_Pagamento
         FROM pagamentos p JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
         WHERE p.dt_Pagamento IS NOT NULL)
SELECT t.cd_UGestora, t.nu_Licitacao, t.tp_Licitacao, t.cd_Credor, t.fim AS dt_FimVigencia,
       count(*) AS qt_PagamentosApos, sum(p.vl_Pagamento) AS vl_PagoApos, max(p.dt_Pagamento) AS dt_UltimoPagamento
FROM terms t JOIN paid p ON p.cd_UGestora = t.cd_UGestora AND p.nu_Licitacao = t.nu_Licitacao
  AND p.tp_Licitacao = t.tp_Licitacao AND p.cd_Credor = t.cd_Credor
WHERE p.dt_Pagamento > t.fim GROUP BY 1, 2, 3, 4, 5
"""


def unit_supplier_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Per buying unit and year, suppliers paid, new suppliers and the share paid to returning ones."""
    t = tables(spark, root)
    return market.unit_supplier_loyalty(t.empenhos, t.pagamentos)


UNIT_SUPPLIER_LOYALTY_SQL = """
WITH s AS (SELECT p.cd_UGestora, p.dt_Ano, e.cd_Credor, sum(p.vl_Pagamento) AS v
           FROM pagamentos p JOIN empenhos e USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
           WHERE p.vl_Pagamento > 0 GROUP BY 1, 2, 3),
f AS (SELECT cd_UGestora, cd_Credor, min(dt_Ano) AS first FROM s GROUP BY 1, 2)
SELECT s.cd_UGestora, s.dt_Ano, count(*) AS qt_Fornecedores, count(*) FILTER (WHERE f.first = s.dt_Ano) AS qt_Novos,
       sum(s.v) AS vl_Total,
       CAST(coalesce(sum(s.v) FILTER (WHERE f.first < s.dt_Ano), 0) AS DOUBLE) / CAST(sum(s.v) AS DOUBLE)
           AS pr_Recorrentes
FROM s JOIN f USING (cd_UGestora, cd_Credor) GROUP BY 1, 2
"""


def spending_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a buying unit's level of spending changed."""
    return series.spending_breaks(tables(spark, root).pagamentos)


def supplier_overlap_sketches(
    spark: SparkSession, root: str, first_month: date = date(2014, 1, 1), last_month: date = date(2014, 12, 1)
) -> DataFrame:
    """How many suppliers any two municipalities share in a range of months, from stored monthly summaries."""
    t = tables(spark, root)
    summaries = stored(sketches.monthly_suppliers(t.empenhos, t.pagamentos), "monthly-suppliers")
    return sketches.supplier_overlap(summaries, first_month, last_month)


SUPPLIER_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT right(cd_UGestora, 3) AS m, cd_Credor
           FROM pagamentos JOIN empenhos USING (cd_UGestora, dt_Ano, cd_UnidOrcamentaria, nu_Empenho)
           WHERE dt_Pagamento BETWEEN '2014-01-01' AND '2014-12-31'),
n AS (SELECT m, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT a.m AS a, b.m AS b, count(*) AS n FROM s a JOIN s b ON a.cd_Credor = b.cd_Credor AND a.m < b.m GROUP BY 1, 2)
SELECT a.m AS cd_MunicipioA, b.m AS cd_MunicipioB, a.n AS qt_A, b.n AS qt_B, coalesce(c.n, 0) AS qt_Comuns
FROM n a JOIN n b ON a.m < b.m LEFT JOIN c ON c.a = a.m AND c.b = b.m
"""
