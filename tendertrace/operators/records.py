"""Tenders as nested records, each with everything that cites it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.ledger import commitment_totals
from tendertrace.schemas import CK, NO_TENDER, TK

BID = ["cd_Item", "cd_SubGrupoItem", "nu_CPFCNPJ", "vl_Ofertado"]
CONTRACT = ["dt_Ano", "nu_Contrato", "nu_CPFCNPJ", "dt_Assinatura", "pr_Vigencia", "vl_TotalContrato"]
COMMITMENT = ["dt_Ano", "cd_UnidOrcamentaria", "nu_Empenho", "cd_Credor", "dt_Empenho", "vl_Empenho", "vl_Pago", "vl_Estornado"]


def tender_records(
    licitacao: DataFrame, participantes: DataFrame, propostas: DataFrame, contratos: DataFrame, empenhos: DataFrame,
    pagamentos: DataFrame, estorno_pagamento: DataFrame,
) -> DataFrame:
    """Every tender row with the sorted lists of its participants, bids, contracts and commitments.

    Participants and contracts are distinct; bids keep their repeats. Commitments carry what was paid and reversed on
    them, NULL if nothing was paid. Lists are ascending by their fields with NULLs first, and empty where nothing
    cites the tender. The placeholder for purchases without a tender has no record.

    All lists are gathered in one grouping by tender, so nothing multiplies and the tables are shuffled once.
    """
    paid = empenhos.join(commitment_totals(pagamentos, estorno_pagamento), CK, "left")
    of = {
        "participantes": participantes.select(*TK, F.col("nu_CPFCNPJ").alias("participantes")).where("participantes IS NOT NULL").distinct(),
        "propostas": propostas.select(*TK, F.struct(*BID).alias("propostas")),
        "contratos": contratos.select(*TK, F.struct(*CONTRACT).alias("contratos")).distinct(),
        "empenhos": paid.select(*TK, F.struct(*COMMITMENT).alias("empenhos")),
    }
    citing = None
    for rows in of.values():
        rows = rows.where(F.col("nu_Licitacao") != NO_TENDER)
        citing = rows if citing is None else citing.unionByName(rows, allowMissingColumns=True)
    lists = citing.groupBy(*TK).agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in of])
    tenders = licitacao.where(~F.col("nu_Licitacao").eqNullSafe(NO_TENDER))
    return tenders.join(lists, TK, "left").select(*licitacao.columns, *[F.coalesce(name, F.array()).alias(name) for name in of])
