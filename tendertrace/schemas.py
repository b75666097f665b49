"""Declared schemas and key columns of the procurement tables.

Codes and document numbers are text so that leading zeros survive; money is
DECIMAL(18,2); years are integers; dates are DATE.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Tender key, commitment key and instalment key.
TK = ["cd_UGestora", "nu_Licitacao", "tp_Licitacao"]
CK = ["cd_UGestora", "dt_Ano", "cd_UnidOrcamentaria", "nu_Empenho"]
IK = CK + ["nu_Parcela", "tp_Lancamento"]

# Reversals name the instalment key columns differently.
REVERSAL_KEY_RENAMES = {"nu_EmpenhoEstorno": "nu_Empenho", "nu_ParcelaEstorno": "nu_Parcela"}

# Tender number used by commitments that draw on no tender.
NO_TENDER = "000000000"

# Clerical contract columns that analyses never use.
CLERICAL_CONTRACT_COLUMNS = [
    "de_Obs", "registroCGE", "cd_SIAFI", "dt_Recebimento", "foto", "planilha", "ordemServico",
]

# Sum of DECIMAL(18,2) values, as Spark types it.
MONEY_SUM = "decimal(28,2)"

_DDL = {
    "licitacao": (
        "cd_UGestora STRING, nu_Licitacao STRING, tp_Licitacao INT, dt_Ano INT, dt_Homologacao DATE, "
        "vl_Licitacao DECIMAL(18,2), de_Objeto STRING"
    ),
    "participantes": (
        "cd_UGestora STRING, nu_Licitacao STRING, tp_Licitacao INT, dt_Ano INT, dt_MesAno STRING, "
        "nu_CPFCNPJ STRING"
    ),
    "propostas": (
        "cd_UGestora STRING, nu_Licitacao STRING, tp_Licitacao INT, cd_Item STRING, cd_SubGrupoItem STRING, "
        "nu_CPFCNPJ STRING, vl_Ofertado DECIMAL(18,2)"
    ),
    "contratos": (
        "cd_UGestora STRING, dt_Ano INT, nu_Contrato STRING, dt_Assinatura DATE, pr_Vigencia DATE, "
        "nu_CPFCNPJ STRING, nu_Licitacao STRING, tp_Licitacao INT, vl_TotalContrato DECIMAL(18,2), "
        "dt_MesAno STRING, de_Obs STRING, registroCGE STRING, cd_SIAFI STRING, dt_Recebimento STRING, "
        "foto STRING, planilha STRING, ordemServico STRING"
    ),
    "empenhos": (
        "cd_UGestora STRING, dt_Ano INT, cd_UnidOrcamentaria STRING, nu_Empenho STRING, nu_Licitacao STRING, "
        "tp_Licitacao INT, cd_Credor STRING, no_Credor STRING, dt_Empenho DATE, vl_Empenho DECIMAL(18,2), "
        "de_Historico STRING"
    ),
    "pagamentos": (
        "cd_UGestora STRING, dt_Ano INT, cd_UnidOrcamentaria STRING, nu_Empenho STRING, nu_Parcela STRING, "
        "tp_Lancamento INT, dt_Pagamento DATE, vl_Pagamento DECIMAL(18,2)"
    ),
    "estorno_pagamento": (
        "cd_UGestora STRING, dt_Ano INT, cd_UnidOrcamentaria STRING, nu_EmpenhoEstorno STRING, "
        "nu_ParcelaEstorno STRING, tp_Lancamento INT, dt_Estorno DATE, vl_Estorno DECIMAL(18,2)"
    ),
    "itens_licitacao": (
        "cd_UGestora STRING, nu_Licitacao STRING, tp_Licitacao INT, cd_Item STRING, de_Item STRING, un_Medida STRING"
    ),
    "registro_ceis": (
        "tipo_pessoa STRING, cpf_cnpj_sancionado STRING, nome_informado_orgao STRING, "
        "razao_social_receita STRING, numero_processo STRING, categoria_sancao STRING, "
        "data_inicio_sancao STRING, data_final_sancao STRING, orgao_sancionador STRING, "
        "uf_orgao_sancionador STRING"
    ),
    "registro_cnep": (
        "tipo_pessoa STRING, cpf_cnpj_sancionado STRING, nome_informado_orgao STRING, "
        "razao_social_receita STRING, numero_processo STRING, categoria_sancao STRING, "
        "data_inicio_sancao STRING, data_final_sancao STRING, orgao_sancionador STRING, "
        "uf_orgao_sancionador STRING, valor_multa STRING"
    ),
}

TABLES = tuple(_DDL)


def ddl(table: str) -> str:
    """The DDL string of a source table."""
    return _DDL[table]


def schema(table: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL(_DDL[table])
