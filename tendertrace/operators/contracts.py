"""Contract extracts and the contract spine."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions import to_money
from tendertrace.schemas import CLERICAL_CONTRACT_COLUMNS, TK


def _money(value) -> F.Column:
    return F.lit(Decimal(str(value))).cast("decimal(38,2)")


def contracts_in_years(
    contratos: DataFrame, y0: int = 2014, y1: int = 2014, min_value=Decimal("140000")
) -> DataFrame:
    """Contracts signed in fiscal years ``[y0, y1]`` worth at least ``min_value`` (inclusive).

    Clerical columns are dropped; repeated rows stay repeated. Any decimal
    threshold is accepted.
    """
    kept = [c for c in contratos.columns if c not in CLERICAL_CONTRACT_COLUMNS]
    return contratos.where(
        F.col("dt_Ano").between(y0, y1) & (F.col("vl_TotalContrato") >= _money(min_value))
    ).select(*kept)


def contract_totals(contratos: DataFrame, y0: int = 2014, y1: int = 2014) -> DataFrame:
    """Contracted value per tender and supplier over contracts of ``[y0, y1]`` (NULLs skipped)."""
    return (
        contratos.where(F.col("dt_Ano").between(y0, y1))
        .groupBy(*TK, "nu_CPFCNPJ")
        .agg(to_money(F.sum("vl_TotalContrato")).alias("vl_SomaContratos"))
    )


def contract_spine(
    contratos: DataFrame, y0: int = 2014, y1: int = 2014, min_value=Decimal("140000")
) -> DataFrame:
    """Distinct (supplier, contract start date) pairs that point-in-time features are computed for."""
    return (
        contracts_in_years(contratos, y0, y1, min_value)
        .where(F.col("nu_CPFCNPJ").isNotNull() & F.col("dt_Assinatura").isNotNull())
        .select("nu_CPFCNPJ", F.col("dt_Assinatura").alias("dt_Inicio"))
        .distinct()
    )
