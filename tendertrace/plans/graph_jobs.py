"""Co-bidding jobs: supplier pairs that enter the same tenders and the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import graph
from tendertrace.sources import tables


def cobidding_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Supplier pairs sharing at least three distinct tenders, with their Jaccard index."""
    return graph.cobidding_pairs(tables(spark, root).participantes, 3)


COBIDDING_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT cd_UGestora, nu_Licitacao, tp_Licitacao, nu_CPFCNPJ FROM participantes
           WHERE nu_Licitacao <> '000000000' AND nu_CPFCNPJ IS NOT NULL),
n AS (SELECT nu_CPFCNPJ, count(*) AS k FROM i GROUP BY 1),
c AS (SELECT a.nu_CPFCNPJ AS fornecedor_a, b.nu_CPFCNPJ AS fornecedor_b, count(*) AS qt_Comuns
      FROM i a JOIN i b ON a.cd_UGestora = b.cd_UGestora AND a.nu_Licitacao = b.nu_Licitacao
                       AND a.tp_Licitacao = b.tp_Licitacao AND a.nu_CPFCNPJ < b.nu_CPFCNPJ
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT c.fornecedor_a, c.fornecedor_b, c.qt_Comuns, na.k AS qt_A, nb.k AS qt_B,
       c.qt_Comuns / (na.k + nb.k - c.qt_Comuns) AS jaccard
FROM c JOIN n na ON na.nu_CPFCNPJ = c.fornecedor_a JOIN n nb ON nb.nu_CPFCNPJ = c.fornecedor_b
"""


def cobidding_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of suppliers linked by co-bidding pairs with a Jaccard index of at least 0.5.

    The rounds are stored in the session's shared folder, which cuts the lineage between them.
    """
    return graph.cobidding_components(tables(spark, root).participantes, 3, 0.5)


def bidding_rings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more suppliers that entered at least three tenders together."""
    return graph.bidding_rings(tables(spark, root).participantes)


def cobidding_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep each supplier lies in the dense parts of the co-bidding graph, and its group there."""
    return graph.cobidding_cores(tables(spark, root).participantes)
