"""Jobs that publish records as open data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import records
from tendertrace.plans.workspace import run_dir
from tendertrace.sources import tables


def tender_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every tender with all that cites it as JSON, one record a line, and return the published records."""
    t = tables(spark, root)
    found = records.tender_records(
        t.licitacao, t.participantes, t.propostas, t.contratos, t.empenhos, t.pagamentos, t.estorno_pagamento
    )
    path = run_dir(spark, "tender-records")
    found.write.json(path, compression="gzip")
    return spark.read.schema(found.schema).json(path)
