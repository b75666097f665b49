"""Mergeable summaries of the suppliers of each municipality and month.

A summary is a theta sketch: a bounded sample of hashed supplier ids. Summaries of any months can be merged, and
merged ones can be intersected, so questions about any range of months are answered without the payments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions import municipality
from tendertrace.schemas import CK

LOG_SIZE = 14  # of the ids that a sketch keeps; up to this many suppliers are counted exactly, more within about 1 %


def monthly_suppliers(empenhos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """One summary per municipality and month (``suppliers``) of the creditors paid in it."""
    days = pagamentos.where(F.col("dt_Pagamento").isNotNull()).select(*CK, F.trunc("dt_Pagamento", "month").alias("month"))
    return days.join(empenhos.select(*CK, "cd_Credor"), CK).groupBy(municipality().alias("municipality"), "month").agg(
        F.theta_sketch_agg("cd_Credor", LOG_SIZE).alias("suppliers")
    )


def supplier_overlap(summaries: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """For every two municipalities with suppliers in a range of months: how many each has, and how many both.

    The pairs are those of municipalities, whose number doesn't grow with the payments.
    """
    merged = summaries.where(F.col("month").between(first_month, last_month)).groupBy("municipality").agg(
        F.theta_union_agg("suppliers", LOG_SIZE).alias("suppliers")
    )
    a, b = (merged.select(F.col("municipality").alias(f"cd_Municipio{s}"), F.col("suppliers").alias(f"_{s}")) for s in "AB")
    return a.join(b, F.col("cd_MunicipioA") < F.col("cd_MunicipioB")).select(
        "cd_MunicipioA", "cd_MunicipioB", F.theta_sketch_estimate("_A").alias("qt_A"), F.theta_sketch_estimate("_B").alias("qt_B"),
        F.theta_sketch_estimate(F.theta_intersection("_A", "_B")).alias("qt_Comuns"),
    )
