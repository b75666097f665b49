"""A stored commitment ledger kept current by merging batches of new payments and reversals.

Layout of a store folder:

* ``deltas``  - per merged batch, the batch's totals per instalment key,
  tagged with the attempt that wrote them, partitioned by batch id and then
  fiscal year;
* ``ledger``  - for every merge, the recomputed rows of the commitments the
  batch touched, tagged with the attempt, partitioned by fiscal year;
* ``merged``  - one marker per completed batch, written last, with the attempt
  that completed it and its place in the order of merges.

A batch whose marker exists is skipped, so replaying it changes nothing. A
merge stopped half way leaves no marker, whatever part of its files is
visible; running it again writes a new attempt, and readers use only rows of
attempts that a marker names, so nothing is lost or counted twice. One merge
runs at a time. Only the commitments a batch touches are
recomputed, and only the fiscal-year partitions of the deltas that the batch
touches are read, so a merge's cost follows the years it changes rather than
the whole history. Nothing in the store is ever deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tendertrace.functions import to_money
from tendertrace.functions.partitions import dealt
from tendertrace.operators.ledger import LEDGER_COLUMNS, reversals
from tendertrace.schemas import CK, IK, schema
from tendertrace.sources.versions import read_if_present
from tendertrace.streaming.ledger import in_fiscal_years

_MONEY = "decimal(18,2)"
_MERGED = "batch_id string, _attempt string, _seq long"


def _delta_layout() -> StructType:
    """Columns of the stored deltas, with the partition columns ``_batch`` and ``dt_Ano``."""
    return StructType(
        [schema("pagamentos")[c] for c in IK]
        + [
            StructField("_pay", DecimalType(28, 2)),
            StructField("_n", LongType()),
            StructField("_rev", DecimalType(28, 2)),
            StructField("_batch", StringType()),
            StructField("_attempt", StringType()),
        ]
    )


class LedgerStore:
    """A commitment ledger stored under ``path`` and refreshed batch by batch."""

    def __init__(self, spark: SparkSession, path: str, empenhos: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.empenhos = empenhos.select(*CK, "nu_Licitacao", "tp_Licitacao", "cd_Credor", "no_Credor")

    def _read(self, name: str, layout: StructType | str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/{name}", layout)

    def _deltas(self) -> DataFrame | None:
        # Declared types, so partition values such as batch ids stay text whatever they look like.
        return self._read("deltas", _delta_layout())

    def merged_batches(self) -> DataFrame | None:
        """The completed merges: batch, attempt and place in order."""
        return self._read("merged", _MERGED)

    def is_merged(self, batch_id: str) -> bool:
        merged = self.merged_batches()
        return merged is not None and merged.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def deltas(self, also: tuple[str, str] | None = None, years: list | None = None) -> DataFrame | None:
        """Instalment totals of every merged batch, and of the (batch, attempt) ``also``.

        ``years`` limits the read to those fiscal-year partitions.
        """
        raw = self._deltas()
        if raw is None:
            return None
        if years is not None:
            raw = raw.where(in_fiscal_years(years))
        merged = self.merged_batches()
        chosen = self.spark.createDataFrame([also] if also else [], "_batch string, _attempt string")
        if merged is not None:
            chosen = chosen.unionByName(merged.select(F.col("batch_id").alias("_batch"), "_attempt"))
        return raw.join(chosen, ["_batch", "_attempt"], "left_semi")

    def merge(self, batch_id: str, payments: DataFrame, estorno_pagamento: DataFrame) -> bool:
        """Merge one batch of payment and reversal rows; returns False when it was merged before."""
        if self.is_merged(batch_id):
            return False
        attempt = self.stage(batch_id, payments, estorno_pagamento)
        self.publish(batch_id, attempt)
        return True

    def stage(self, batch_id: str, payments: DataFrame, estorno_pagamento: DataFrame) -> str:
        """First step of a merge: append the batch's instalment totals; returns the attempt id."""
        pay = payments.select(
            *IK, F.col("vl_Pagamento").alias("_pay"), F.lit(1).alias("_n"), F.lit(None).cast(_MONEY).alias("_rev")
        )
        rev = reversals(estorno_pagamento).select(
            *IK, F.lit(None).cast(_MONEY).alias("_pay"), F.lit(0).alias("_n"), F.col("vl_Estorno").alias("_rev")
        )
        rows = payments.count() + estorno_pagamento.count()
        delta = dealt(pay.unionByName(rev), rows, *IK).groupBy(*IK).agg(
            F.sum("_pay").alias("_pay"), F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev")
        )
        attempt = uuid.uuid4().hex
        delta.select(
            "*", F.lit(batch_id).alias("_batch"), F.lit(attempt).alias("_attempt")
        ).write.mode("append").partitionBy("_batch", "dt_Ano").parquet(f"{self.path}/deltas")
        return attempt

    def publish(self, batch_id: str, attempt: str) -> None:
        """Second step of a merge: recompute the touched commitments, then mark the batch merged."""
        # The batch id is a partition value, so this reads the batch's own files only.
        written = self._deltas().where(
            (F.col("_batch") == batch_id) & (F.col("_attempt") == attempt)
        )
        # The fiscal years of one batch: a handful of values, read to prune the history of deltas.
        years = [row[0] for row in written.select("dt_Ano").distinct().collect()]
        known = self.deltas(also=(batch_id, attempt), years=years)
        rows = known.count()
        touched = dealt(written.select(*CK), rows, *CK).distinct()
        per_ik = (
            dealt(known, rows, *CK)
            .join(touched, CK, "left_semi")
            .groupBy(*IK)
            .agg(F.sum("_pay").alias("_pay"), F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"))
        )
        per_ck = (
            per_ik.where(F.col("_n") > 0)
            .groupBy(*CK)
            .agg(to_money(F.sum("_pay")).alias("vl_Pago"), to_money(F.sum("_rev")).alias("vl_Estornado"))
        )
        merged = self.merged_batches()
        last = None if merged is None else merged.agg(F.max("_seq")).first()[0]
        dealt(self.empenhos, rows, *CK).join(per_ck, CK, "inner").select(
            *LEDGER_COLUMNS, F.lit(attempt).alias("_attempt")
        ).write.mode("append").partitionBy("dt_Ano").parquet(f"{self.path}/ledger")
        self.spark.createDataFrame([(batch_id, attempt, (last or 0) + 1)], _MERGED).write.mode(
            "append"
        ).parquet(f"{self.path}/merged")

    def ledger(self) -> DataFrame:
        """The current ledger: the latest recomputed row of every commitment."""
        empty = self.empenhos.limit(0).select(
            *CK, "nu_Licitacao", "tp_Licitacao", "cd_Credor", "no_Credor",
            F.lit(None).cast("decimal(28,2)").alias("vl_Pago"),
            F.lit(None).cast("decimal(28,2)").alias("vl_Estornado"),
        )
        updates = self._read("ledger", StructType([*empty.schema, StructField("_attempt", StringType())]))
        merged = self.merged_batches()
        if updates is None or merged is None:
            return empty
        values = [c for c in LEDGER_COLUMNS if c not in CK]
        picked = dealt(updates.join(merged.select("_attempt", "_seq"), "_attempt"), updates.count(), *CK).groupBy(*CK).agg(
            F.max_by(F.struct(*values), F.col("_seq")).alias("_v")
        )
        return picked.select(*CK, *[F.col(f"_v.{v}").alias(v) for v in values])
