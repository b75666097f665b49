"""Structured Streaming versions of the commitment ledger and of daily supplier receipts.

Payments and reversals arrive as files in any order, including late rows of
old fiscal years, so no watermark is used: a late row must still change its
commitment. Streaming state is the per-instalment (or per supplier-day)
running total, kept by Spark's state store and made durable by the query's
checkpoint, so a restarted query resumes from its last committed batch.

Each micro-batch emits the keys it changed with their *full* totals (update
mode). ``foreachBatch`` appends them to an update log partitioned by batch and,
for the ledger, by fiscal year; the current table is the latest row per key.
A batch reads back only the log partitions of the fiscal years it touched. A
batch replayed after a failure appends rows identical to the ones it appended
before, so replay can never double count.

A trigger takes at most ``max_files`` new files of each source, which bounds a
micro-batch however much history has piled up. ``compact`` reduces the logs to
one row per key from time to time, so reads do not grow with every batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.functions import to_money
from tendertrace.operators.ledger import LEDGER_COLUMNS, reversals
from tendertrace.schemas import CK, IK, MONEY_SUM, schema
from tendertrace.sources.versions import complete_version, latest_version, read_if_present

_MONEY = "decimal(18,2)"
MAX_FILES = 1000  # new files of a source that one trigger takes


@dataclass(frozen=True)
class UpdateLog:
    """An append-only log of a stream: full rows of the keys that each batch changed."""

    name: str
    keys: dict[str, str]  # column names and their types
    values: dict[str, str]
    by_year: bool = False

    @property
    def layout(self) -> str:
        """The columns of the log as DDL."""
        columns = {**self.keys, **self.values, "_batch": "long"}
        return ", ".join(f"{name} {kind}" for name, kind in columns.items())

    def append(self, rows: DataFrame, work_dir: str, batch_id: int) -> None:
        """Add the rows of one batch."""
        folders = ["_batch", *(["dt_Ano"] if self.by_year else [])]
        tagged = rows.withColumn("_batch", F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(*folders).parquet(f"{work_dir}/{self.name}")

    def updates(self, spark: SparkSession, work_dir: str) -> DataFrame:
        """All rows that can still be the latest of their key: the compacted ones and those of later batches."""
        rows = read_if_present(spark, f"{work_dir}/{self.name}", self.layout)
        if rows is None:
            return spark.createDataFrame([], self.layout)
        compacted = latest_version(spark, self._compacted(work_dir))
        if compacted is None:
            return rows
        folder, last_batch = compacted
        earlier = spark.read.schema(self.layout).parquet(folder)
        return rows.where(F.col("_batch") > last_batch).unionByName(earlier)

    def latest(self, updates: DataFrame) -> DataFrame:
        """The row of the highest batch per key."""
        picked = updates.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values, "_batch"), "_batch").alias("_v"))
        return picked.select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, work_dir: str) -> None:
        """Write the latest row of every key, of all batches but the last, which may be incomplete after a stop."""
        updates = self.updates(spark, work_dir)
        newest = updates.agg(F.max("_batch")).first()[0]
        if not newest:
            return
        version = uuid.uuid4().hex
        rows = self.latest(updates.where(F.col("_batch") < newest))
        rows = rows.sortWithinPartitions("dt_Ano") if self.by_year else rows
        rows.write.partitionBy(*(["dt_Ano"] if self.by_year else [])).parquet(f"{self._compacted(work_dir)}/{version}")
        complete_version(spark, self._compacted(work_dir), version, newest - 1)

    def _compacted(self, work_dir: str) -> str:
        return f"{work_dir}/{self.name}-compacted"


_COMMITMENT = {"cd_UGestora": "string", "dt_Ano": "int", "cd_UnidOrcamentaria": "string", "nu_Empenho": "string"}
INSTALMENTS = UpdateLog(
    "instalments",
    keys={**_COMMITMENT, "nu_Parcela": "string", "tp_Lancamento": "int"},
    values={"_pay": MONEY_SUM, "_n": "long", "_rev": MONEY_SUM},
    by_year=True,
)
LEDGER = UpdateLog(
    "ledger",
    keys=_COMMITMENT,
    values={
        "nu_Licitacao": "string", "tp_Licitacao": "int", "cd_Credor": "string", "no_Credor": "string",
        "vl_Pago": MONEY_SUM, "vl_Estornado": MONEY_SUM,
    },
    by_year=True,
)
DAILY = UpdateLog(
    "daily",
    keys={"cd_Credor": "string", "dt_Pagamento": "date"},
    values={"qt_Pagamentos": "long", "vl_Pago": MONEY_SUM},
)


def compact(spark: SparkSession, work_dir: str) -> None:
    """Compact every log of a stream's folder. Run it while the stream is stopped.

    Files of compacted batches are no longer read, and may be removed by hand.
    """
    for log in (INSTALMENTS, LEDGER, DAILY):
        log.compact(spark, work_dir)


def in_fiscal_years(years: list) -> F.Column:
    """Rows of the listed fiscal years (a NULL in the list keeps rows without a year)."""
    wanted = F.col("dt_Ano").isin([y for y in years if y is not None])
    return wanted | F.col("dt_Ano").isNull() if None in years else wanted


def arrivals(spark: SparkSession, table: str, source: str, max_files: int) -> DataFrame:
    """A table read as a stream of the files that land in a folder or match a glob."""
    return spark.readStream.schema(schema(table)).option("maxFilesPerTrigger", max_files).parquet(source)


def instalment_stream(spark: SparkSession, payments_source: str, reversals_source: str, max_files: int) -> DataFrame:
    """Running totals per instalment key over the payment and reversal streams.

    ``*_source`` are folders or globs where new Parquet files of the tables land.
    """
    pay = arrivals(spark, "pagamentos", payments_source, max_files).select(
        *IK, F.col("vl_Pagamento").alias("_pay"), F.lit(1).alias("_n"), F.lit(None).cast(_MONEY).alias("_rev")
    )
    rev_raw = arrivals(spark, "estorno_pagamento", reversals_source, max_files)
    rev = reversals(rev_raw).select(
        *IK, F.lit(None).cast(_MONEY).alias("_pay"), F.lit(0).alias("_n"), F.col("vl_Estorno").alias("_rev")
    )
    return pay.unionByName(rev).groupBy(*IK).agg(
        F.sum("_pay").alias("_pay"), F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev")
    )


def ledger_from_instalments(instalments: DataFrame, empenhos: DataFrame) -> DataFrame:
    """Ledger rows from current instalment totals: only paid instalments count, reversals of others are ignored."""
    per_ck = (
        instalments.where(F.col("_n") > 0)
        .groupBy(*CK)
        .agg(to_money(F.sum("_pay")).alias("vl_Pago"), to_money(F.sum("_rev")).alias("vl_Estornado"))
    )
    return empenhos.join(per_ck, CK, "inner").select(*LEDGER_COLUMNS)


def run_commitment_ledger_stream(
    spark: SparkSession,
    payments_source: str,
    reversals_source: str,
    empenhos: DataFrame,
    work_dir: str,
    available_now: bool = True,
    max_files: int = MAX_FILES,
):
    """Start the ledger stream; returns the running query.

    For every micro-batch the changed instalments are appended to the
    ``instalments`` log, and the ledger rows of the commitments they touch
    are recomputed from the log and appended to the ``ledger`` log.
    """
    emp = empenhos.select(*CK, "nu_Licitacao", "tp_Licitacao", "cd_Credor", "no_Credor")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds three actions; keep it (its size is bounded by the trigger) instead of
        # recomputing it from the sources and the state store for each.
        batch.persist()
        try:
            INSTALMENTS.append(batch, work_dir, batch_id)
            touched = batch.select(*CK).distinct()
            # The batch's fiscal years (a handful of values) prune the log to the partitions it can change.
            years = [row[0] for row in batch.select("dt_Ano").distinct().collect()]
            log = INSTALMENTS.updates(spark, work_dir).where(in_fiscal_years(years))
            current = INSTALMENTS.latest(log.join(touched, CK, "left_semi"))
            LEDGER.append(ledger_from_instalments(current, emp.join(touched, CK, "left_semi")), work_dir, batch_id)
        finally:
            batch.unpersist()

    writer = (
        instalment_stream(spark, payments_source, reversals_source, max_files)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(apply)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current ledger maintained by ``run_commitment_ledger_stream``."""
    return LEDGER.latest(LEDGER.updates(spark, work_dir)).select(*LEDGER_COLUMNS)


def run_daily_receipts_stream(
    spark: SparkSession,
    payments_source: str,
    empenhos: DataFrame,
    work_dir: str,
    available_now: bool = True,
    max_files: int = MAX_FILES,
):
    """Start the stream of per supplier and payment day receipts; returns the running query.

    Payments are joined to the static commitment table for their creditor;
    payments without a commitment or without a date are dropped.
    """
    pay = arrivals(spark, "pagamentos", payments_source, max_files)
    daily = (
        pay.where(F.col("dt_Pagamento").isNotNull())
        .join(empenhos.select(*CK, "cd_Credor"), CK, "inner")
        .groupBy("cd_Credor", "dt_Pagamento")
        .agg(F.count(F.lit(1)).alias("qt_Pagamentos"), F.sum("vl_Pagamento").alias("vl_Pago"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        DAILY.append(batch, work_dir, batch_id)

    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(apply)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_receipts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current per supplier and day receipts maintained by ``run_daily_receipts_stream``."""
    latest = DAILY.latest(DAILY.updates(spark, work_dir))
    return latest.select(
        "cd_Credor", "dt_Pagamento", F.col("qt_Pagamentos").cast("bigint"),
        to_money(F.coalesce(F.col("vl_Pago"), F.lit(0))).alias("vl_Pago"),
    )
