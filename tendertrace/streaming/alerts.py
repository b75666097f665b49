"""Streams that compare arriving payments with commitments and with reversals.

*Overpayment alerts* keep, for every commitment, the money paid per day as state of the query and in an update log.
Whenever payments arrive, the first day on which the payments so far exceed the commitment is worked out anew from
the days in the log. Payments may be late: the alert is then corrected. New and changed alerts go to a log of their
own, whose latest row per commitment counts, so each commitment has one alert at most, also after a restart or a
replayed batch.

*Prompt reversals* join two streams. Rows wait as state until no partner can arrive any more: once all rows up to
some day have been seen, payments of more than ``days`` days before it are dropped. ``lateness`` says how late a
row may be; the default covers all fiscal years, so nothing is ever lost. A shorter one keeps the state small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendertrace.operators.ledger import reversals
from tendertrace.schemas import CK, IK, MONEY_SUM
from tendertrace.streaming.ledger import MAX_FILES, UpdateLog, arrivals, in_fiscal_years

_COMMITMENT = {"cd_UGestora": "string", "dt_Ano": "int", "cd_UnidOrcamentaria": "string", "nu_Empenho": "string"}
ALERTS = UpdateLog(
    "alerts",
    keys=_COMMITMENT,
    values={"cd_Credor": "string", "vl_Empenho": "decimal(18,2)", "dt_Alerta": "date", "vl_Pago": MONEY_SUM},
)
PAID_DAYS = UpdateLog(
    "paid-days",
    keys={**_COMMITMENT, "cd_Credor": "string", "vl_Empenho": "decimal(18,2)", "dt_Pagamento": "date"},
    values={"vl_Dia": MONEY_SUM},
    by_year=True,
)
_KEY = [*CK, "cd_Credor", "vl_Empenho"]
REVERSED = "dt_Pagamento date, vl_Pagamento decimal(18,2), dt_Estorno date, vl_Estorno decimal(18,2), qt_Dias int"


def first_excess(days: DataFrame) -> DataFrame:
    """Per commitment, the first day whose payments so far add up to more than its value, and their sum.

    Both are NULL for commitments that were never overpaid. ``days`` has one row per commitment and day.
    """
    so_far = F.sum("vl_Dia").over(Window.partitionBy(*_KEY).orderBy("dt_Pagamento")).cast(MONEY_SUM)
    excess = F.when(F.col("vl_Pago") > F.col("vl_Empenho"), F.struct("dt_Pagamento", "vl_Pago"))
    first = days.withColumn("vl_Pago", so_far).groupBy(*_KEY).agg(F.min(excess).alias("_first"))
    return first.select(*_KEY, F.col("_first.dt_Pagamento").alias("dt_Alerta"), F.col("_first.vl_Pago").alias("vl_Pago"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so that it need not fit in memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_overpayment_alerts(
    spark: SparkSession, payments_source: str, empenhos: DataFrame, work_dir: str, available_now: bool = True, max_files: int = MAX_FILES
):
    """Start the stream of overpayment alerts; returns the running query.

    Payments without a commitment, a date or an amount don't count, and reversals play no part.
    """
    valued = empenhos.where(F.col("vl_Empenho").isNotNull()).select(*_KEY)
    days = (
        arrivals(spark, "pagamentos", payments_source, max_files)
        .where(F.col("dt_Pagamento").isNotNull() & F.col("vl_Pagamento").isNotNull())
        .join(valued, CK).groupBy(*_KEY, "dt_Pagamento").agg(F.sum("vl_Pagamento").alias("vl_Dia"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            PAID_DAYS.append(batch, work_dir, batch_id)
            touched = batch.select(*CK).distinct()
            years = [row[0] for row in batch.select("dt_Ano").distinct().collect()]
            log = PAID_DAYS.updates(spark, work_dir).where(in_fiscal_years(years))
            now = first_excess(PAID_DAYS.latest(log.join(touched, CK, "left_semi")))
            # A replayed batch must not take its own alerts for earlier ones.
            earlier = ALERTS.latest(ALERTS.updates(spark, work_dir).where(F.col("_batch") < batch_id))
            known = earlier.select(*CK, F.struct("dt_Alerta", "vl_Pago").alias("_known"))
            same = F.col("dt_Alerta").eqNullSafe(F.col("_known.dt_Alerta")) & F.col("vl_Pago").eqNullSafe(F.col("_known.vl_Pago"))
            ALERTS.append(now.join(known, CK, "left").where(~same).drop("_known"), work_dir, batch_id)
        finally:
            batch.unpersist()

    writer = days.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(apply)
    with _state_on_disk(spark):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_overpayment_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts raised so far by ``run_overpayment_alerts``."""
    return ALERTS.latest(ALERTS.updates(spark, work_dir)).where(F.col("dt_Alerta").isNotNull()).select(*_KEY, "dt_Alerta", "vl_Pago")


def run_prompt_reversals(
    spark: SparkSession, payments_source: str, reversals_source: str, work_dir: str,
    days: int = 90, lateness: str = "36500 days", available_now: bool = True, max_files: int = MAX_FILES,
):
    """Start the stream of payments reversed within ``days`` days; returns the running query.

    Pairs are added to a table of files that the query's checkpoint keeps complete and free of repeats. Rows
    without a date have no pairs.
    """
    paid = (
        arrivals(spark, "pagamentos", payments_source, max_files).where(F.col("dt_Pagamento").isNotNull())
        .withColumn("paid", F.col("dt_Pagamento").cast("timestamp")).withWatermark("paid", lateness)
    )
    given = reversals(arrivals(spark, "estorno_pagamento", reversals_source, max_files)).where(F.col("dt_Estorno").isNotNull())
    back = given.select(*[F.col(c).alias(f"_{c}") for c in IK], "dt_Estorno", "vl_Estorno", F.col("dt_Estorno").cast("timestamp").alias("back"))
    same = [F.col(c) == F.col(f"_{c}") for c in IK]
    soon = (F.col("back") >= F.col("paid")) & (F.col("back") <= F.col("paid") + F.expr(f"INTERVAL {int(days)} DAYS"))
    pairs = paid.join(back.withWatermark("back", lateness), [*same, soon]).select(
        *IK, "dt_Pagamento", "vl_Pagamento", "dt_Estorno", "vl_Estorno", F.date_diff("dt_Estorno", "dt_Pagamento").alias("qt_Dias")
    )
    writer = pairs.writeStream.format("parquet").option("path", f"{work_dir}/pairs").option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_prompt_reversals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The pairs found so far by ``run_prompt_reversals``."""
    keys = ", ".join(f"{c} {'int' if c in ('dt_Ano', 'tp_Lancamento') else 'string'}" for c in IK)
    return spark.read.schema(f"{keys}, {REVERSED}").parquet(f"{work_dir}/pairs")
