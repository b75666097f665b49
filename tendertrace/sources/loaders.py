"""Validated loaders: typed source tables written as partitioned Parquet.

A load reads a source with its declared schema, tells valid rows from rows that
fail the key rules, writes both with the reason of each failure, and writes a
small report of counts.

Each load of a target writes a new version of it (``sources.versions``). So
loading again replaces the table, a load stopped half way changes nothing, and
no file is ever deleted. One load of a target runs at a time.

Key rules are expressed as window counts over the key (one shuffle on the
key), so a key shared by many rows is never collected on the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType
from tendertrace.sources.versions import complete_version, latest_version

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class LoadResult:
    """The tables of one load: its valid rows, its quarantine (with ``motivo``) and its report of counts."""

    table: DataFrame
    quarantine: DataFrame
    report: DataFrame


def _any_null(columns: Sequence[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def validate(df: DataFrame, required: Sequence[str], unique_key: Sequence[str] | None = None) -> DataFrame:
    """Add ``motivo``: NULL for valid rows, else why the row is quarantined.

    A row with a NULL in a ``required`` column is ``null_key``. When
    ``unique_key`` is given, every row of a key occurring more than once is
    ``duplicate_key``.
    """
    reason = F.when(_any_null(required), F.lit(NULL_KEY))
    if unique_key:
        count = F.count(F.lit(1)).over(Window.partitionBy(*unique_key))
        reason = reason.when(count > 1, F.lit(DUPLICATE_KEY))
    return df.withColumn("motivo", reason)


def load(
    df: DataFrame,
    target: str,
    required: Sequence[str],
    columns: Sequence[str],
    unique_key: Sequence[str] | None = None,
    partition_by: str | None = "dt_Ano",
    distinct: bool = False,
    side_counts: dict[str, DataFrame] | None = None,
) -> LoadResult:
    """Validate ``df`` and make its valid rows the table at ``target``.

    Rows are validated once and written once, partitioned by whether they are
    quarantined and then by ``partition_by``. They are only sorted within their
    task, so each task writes one file per value in turn, no shuffle is added
    and a large value is spread over every task that holds it.

    The report has one row per measure (``medida``, ``quantidade``): input
    rows, written rows, quarantined rows and each side count.

    ``columns`` are the output columns in order. ``distinct`` collapses exact
    repeated rows of the output. ``side_counts`` maps report column names to
    DataFrames whose row counts are reported (for example rows whose parent
    record is missing); they are counted, never removed.
    """
    spark = df.sparkSession
    checked = validate(df.select(*columns), required, unique_key)
    if distinct:
        good, bad = checked.where(F.col("motivo").isNull()), checked.where(F.col("motivo").isNotNull())
        checked = good.distinct().unionByName(bad)
    checked = checked.withColumn("quarentena", F.col("motivo").isNotNull())
    previous = latest_version(spark, target)
    name = uuid.uuid4().hex
    folders = ["quarentena", *([partition_by] if partition_by else [])]
    checked.sortWithinPartitions(*folders).write.partitionBy(*folders).parquet(f"{target}/{name}/rows")
    rows = spark.read.schema(checked.schema).parquet(f"{target}/{name}/rows")

    side = [
        frame.agg(F.lit(measure).alias("medida"), F.count(F.lit(1)).alias("quantidade"))
        for measure, frame in {"qt_Entrada": df, **(side_counts or {})}.items()
    ]
    written = rows.agg(F.count_if(~F.col("quarentena")).alias("g"), F.count_if("quarentena").alias("q")).select(
        F.inline(F.array(
            F.struct(F.lit("qt_Gravadas").alias("medida"), F.col("g").alias("quantidade")),
            F.struct(F.lit("qt_Quarentena").alias("medida"), F.col("q").alias("quantidade")),
        ))
    )
    reduce(DataFrame.unionByName, [*side, written]).coalesce(1).write.parquet(f"{target}/{name}/report")
    complete_version(spark, target, name, previous[1] + 1 if previous else 1)
    return _tables_in(spark, f"{target}/{name}", checked.schema)


def _tables_in(spark: SparkSession, folder: str, layout: StructType) -> LoadResult:
    rows = spark.read.schema(layout).parquet(f"{folder}/rows")
    columns = [c for c in layout.names if c not in ("motivo", "quarentena")]
    return LoadResult(
        rows.where(~F.col("quarentena")).select(*columns),
        rows.where("quarentena").select(*columns, "motivo"),
        spark.read.parquet(f"{folder}/report"),
    )


def read_load(spark: SparkSession, target: str, columns: StructType) -> LoadResult:
    """The tables of the latest completed load of ``target``, whose rows have the given columns."""
    latest = latest_version(spark, target)
    if latest is None:
        raise FileNotFoundError(f"no load of {target} was completed")
    layout = StructType([*columns, StructField("motivo", StringType()), StructField("quarentena", BooleanType())])
    return _tables_in(spark, latest[0], layout)
