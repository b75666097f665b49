"""Typed scans of the procurement tables.

Every table is read with its declared schema, so types never depend on
inference and filters on typed columns reach the Parquet scan (or the JDBC
query) untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.schemas import TABLES, schema


def table_path(root: str, table: str) -> str:
    """Location of one table inside a data folder (``<root>/<table>.parquet``)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(schema(table)).parquet(table_path(root, table))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = "dt_Ano",
    lower_bound: int = 2003,
    upper_bound: int = 2018,
    num_partitions: int = 16,
) -> DataFrame:
    """Read one table from a relational database, split into parallel range reads.

    The split column should be the fiscal year (or another integer column), so
    that each task fetches one slice and year filters are pushed into the
    database query. The result is cast to the declared schema.
    """
    props = dict(properties or {})
    if partition_column is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    declared = schema(table)
    present = {name.lower(): name for name in raw.columns}
    return raw.select(
        *[
            F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
            if f.name.lower() in present
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


@dataclass(frozen=True)
class Tables:
    """Lazy typed handles on every table of one data folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        return read_table(self.spark, self.root, table)


def tables(spark: SparkSession, root: str) -> Tables:
    """Handles on the procurement tables stored under ``root``."""
    return Tables(spark, root)
