"""How many tasks share the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt over tasks by ``keys``, with about ``TASK_ROWS`` of its ``rows`` in each.

    What a task sorts or groups then stays the same size however large the table grows. Tables that give every core
    less than that are left alone. Two sides of a join take the same ``rows``, so that they meet without another shuffle.
    """
    spark, tasks = df.sparkSession, -(-rows // TASK_ROWS)
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys) if tasks > usual else df
