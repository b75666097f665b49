"""Where jobs keep the tables they write.

Jobs that write tables (loaders, the streaming ledgers, the risk dataset, the
co-bidding rounds) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, read from the running session. Each run writes new
sub-folders, so no job ever deletes anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for job output.

    A cluster must name one, because its machines do not see each other's
    disks: without it this raises ``RuntimeError``. A session that runs on one
    machine (``local[...]``) may leave it out and writes to its warehouse.
    """
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder of ``job``'s tables, the same for all of its runs."""
    return f"{shared_dir(spark)}/tendertrace/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, job)}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df, job: str, *partition_by: str):
    """Write ``df`` to a new folder of the shared storage and return the written table.

    Cuts the lineage: later reads, also after losing executors, start from the
    files. The result has the declared schema even when there are no rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
