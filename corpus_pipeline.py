"""Prepares a corpus for training: from raw documents to packed token sequences.

``STAGES`` run in order. Each takes the documents that the stage before it kept, and its result is
stored as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendertrace.llm import jobs
from tendertrace.plans.workspace import stored
from tendertrace.sources.tables import table_path

STAGES = [
    ("quality rules", jobs.keep_by_rules),
    ("quality classifier", jobs.keep_by_score),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("repeated passages", jobs.without_repeated_passages),
    ("packing", jobs.pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
