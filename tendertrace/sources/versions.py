"""Tables that are replaced without deleting anything.

Every version of a table is a new folder below the table's own. A list of
completed versions is added to last, so a version stopped half way is never
read. Versions have a number, and readers take the highest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMPLETED = "versao string, ordem long"


def read_if_present(spark: SparkSession, path: str, layout: StructType | str) -> DataFrame | None:
    """The Parquet files at ``path`` with the given columns, or None if there is no such folder."""
    try:
        return spark.read.schema(layout).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, target: str) -> tuple[str, int] | None:
    """Folder and number of the latest completed version of ``target``, or None before the first."""
    done = read_if_present(spark, f"{target}/completed", _COMPLETED)
    latest = done and done.agg(F.max(F.struct("ordem", "versao")).alias("x")).select("x.*").first()
    return (f"{target}/{latest['versao']}", latest["ordem"]) if latest and latest["versao"] else None


def complete_version(spark: SparkSession, target: str, version: str, number: int) -> None:
    """Make the folder ``version`` of ``target`` its latest version."""
    entry = spark.createDataFrame([(version, number)], _COMPLETED)
    entry.coalesce(1).write.mode("append").parquet(f"{target}/completed")
