"""The history of the sanction registries, built from dated snapshots that show only their current state.

Layout of a history folder:

* ``versions`` - for every merged snapshot, the versions that it ended and those that it shows, partitioned by the
  attempt that wrote them and by whether they are still shown;
* ``merged``   - one marker per merged snapshot, written last, with its date and attempt.

A merge reads the versions shown by the snapshot before and the new snapshot, not the whole history. A merge that was
stopped leaves no marker, and readers use only attempts that a marker names, so it is simply run again. Nothing is
deleted or rewritten. One merge runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.operators.sanctions import SANCTION_IDENTITY, standing
from tendertrace.sources.versions import read_if_present

_KEY = ["tp_Origem", *SANCTION_IDENTITY.values()]
_VERSION = ["no_Sancionado", "dt_Final", "dt_De", "dt_Ate"]
_LAYOUT = ", ".join(f"{c} {'date' if c in ('dt_De', 'dt_Ate') else 'string'}" for c in _KEY + _VERSION)


class RegistryHistory:
    """Which sanctions the registries showed from when to when, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _merged(self) -> DataFrame:
        layout = "dt_Retrato date, _attempt string"
        found = read_if_present(self.spark, f"{self.path}/merged", layout)
        return self.spark.createDataFrame([], layout) if found is None else found

    def _versions(self) -> DataFrame:
        layout = f"{_LAYOUT}, _attempt string, _shown boolean"
        found = read_if_present(self.spark, f"{self.path}/versions", layout)
        return self.spark.createDataFrame([], layout) if found is None else found

    def _latest(self) -> tuple[dt.date | None, str | None]:
        return tuple(self._merged().agg(F.max("dt_Retrato"), F.max_by("_attempt", "dt_Retrato")).first())

    def merge(self, date: dt.date, sanctions: DataFrame) -> bool:
        """Merge the snapshot of one day; returns False when it was merged before.

        ``sanctions`` has the columns of ``identified_sanctions`` and ``tp_Origem``, the registry. Snapshots come in
        order of their dates: one that is older than the latest raises ``ValueError``.
        """
        if self._merged().where(F.col("dt_Retrato") == date).limit(1).count():
            return False
        last, attempt = self._latest()
        if last is not None and date < last:
            raise ValueError(f"the snapshot of {date} is older than the latest one, of {last}")
        self._publish(date, self._stage(date, sanctions, attempt))
        return True

    def _stage(self, date: dt.date, sanctions: DataFrame, before: str | None) -> str:
        shown_before = self._versions().where(F.col("_shown") & (F.col("_attempt") == F.lit(before))).select(*_KEY, *_VERSION)
        day, new = F.lit(date), F.col("dt_De").isNull()
        rows = shown_before.unionByName(sanctions.select(*_KEY, "no_Sancionado", "dt_Final"), allowMissingColumns=True)
        per_sanction = rows.groupBy(*_KEY).agg(
            F.max(F.when(~new, F.struct(*_VERSION))).alias("old"), standing(new).alias("now")
        )
        old, now = F.col("old"), F.col("now")
        version = lambda of, start, end, shown: F.struct(
            of["no_Sancionado"].alias("no_Sancionado"), of["dt_Final"].alias("dt_Final"), start.alias("dt_De"), end.alias("dt_Ate"),
            F.lit(shown).alias("_shown"),
        )
        same = old["no_Sancionado"].eqNullSafe(now["no_Sancionado"]) & old["dt_Final"].eqNullSafe(now["dt_Final"])
        versions = F.when(old.isNotNull() & now.isNotNull() & same, F.array(version(now, old["dt_De"], day, True))).otherwise(
            F.concat(
                F.when(old.isNotNull(), F.array(version(old, old["dt_De"], old["dt_Ate"], False))).otherwise(F.array()),
                F.when(now.isNotNull(), F.array(version(now, day, day, True))).otherwise(F.array()),
            )
        )
        attempt = uuid.uuid4().hex
        per_sanction.select(*_KEY, F.inline(versions)).withColumn("_attempt", F.lit(attempt)).write.mode("append").partitionBy(
            "_attempt", "_shown"
        ).parquet(f"{self.path}/versions")
        return attempt

    def _publish(self, date: dt.date, attempt: str) -> None:
        marker = self.spark.createDataFrame([(date, attempt)], "dt_Retrato date, _attempt string")
        marker.coalesce(1).write.mode("append").parquet(f"{self.path}/merged")

    def history(self) -> DataFrame:
        """One row per sanction and longest run of snapshots that show it unchanged, from ``dt_De`` to ``dt_Ate``."""
        ended_or_latest = ~F.col("_shown") | F.col("_attempt").eqNullSafe(F.lit(self._latest()[1]))
        return self._versions().where(ended_or_latest).join(self._merged(), "_attempt", "left_semi").select(*_KEY, *_VERSION)
