"""Joins of date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, by: Sequence[str], key: Sequence[str], start: str, end: str, days: int = 91) -> DataFrame:
    """Pairs of intervals of one entity that share at least one day, each pair once.

    ``by`` names the entity and ``key`` tells its intervals apart; both ends belong to an interval. Returns the
    entity, the key columns of both intervals with ``A`` and ``B`` appended (A has the smaller key), and the first
    and the last shared day under the names of ``start`` and ``end``. Intervals with a NULL end or start, or that
    end before they start, have no pairs.

    Two intervals overlap if one of them begins within the other. Time is cut into stretches of ``days`` days;
    an interval meets only those that begin in a stretch it reaches, not all of its entity. Stretches after the
    last start are left out, so intervals without a sensible end cost no more than others.
    """
    valid = intervals.where(F.col(start) <= F.col(end)).select(*by, F.struct(*key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"))
    last = valid.agg(F.max("_start")).first()[0]
    stretch = lambda day: F.floor(F.unix_date(day) / days)
    begun = valid.select(*by, F.col("_key").alias("_other"), F.col("_start").alias("_begin"), F.col("_end").alias("_stop"), stretch(F.col("_start")).alias("_stretch"))
    reached = F.sequence(stretch(F.col("_start")), stretch(F.least("_end", F.lit(last).cast("date"))))
    open_ = valid.withColumn("_stretch", F.explode(reached))
    # Of two that begin on the same day, the one with the smaller key counts as begun first.
    later = (F.col("_begin") > F.col("_start")) | ((F.col("_begin") == F.col("_start")) & (F.col("_other") > F.col("_key")))
    pairs = open_.join(begun, [*by, "_stretch"]).where(later & (F.col("_begin") <= F.col("_end")))
    a, b = F.least("_key", "_other"), F.greatest("_key", "_other")
    return pairs.select(
        *by, *[a[c].alias(f"{c}A") for c in key], *[b[c].alias(f"{c}B") for c in key],
        F.col("_begin").alias(start), F.least("_end", "_stop").alias(end),
    )
