"""Aggregate expressions with explicit missing-value rules.

SQL ``SUM`` skips NULLs. Several procurement measures must instead become NULL
as soon as one input is missing, so that an unknown amount is never silently
read as zero. These helpers express that rule with built-in aggregates, which
keeps them inside whole-stage code generation and partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertrace.schemas import MONEY_SUM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_count(c: str | Column) -> Column:
    """Number of NULL inputs in the group."""
    return F.sum(F.when(_col(c).isNull(), 1).otherwise(0))


def strict_sum(c: str | Column, present: str | Column | None = None) -> Column:
    """Sum that is NULL when any input in the group is NULL.

    ``present`` marks the rows that carry a real input; rows where it is false
    are padding (for instance after a union of differently shaped events) and
    do not make the result NULL.
    """
    value = _col(c)
    if present is None:
        return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))
    flag = _col(present)
    missing = F.sum(F.when(flag & value.isNull(), 1).otherwise(0))
    return F.when(missing == 0, F.sum(F.when(flag, value)))


def strict_min(c: str | Column) -> Column:
    """Minimum that is NULL when any input in the group is NULL."""
    value = _col(c)
    return F.when(F.count(value) == F.count(F.lit(1)), F.min(value))


def to_money(c: str | Column) -> Column:
    """Cast a money sum to the library's DECIMAL(28,2) result type."""
    return _col(c).cast(MONEY_SUM)
