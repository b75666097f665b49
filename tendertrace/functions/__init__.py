"""Column expressions shared by the operators."""

from tendertrace.functions.aggregates import null_count, strict_min, strict_sum, to_money
from tendertrace.functions.text import municipality, normalise_name, strip_blank, trim_ws, without_accents

__all__ = [
    "municipality",
    "normalise_name",
    "null_count",
    "strict_min",
    "strict_sum",
    "strip_blank",
    "to_money",
    "trim_ws",
    "without_accents",
]
