"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_blank(c: str | Column) -> Column:
    """Trim white space and read an empty result as NULL."""
    trimmed = trim_ws(c)
    return F.when(trimmed != "", trimmed)


def normalise_name(c: str | Column) -> Column:
    """Trim, collapse inner white space to one space and upper-case; accents are kept."""
    return F.upper(F.regexp_replace(trim_ws(c), r"\s+", " "))


def _plain_letters() -> dict[str, str]:
    """Characters of the alphabets below U+3000 that are a base character with accents, and that base."""
    plain = {}
    for accented in map(chr, range(0x80, 0x3000)):
        base = [c for c in unicodedata.normalize("NFD", accented) if not unicodedata.combining(c)]
        if len(base) == 1 and base[0] != accented:
            plain[accented] = base[0]
    return plain


PLAIN_LETTERS = _plain_letters()


def without_accents(c: str | Column) -> Column:
    """Replace accented characters by their base character and remove free-standing combining marks."""
    marks_removed = F.regexp_replace(_col(c), r"\p{Mn}+", "")
    return F.translate(marks_removed, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))


def municipality(c: str | Column = "cd_UGestora") -> Column:
    """The municipality code: the last three characters of a buying-unit code."""
    return F.substring(_col(c), -3, 3)
