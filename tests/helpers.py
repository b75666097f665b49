"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "licitacao", "participantes", "propostas", "contratos", "empenhos", "pagamentos", "estorno_pagamento",
    "itens_licitacao", "registro_ceis", "registro_cnep",
]


def norm(value):
    """A value comparable across Spark and DuckDB: numbers as rounded floats, dates as ISO text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (decimal.Decimal, float, int)):
        f = float(value)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(value, (dt.date, dt.datetime)):
        return str(value)[:10]
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in res.fetchall())


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``folder``."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
