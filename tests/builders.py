"""Small hand-built tables with the declared schemas, for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tendertrace.schemas import schema


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def m(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``name``'s declared schema; missing columns are NULL."""
    fields = schema(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema(name))


def commitment(ug="000001", year=2014, unit="01", num="0001", credor="11111111000111", name="ACME", tender="000012014",
               tp=1, date="2014-01-10", value=1000):
    return {"cd_UGestora": ug, "dt_Ano": year, "cd_UnidOrcamentaria": unit, "nu_Empenho": num,
            "nu_Licitacao": tender, "tp_Licitacao": tp, "cd_Credor": credor, "no_Credor": name,
            "dt_Empenho": d(date), "vl_Empenho": m(value), "de_Historico": "made-up test commitment"}


def payment(ug="000001", year=2014, unit="01", num="0001", parcela="1", tp=1, date="2014-02-01", value=100):
    return {"cd_UGestora": ug, "dt_Ano": year, "cd_UnidOrcamentaria": unit, "nu_Empenho": num, "nu_Parcela": parcela,
            "tp_Lancamento": tp, "dt_Pagamento": d(date), "vl_Pagamento": m(value)}


def reversal(ug="000001", year=2014, unit="01", num="0001", parcela="1", tp=1, date="2014-02-05", value=10):
    return {"cd_UGestora": ug, "dt_Ano": year, "cd_UnidOrcamentaria": unit, "nu_EmpenhoEstorno": num,
            "nu_ParcelaEstorno": parcela, "tp_Lancamento": tp, "dt_Estorno": d(date), "vl_Estorno": m(value)}
