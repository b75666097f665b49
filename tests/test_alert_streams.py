"""Alerts and prompt reversals don't depend on how the tables arrive, and survive restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import commitment, payment, table
from helpers import duck_over, rows_of, sql_rows
from tendertrace.plans import streams
from tendertrace.sources import tables
from tendertrace.streaming import alerts


def _part(df, i, parts=3):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(2)


def test_tables_in_pieces_give_the_same_rows(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    t, pay, back = tables(spark, root), str(tmp_path / "pay"), str(tmp_path / "back")
    for i in range(3):
        _part(t.pagamentos, i).write.mode("append").parquet(pay)
        _part(t.estorno_pagamento, 2 - i).write.mode("append").parquet(back)
        alerts.run_overpayment_alerts(spark, pay, t.empenhos, str(tmp_path / "a"), max_files=1).awaitTermination()
        alerts.run_prompt_reversals(spark, pay, back, str(tmp_path / "b"), max_files=1).awaitTermination()
    for got, sql in (
        (alerts.read_overpayment_alerts(spark, str(tmp_path / "a")), streams.OVERPAYMENT_ALERTS_STREAM_SQL),
        (alerts.read_prompt_reversals(spark, str(tmp_path / "b")), streams.PROMPT_REVERSALS_STREAM_SQL),
    ):
        want = sql_rows(duck_over(root), sql)[1]
        assert rows_of(got) == want and want


def test_late_payments_correct_an_alert(spark, tmp_path):
    pay, work = str(tmp_path / "pay"), str(tmp_path / "work")
    paid = [("2014-03-01", 900), ("2014-04-01", 200), ("2014-05-01", 50)], [("2014-02-01", 150)], [("2014-01-01", -400), ("2014-06-01", 5)]
    seen = []
    for i, rows in enumerate(paid):
        table(spark, "pagamentos", [payment(parcela=f"{i}{k}", date=d, value=v) for k, (d, v) in enumerate(rows)]).write.mode("append").parquet(pay)
        alerts.run_overpayment_alerts(spark, pay, table(spark, "empenhos", [commitment()]), work).awaitTermination()
        seen.append([(str(r.dt_Alerta), int(r.vl_Pago)) for r in alerts.read_overpayment_alerts(spark, work).collect()])
    assert seen == [[("2014-04-01", 1100)], [("2014-03-01", 1050)], []]


def test_an_alert_is_written_once_and_without_a_call_for_each_commitment(spark, tmp_path):
    pay, work = str(tmp_path / "pay"), str(tmp_path / "work")
    for i, value in enumerate((1100, 50)):
        table(spark, "pagamentos", [payment(parcela=str(i), date=f"2014-0{i + 3}-01", value=value)]).write.mode("append").parquet(pay)
        query = alerts.run_overpayment_alerts(spark, pay, table(spark, "empenhos", [commitment()]), work)
        query.awaitTermination()
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    assert [(str(r.dt_Alerta), int(r.vl_Pago)) for r in alerts.ALERTS.updates(spark, work).collect()] == [("2014-03-01", 1100)]
