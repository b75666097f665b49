"""Ledger and point-in-time rules on hand-built rows: cut-offs, missing values and reversals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tendertrace.operators import ledger
from tendertrace.schemas import schema

from builders import commitment, d, payment, reversal, table


def _spine(spark, rows):
    return spark.createDataFrame([(s, d(t)) for s, t in rows], "nu_CPFCNPJ string, dt_Inicio date")


def test_reversals_never_multiply_payments_and_orphans_are_ignored(spark):
    emp = table(spark, "empenhos", [commitment()])
    pay = table(spark, "pagamentos", [payment(parcela="1", value=100), payment(parcela="2", value=50)])
    rev = table(spark, "estorno_pagamento", [
        reversal(parcela="1", value=10), reversal(parcela="1", value=10),  # identical rows both count
        reversal(parcela="9", value=999),  # points at no payment
    ])
    row = ledger.commitment_ledger(emp, pay, rev).collect()[0]
    assert row.vl_Pago == Decimal("150.00")
    assert row.vl_Estornado == Decimal("20.00")


def test_unpaid_commitment_is_absent_and_no_reversal_is_null(spark):
    emp = table(spark, "empenhos", [commitment(num="0001"), commitment(num="0002")])
    pay = table(spark, "pagamentos", [payment(num="0001")])
    rev = table(spark, "estorno_pagamento", [])
    rows = ledger.commitment_ledger(emp, pay, rev).collect()
    assert [r.nu_Empenho for r in rows] == ["0001"]
    assert rows[0].vl_Estornado is None


def test_earnings_keep_the_historical_loss_of_reversals_unless_corrected(spark):
    emp = table(spark, "empenhos", [commitment(num="0001"), commitment(num="0002")])
    pay = table(spark, "pagamentos", [payment(num="0001", value=100), payment(num="0002", value=100)])
    rev = table(spark, "estorno_pagamento", [reversal(num="0001", value=30)])
    book = ledger.commitment_ledger(emp, pay, rev)
    kept = ledger.supplier_tender_earnings(book).collect()[0]
    fixed = ledger.supplier_tender_earnings(book, skip_nulls=True).collect()[0]
    assert (kept.vl_Estornado, kept.vl_Ganho) == (Decimal("0.00"), Decimal("200.00"))
    assert (fixed.vl_Estornado, fixed.vl_Ganho) == (Decimal("30.00"), Decimal("170.00"))
    assert kept.qt_Empenhos == 2


def test_as_of_ledger_counts_a_reversal_only_once_its_payment_precedes_the_cutoff(spark):
    emp = table(spark, "empenhos", [commitment()])
    pay = table(spark, "pagamentos", [payment(date="2014-03-01", value=100)])
    rev = table(spark, "estorno_pagamento", [reversal(date="2014-02-01", value=40)])  # dated before its payment
    spine = _spine(spark, [("11111111000111", "2014-02-15"), ("11111111000111", "2014-03-02")])
    asof = {r.dt_Inicio.isoformat(): r for r in ledger.ledger_asof(spine, emp, pay, rev).collect()}
    assert set(asof) == {"2014-03-02"}
    assert asof["2014-03-02"].vl_Estornado == Decimal("40.00")
    audit = {
        r.dt_Inicio.isoformat(): (r.vl_Pago, r.vl_Estornado)
        for r in ledger.creditor_year_audit(spine, emp, pay, rev).collect()
    }
    assert audit["2014-02-15"] == (None, Decimal("40.00"))  # judged by its own date only


def test_same_day_and_undated_events_are_excluded_and_null_amounts_are_strict(spark):
    emp = table(spark, "empenhos", [commitment()])
    pay = table(spark, "pagamentos", [
        payment(parcela="1", date="2014-05-01", value=100),
        payment(parcela="2", date="2014-05-10", value=7),  # same day as the cut-off
        payment(parcela="3", date=None, value=5),  # no date: never counts
        payment(parcela="4", date="2014-05-20", value=None),  # missing amount after the first cut-off
    ])
    rev = table(spark, "estorno_pagamento", [])
    spine = _spine(spark, [("11111111000111", "2014-05-10"), ("11111111000111", "2014-06-01")])
    rows = {r.dt_Inicio.isoformat(): r for r in ledger.ledger_asof(spine, emp, pay, rev).collect()}
    assert rows["2014-05-10"].vl_Pago == Decimal("100.00")
    assert rows["2014-05-10"].vl_Estornado == Decimal("0.00")
    assert rows["2014-06-01"].vl_Pago is None


def test_window_results_do_not_depend_on_partitioning(spark):
    emp = table(spark, "empenhos", [commitment(num=f"{i:04d}") for i in range(20)])
    pay = table(spark, "pagamentos", [payment(num=f"{i:04d}", date=f"2014-0{1 + i % 9}-01", value=i) for i in range(20)])
    rev = spark.createDataFrame([], schema("estorno_pagamento"))
    spine = _spine(spark, [("11111111000111", "2014-05-15")])
    one = ledger.ledger_asof(spine, emp.repartition(1), pay.repartition(1), rev).orderBy("nu_Empenho").collect()
    many = ledger.ledger_asof(spine, emp.repartition(7), pay.repartition(5, F.col("nu_Parcela")), rev)
    assert one == many.orderBy("nu_Empenho").collect()
