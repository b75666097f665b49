"""The streaming ledger and the refreshed ledger store equal the batch ledger, through restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from tendertrace.operators.ledger import commitment_ledger
from tendertrace.sources import tables
from tendertrace.streaming import ledger as stream_ledger
from tendertrace.streaming.refresh import LedgerStore

from helpers import rows_of


def _split(df, parts, i):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)


def test_stream_restarts_from_its_checkpoint_without_double_counting(spark, data_root, tmp_path):
    t = tables(spark, f"{data_root}/odd")
    arrivals = tmp_path / "arrivals"
    pay_dir, rev_dir = str(arrivals / "pay"), str(arrivals / "rev")
    work = str(tmp_path / "work")
    for i in range(3):
        # Late rows of every fiscal year arrive in each round.
        _split(t.pagamentos, 3, i).write.mode("append").parquet(pay_dir)
        _split(t.estorno_pagamento, 3, 2 - i).write.mode("append").parquet(rev_dir)
        stream_ledger.run_commitment_ledger_stream(spark, pay_dir, rev_dir, t.empenhos, work).awaitTermination()
    got = stream_ledger.read_ledger(spark, work)
    assert rows_of(got) == rows_of(commitment_ledger(t.empenhos, t.pagamentos, t.estorno_pagamento, None, None))


def test_compacted_logs_give_the_same_tables(spark, data_root, tmp_path):
    t = tables(spark, f"{data_root}/odd")
    pay_dir, rev_dir, work = str(tmp_path / "pay"), str(tmp_path / "rev"), str(tmp_path / "work")
    assert stream_ledger.read_ledger(spark, work).count() == 0  # nothing has arrived yet
    for i in range(3):
        _split(t.pagamentos, 3, i).coalesce(2).write.mode("append").parquet(pay_dir)
        _split(t.estorno_pagamento, 3, i).coalesce(2).write.mode("append").parquet(rev_dir)
        # One file per trigger makes several batches of each arrival.
        stream_ledger.run_commitment_ledger_stream(spark, pay_dir, rev_dir, t.empenhos, work, max_files=1).awaitTermination()
        stream_ledger.run_daily_receipts_stream(spark, pay_dir, t.empenhos, f"{work}/receipts", max_files=1).awaitTermination()
        before = rows_of(stream_ledger.read_ledger(spark, work)), rows_of(stream_ledger.read_daily_receipts(spark, f"{work}/receipts"))
        stream_ledger.compact(spark, work)
        stream_ledger.compact(spark, f"{work}/receipts")
        after = rows_of(stream_ledger.read_ledger(spark, work)), rows_of(stream_ledger.read_daily_receipts(spark, f"{work}/receipts"))
        assert after == before
    assert after[0] == rows_of(commitment_ledger(t.empenhos, t.pagamentos, t.estorno_pagamento, None, None))
    log = stream_ledger.INSTALMENTS
    whole = spark.read.parquet(f"{work}/{log.name}").count()
    assert log.updates(spark, work).count() < whole


def test_store_merges_are_idempotent_and_survive_a_stop(spark, data_root, tmp_path):
    t = tables(spark, f"{data_root}/odd")
    store = LedgerStore(spark, str(tmp_path / "store"), t.empenhos)
    store.stage("b1", _split(t.pagamentos, 3, 1), _split(t.estorno_pagamento, 3, 1))  # stopped after step one
    for i in [2, 0, 1]:
        assert store.merge(f"b{i}", _split(t.pagamentos, 3, i), _split(t.estorno_pagamento, 3, i))
    assert not store.merge("b2", _split(t.pagamentos, 3, 2), _split(t.estorno_pagamento, 3, 2))
    expected = commitment_ledger(t.empenhos, t.pagamentos, t.estorno_pagamento, None, None)
    assert rows_of(store.ledger()) == rows_of(expected)


def test_store_reads_only_the_fiscal_years_a_batch_touches(spark, tmp_path):
    from builders import commitment, payment, reversal, table

    emp = table(spark, "empenhos", [commitment(year=2014, num="0001"), commitment(year=2015, num="0002"),
                                    commitment(year=2015, num="0003", credor="22222222000122")])
    first = table(spark, "pagamentos", [payment(year=2014, num="0001", value=100),
                                        payment(year=2015, num="0002", value=50)])
    # A later batch of 2015 only: a new instalment, a reversal, and a payment of a commitment not yet paid.
    later_pay = table(spark, "pagamentos", [payment(year=2015, num="0002", parcela="2", value=25),
                                            payment(year=2015, num="0003", value=7)])
    later_rev = table(spark, "estorno_pagamento", [reversal(year=2015, num="0002", value=5)])
    no_rev = table(spark, "estorno_pagamento", [])
    store = LedgerStore(spark, str(tmp_path / "store"), emp)
    assert store.merge("first", first, no_rev)
    assert store.merge("later", later_pay, later_rev)

    pruned = store.deltas(years=[2015])
    assert {r["dt_Ano"] for r in pruned.collect()} == {2015}
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "dt_Ano" in plan.split("PartitionFilters: [")[1].split("]")[0]

    got = {(r["dt_Ano"], r["nu_Empenho"]): (r["vl_Pago"], r["vl_Estornado"]) for r in store.ledger().collect()}
    assert {k: (float(p), None if e is None else float(e)) for k, (p, e) in got.items()} == {
        (2014, "0001"): (100.0, None),
        (2015, "0002"): (75.0, 5.0),
        (2015, "0003"): (7.0, None),
    }
    expected = commitment_ledger(emp, first.unionByName(later_pay), later_rev, None, None)
    assert rows_of(store.ledger()) == rows_of(expected)


def test_partial_earlier_attempts_never_replace_the_completed_one(spark, tmp_path):
    from builders import commitment, payment, table

    store = LedgerStore(spark, str(tmp_path / "store"), table(spark, "empenhos", [commitment()]))
    none = table(spark, "estorno_pagamento", [])
    rows = [payment(value=100), payment(parcela="2", value=50)]
    for _ in range(4):
        store.stage("b", table(spark, "pagamentos", rows[:1]), none)
    store.merge("b", table(spark, "pagamentos", rows), none)
    assert [float(r.vl_Pago) for r in store.ledger().collect()] == [150.0]
