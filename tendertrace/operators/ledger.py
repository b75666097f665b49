"""Commitment ledgers: commitments reconciled with their payments and reversals.

Key rules shared by every ledger here:

* A reversal matches a payment on the instalment key; reversals with no
  payment are ignored.
* Reversals are totalled per instalment *before* they meet payments, so several
  reversals never multiply a payment.
* Unpaid commitments are absent.

The batch ledger replaces the payment/reversal join with one aggregation over
their union (keyed by instalment, then by commitment). Both steps aggregate
partially before the shuffle, so a commitment or instalment holding a large
share of the rows never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.functions import strict_sum, to_money
from tendertrace.functions.partitions import dealt
from tendertrace.operators.pointintime import prior_sums
from tendertrace.schemas import CK, IK, REVERSAL_KEY_RENAMES, TK

_MONEY = "decimal(18,2)"

LEDGER_COLUMNS = [*CK, "nu_Licitacao", "tp_Licitacao", "cd_Credor", "no_Credor", "vl_Pago", "vl_Estornado"]


def reversals(estorno_pagamento: DataFrame) -> DataFrame:
    """Reversals with their instalment key renamed to the payment column names."""
    return estorno_pagamento.withColumnsRenamed(REVERSAL_KEY_RENAMES)


def _keys_present(df: DataFrame, keys) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _years(df: DataFrame, y0: int | None, y1: int | None) -> DataFrame:
    if y0 is None and y1 is None:
        return df
    lo = -(10**6) if y0 is None else y0
    hi = 10**6 if y1 is None else y1
    return df.where(F.col("dt_Ano").between(lo, hi))


def instalment_totals(pagamentos: DataFrame, estorno_pagamento: DataFrame) -> DataFrame:
    """Per paid instalment: payment total, number of payment rows and reversal total.

    Only instalments with at least one payment row are kept. Sums skip NULLs.
    """
    pay = pagamentos.where(_keys_present(pagamentos, IK)).select(
        *IK,
        F.col("vl_Pagamento").alias("_pay"),
        F.lit(1).alias("_n"),
        F.lit(None).cast(_MONEY).alias("_rev"),
    )
    rev_src = reversals(estorno_pagamento)
    rev = rev_src.where(_keys_present(rev_src, IK)).select(
        *IK,
        F.lit(None).cast(_MONEY).alias("_pay"),
        F.lit(0).alias("_n"),
        F.col("vl_Estorno").alias("_rev"),
    )
    return (
        pay.unionByName(rev)
        .groupBy(*IK)
        .agg(F.sum("_pay").alias("_pay"), F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"))
        .where(F.col("_n") > 0)
    )


def commitment_totals(pagamentos: DataFrame, estorno_pagamento: DataFrame) -> DataFrame:
    """Per paid commitment: ``vl_Pago`` and ``vl_Estornado`` (NULL-skipping, NULL when none)."""
    return (
        instalment_totals(pagamentos, estorno_pagamento)
        .groupBy(*CK)
        .agg(to_money(F.sum("_pay")).alias("vl_Pago"), to_money(F.sum("_rev")).alias("vl_Estornado"))
    )


def commitment_ledger(
    empenhos: DataFrame,
    pagamentos: DataFrame,
    estorno_pagamento: DataFrame,
    y0: int | None = 2014,
    y1: int | None = 2014,
    creditors: DataFrame | None = None,
) -> DataFrame:
    """Paid and reversed totals per paid commitment of fiscal years ``[y0, y1]``.

    ``creditors`` optionally restricts the commitments to a one-column
    DataFrame of creditor ids. ``vl_Estornado`` is NULL when the commitment
    has no reversal.
    """
    emp = _years(empenhos, y0, y1)
    if creditors is not None:
        ids = creditors.select(F.col(creditors.columns[0]).alias("cd_Credor"))
        emp = emp.join(ids, "cd_Credor", "left_semi")
    totals = commitment_totals(_years(pagamentos, y0, y1), _years(estorno_pagamento, y0, y1))
    return emp.join(totals, CK, "inner").select(*LEDGER_COLUMNS)


def supplier_tender_earnings(ledger: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Net earnings per (tender, fiscal year, creditor) from a commitment ledger.

    With ``skip_nulls=False`` (the historical behaviour) the group's reversal
    total is NULL as soon as one commitment has no reversal, and that NULL is
    then read as 0: in mixed groups real reversals vanish and earnings are
    overstated. ``skip_nulls=True`` sums the reversals that exist. ``vl_Pago``
    is NULL when any commitment's paid total is NULL; ``no_Credor`` is the name
    on the group's smallest commitment key.
    """
    ck_text = F.struct(*[F.col(c).cast("string") for c in CK])
    reversed_total = F.sum("vl_Estornado") if skip_nulls else strict_sum("vl_Estornado")
    grouped = ledger.groupBy(*TK, "dt_Ano", "cd_Credor").agg(
        F.min_by("no_Credor", ck_text).alias("no_Credor"),
        F.count(F.lit(1)).alias("qt_Empenhos"),
        strict_sum("vl_Pago").alias("vl_Pago"),
        reversed_total.alias("vl_Estornado"),
    )
    est = F.coalesce(F.col("vl_Estornado"), F.lit(0))
    return grouped.select(
        *TK,
        "dt_Ano",
        "cd_Credor",
        "no_Credor",
        "qt_Empenhos",
        to_money("vl_Pago").alias("vl_Pago"),
        to_money(est).alias("vl_Estornado"),
        to_money(F.col("vl_Pago") - est).alias("vl_Ganho"),
    )


def movements(
    empenhos: DataFrame,
    pagamentos: DataFrame,
    estorno_pagamento: DataFrame,
    carry: Sequence[str] = (),
    first_payment: bool = False,
) -> DataFrame:
    """Dated money movements on the given commitments.

    One row per payment with a date (effective on ``dt_Pagamento``) and one per
    reversal of such a payment with its own date, effective once both have
    happened: on ``greatest(dt_Pagamento, dt_Estorno)``. So a reversal counts
    before a cut-off only if its payment does too. Columns: the commitment key,
    ``cd_Credor``, ``dt_Movimento``, ``is_payment`` and ``vl_Movimento`` (the
    amount as recorded, possibly NULL).

    Payments and reversals are unioned and meet the commitments in a single
    join on the commitment key. That join already places every instalment
    (whose key extends the commitment key) in one partition, so a window over
    the instalment then hands each reversal its payment's date without another
    shuffle: the payment table is read and shuffled once. The instalment key is
    unique among payments, so the window sees at most one payment date.

    ``carry`` adds further commitment columns to every row. With
    ``first_payment`` each row also gets ``dt_PrimeiroPagamento``, the date of
    the commitment's first payment (the day it becomes visible), from a window
    over the commitment on the same partitions; that window is ordered by
    instalment so the instalment window needs no second sort.
    """
    emp = empenhos.select(*CK, "cd_Credor", *carry)
    pay = pagamentos.where(_keys_present(pagamentos, IK) & F.col("dt_Pagamento").isNotNull()).select(
        *IK,
        F.col("dt_Pagamento").alias("_d"),
        F.lit(True).alias("is_payment"),
        F.col("vl_Pagamento").alias("vl_Movimento"),
    )
    rev_src = reversals(estorno_pagamento)
    rev = rev_src.where(_keys_present(rev_src, IK) & F.col("dt_Estorno").isNotNull()).select(
        *IK,
        F.col("dt_Estorno").alias("_d"),
        F.lit(False).alias("is_payment"),
        F.col("vl_Estorno").alias("vl_Movimento"),
    )
    paid_on = F.max(F.when(F.col("is_payment"), F.col("_d"))).over(Window.partitionBy(*IK))
    n = pagamentos.count() + estorno_pagamento.count()
    rows = dealt(pay.unionByName(rev), n, *CK).join(dealt(emp, n, *CK), CK, "inner")
    extra = list(carry)
    if first_payment:
        whole_commitment = (
            Window.partitionBy(*CK)
            .orderBy(*[c for c in IK if c not in CK])
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        rows = rows.withColumn(
            "dt_PrimeiroPagamento", F.min(F.when(F.col("is_payment"), F.col("_d"))).over(whole_commitment)
        )
        extra.append("dt_PrimeiroPagamento")
    return (
        rows.withColumn("_paid_on", paid_on)
        .where(F.col("_paid_on").isNotNull())
        .select(
            *CK,
            "cd_Credor",
            F.when(F.col("is_payment"), F.col("_d")).otherwise(F.greatest("_paid_on", "_d")).alias("dt_Movimento"),
            "is_payment",
            "vl_Movimento",
            *extra,
        )
    )


def movement_measures(mv: DataFrame) -> DataFrame:
    """Numeric columns that let movements be summed with strict missing-value rules."""
    is_pay = F.col("is_payment")
    amount = F.col("vl_Movimento")
    return mv.select(
        "*",
        F.when(is_pay, 1).otherwise(0).alias("_n_pay"),
        F.when(is_pay, amount).alias("_pay"),
        F.when(is_pay & amount.isNull(), 1).otherwise(0).alias("_z_pay"),
        F.when(~is_pay, amount).alias("_rev"),
        F.when(~is_pay & amount.isNull(), 1).otherwise(0).alias("_z_rev"),
    )


_MEASURES = ["_n_pay", "_pay", "_z_pay", "_rev", "_z_rev"]


def _as_of_values() -> list[F.Column]:
    paid = F.when(F.col("_z_pay") == 0, F.col("_pay"))
    reversed_ = F.when(F.coalesce(F.col("_z_rev"), F.lit(0)) == 0, F.coalesce(F.col("_rev"), F.lit(0)))
    return [to_money(paid).alias("vl_Pago"), to_money(reversed_).alias("vl_Estornado")]


def _spine_pairs(spine: DataFrame) -> DataFrame:
    return (
        spine.select(F.col("nu_CPFCNPJ").alias("cd_Credor"), "dt_Inicio")
        .where(F.col("cd_Credor").isNotNull() & F.col("dt_Inicio").isNotNull())
        .distinct()
    )


def ledger_at_date(
    spine: DataFrame,
    empenhos: DataFrame,
    pagamentos: DataFrame,
    estorno_pagamento: DataFrame,
    t: dt.date | None = None,
) -> DataFrame:
    """Each commitment's totals as they stood just before cut-off ``t``.

    Covers only suppliers with a spine row dated exactly ``t`` (default: the
    latest spine date, found without leaving the cluster). Payments count when
    dated before ``t``; reversals when dated before ``t`` and their payment
    counts. A commitment needs one counted payment; its own date is not
    tested. ``vl_Pago`` is NULL if a counted amount is NULL; ``vl_Estornado`` is
    0 without reversals and NULL if a counted reversal amount is NULL.
    """
    pairs = _spine_pairs(spine)
    if t is None:
        latest = pairs.agg(F.max("dt_Inicio").alias("dt_Inicio"))
        cut = pairs.join(latest, "dt_Inicio", "left_semi")
    else:
        cut = pairs.where(F.col("dt_Inicio") == F.lit(t))
    emp = empenhos.join(cut.select("cd_Credor"), "cd_Credor", "left_semi")
    mv = (
        movements(emp, pagamentos, estorno_pagamento)
        .join(cut, "cd_Credor", "inner")
        .where(F.col("dt_Movimento") < F.col("dt_Inicio"))
    )
    per_ck = (
        movement_measures(mv)
        .groupBy(*CK)
        .agg(*[F.sum(c).alias(c) for c in _MEASURES])
        .where(F.col("_n_pay") > 0)
        .select(*CK, *_as_of_values())
    )
    return emp.join(per_ck, CK, "inner").select(
        "cd_Credor", *CK, "nu_Licitacao", "tp_Licitacao", "no_Credor", "vl_Pago", "vl_Estornado"
    )


def ledger_asof(
    spine: DataFrame,
    empenhos: DataFrame,
    pagamentos: DataFrame,
    estorno_pagamento: DataFrame,
    y0: int | None = 2014,
    y1: int | None = 2014,
) -> DataFrame:
    """``ledger_at_date`` for every distinct cut-off of the spine at once.

    Commitments are limited to fiscal years ``[y0, y1]``. Instead of one pass
    per date, every (cut-off, commitment of a supplier with that cut-off) is a
    marker row, and one window per commitment sums the movements of strictly
    earlier days. Law: the rows of one cut-off equal ``ledger_at_date`` there.
    """
    pairs = _spine_pairs(spine)
    emp = _years(empenhos, y0, y1).join(pairs.select("cd_Credor").distinct(), "cd_Credor", "left_semi")
    marks = emp.select(*CK, "cd_Credor").join(pairs, "cd_Credor", "inner")
    mv = movement_measures(movements(emp, _years(pagamentos, y0, y1), _years(estorno_pagamento, y0, y1)))
    n = marks.count()
    prior = prior_sums(marks, mv, CK, "dt_Inicio", "dt_Movimento", _MEASURES, rows=n).where(F.col("_n_pay") > 0)
    return prior.join(dealt(emp, n, *CK), CK, "inner").select(
        "dt_Inicio", "cd_Credor", *CK, "nu_Licitacao", "tp_Licitacao", "no_Credor", *_as_of_values()
    )


def creditor_year_audit(
    spine: DataFrame, empenhos: DataFrame, pagamentos: DataFrame, estorno_pagamento: DataFrame
) -> DataFrame:
    """Per (supplier, cut-off, commitment fiscal year): paid and reversed before the cut-off.

    An independent check on the as-of ledger: every amount is judged by its
    own date only, so a reversal dated before the cut-off counts even when its
    payment does not. Sums are NULL if any summed amount is NULL; a side with
    no row is NULL.
    """
    pairs = _spine_pairs(spine)
    emp = empenhos.join(pairs.select("cd_Credor").distinct(), "cd_Credor", "left_semi").select(*CK, "cd_Credor")
    zero = F.lit(0)
    money_null = F.lit(None).cast(_MONEY)
    pay_ev = pagamentos.where(_keys_present(pagamentos, IK)).select(
        *IK, F.col("dt_Pagamento").alias("_d"),
        F.lit(1).alias("_n_pay"), F.col("vl_Pagamento").alias("_pay"),
        F.when(F.col("vl_Pagamento").isNull(), 1).otherwise(0).alias("_z_pay"),
        zero.alias("_n_rev"), money_null.alias("_rev"), zero.alias("_z_rev"),
    )
    rev_src = reversals(estorno_pagamento)
    rev_ev = rev_src.where(_keys_present(rev_src, IK)).select(
        *IK, F.col("dt_Estorno").alias("_d"),
        zero.alias("_n_pay"), money_null.alias("_pay"), zero.alias("_z_pay"),
        F.lit(1).alias("_n_rev"), F.col("vl_Estorno").alias("_rev"),
        F.when(F.col("vl_Estorno").isNull(), 1).otherwise(0).alias("_z_rev"),
    )
    # As in ``movements``: one join on the commitment key, then a window over the instalment keeps
    # reversals whose instalment was paid (whatever the payment's date).
    events = (
        pay_ev.unionByName(rev_ev)
        .join(emp, CK, "inner")
        .withColumn("_paid", F.max("_n_pay").over(Window.partitionBy(*IK)))
        .where((F.col("_paid") > 0) & F.col("_d").isNotNull())
        .select("cd_Credor", "dt_Ano", "_d", "_n_pay", "_pay", "_z_pay", "_n_rev", "_rev", "_z_rev")
    )
    # Cut-offs per (supplier, fiscal year) of its commitments; years without earlier events drop out below.
    # Taking them from the commitments, not the events, keeps the payment scan a single pass.
    marks = emp.select("cd_Credor", "dt_Ano").distinct().join(pairs, "cd_Credor", "inner")
    cols = ["_n_pay", "_pay", "_z_pay", "_n_rev", "_rev", "_z_rev"]
    prior = prior_sums(marks, events, ["cd_Credor", "dt_Ano"], "dt_Inicio", "_d", cols)
    has_pay = F.coalesce(F.col("_n_pay"), zero) > 0
    has_rev = F.coalesce(F.col("_n_rev"), zero) > 0
    return prior.where(has_pay | has_rev).select(
        "cd_Credor",
        "dt_Inicio",
        "dt_Ano",
        to_money(F.when(has_pay & (F.col("_z_pay") == 0), F.col("_pay"))).alias("vl_Pago"),
        to_money(F.when(has_rev & (F.col("_z_rev") == 0), F.col("_rev"))).alias("vl_Estornado"),
    )
