"""Market indicators over spending, tenders, bids and contracts.

Group-level statistics are computed in two stages wherever a distinct count or
a per-member total is involved: first per (group, member), then per group.
Both stages aggregate partially before shuffling, so neither a hot group nor
a hot member is ever collected whole on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.functions import municipality, normalise_name, to_money
from tendertrace.schemas import CK, IK, NO_TENDER, TK

ITEM = [*TK, "cd_Item", "cd_SubGrupoItem"]


def municipality_year_spending(ledger: DataFrame) -> DataFrame:
    """Net money paid per municipality and fiscal year, with commitment and creditor counts."""
    per_creditor = (
        ledger.withColumn("cd_Municipio", municipality("cd_UGestora"))
        .groupBy("cd_Municipio", "dt_Ano", "cd_Credor")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("vl_Pago").alias("_p"), F.sum("vl_Estornado").alias("_e"))
    )
    grouped = per_creditor.groupBy("cd_Municipio", "dt_Ano").agg(
        F.sum("_n").alias("qt_Empenhos"),
        F.count("cd_Credor").alias("qt_Credores"),
        F.coalesce(F.sum("_p"), F.lit(0)).alias("_p"),
        F.coalesce(F.sum("_e"), F.lit(0)).alias("_e"),
    )
    return grouped.select(
        "cd_Municipio", "dt_Ano",
        F.col("qt_Empenhos").cast("bigint").alias("qt_Empenhos"),
        F.col("qt_Credores").cast("bigint").alias("qt_Credores"),
        to_money("_p").alias("vl_Pago"), to_money("_e").alias("vl_Estornado"),
        to_money(F.col("_p") - F.col("_e")).alias("vl_Liquido"),
    )


def top_suppliers_per_municipality(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` creditors with the highest net receipts per municipality (ties by id).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so only ``k`` candidates per municipality and task move.
    """
    net = (
        ledger.withColumn("cd_Municipio", municipality("cd_UGestora"))
        .groupBy("cd_Municipio", "cd_Credor")
        .agg(F.sum(F.coalesce(F.col("vl_Pago"), F.lit(0)) - F.coalesce(F.col("vl_Estornado"), F.lit(0))).alias("_v"))
    )
    w = Window.partitionBy("cd_Municipio").orderBy(F.col("_v").desc(), F.col("cd_Credor").asc())
    return (
        net.withColumn("posicao", F.row_number().over(w))
        .where(F.col("posicao") <= k)
        .select("cd_Municipio", F.col("posicao").cast("int"), "cd_Credor", to_money("_v").alias("vl_Liquido"))
    )


def unit_supplier_concentration(empenhos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Herfindahl index and largest share of each buying unit's yearly positive payments."""
    pay = pagamentos.where(F.col("vl_Pagamento") > 0).select(*CK, "vl_Pagamento")
    per_supplier = (
        pay.join(empenhos.select(*CK, "cd_Credor"), CK, "inner")
        .groupBy("cd_UGestora", "dt_Ano", "cd_Credor")
        .agg(F.sum("vl_Pagamento").alias("_v"))
    )
    grouped = per_supplier.groupBy("cd_UGestora", "dt_Ano").agg(
        F.count(F.lit(1)).alias("qt_Fornecedores"),
        F.sum("_v").alias("_t"),
        F.sum(F.pow(F.col("_v").cast("double"), 2)).alias("_sq"),
        F.max("_v").alias("_max"),
    )
    total = F.col("_t").cast("double")
    return grouped.where(F.col("_t") > 0).select(
        "cd_UGestora", "dt_Ano",
        F.col("qt_Fornecedores").cast("bigint"),
        to_money("_t").alias("vl_Total"),
        (F.col("_sq") / (total * total)).alias("hhi"),
        (F.col("_max").cast("double") / total).alias("pr_Maior"),
    )


def single_bidder_tenders(licitacao: DataFrame, participantes: DataFrame) -> DataFrame:
    """Tenders whose participations name exactly one distinct supplier."""
    single = (
        participantes.where(F.col("nu_Licitacao") != NO_TENDER)
        .select(*TK, "nu_CPFCNPJ")
        .distinct()
        .groupBy(*TK)
        .agg(F.count("nu_CPFCNPJ").alias("_n"), F.min("nu_CPFCNPJ").alias("nu_CPFCNPJ"))
        .where(F.col("_n") == 1)
    )
    return licitacao.where(F.col("nu_Licitacao") != NO_TENDER).join(single, TK, "inner").select(
        *TK, "dt_Ano", "vl_Licitacao", "nu_CPFCNPJ"
    )


def bid_price_spread(propostas: DataFrame) -> DataFrame:
    """Per tender item and lot: bid rows, distinct suppliers, price range and relative spread."""
    per_supplier = propostas.groupBy(*ITEM, "nu_CPFCNPJ").agg(
        F.count(F.lit(1)).alias("_n"), F.min("vl_Ofertado").alias("_lo"), F.max("vl_Ofertado").alias("_hi")
    )
    grouped = per_supplier.groupBy(*ITEM).agg(
        F.sum("_n").alias("qt_Lances"),
        F.count("nu_CPFCNPJ").alias("qt_Fornecedores"),
        F.min("_lo").alias("vl_Min"),
        F.max("_hi").alias("vl_Max"),
    )
    lo = F.col("vl_Min")
    return grouped.select(
        *ITEM,
        F.col("qt_Lances").cast("bigint"),
        F.col("qt_Fornecedores").cast("bigint"),
        "vl_Min",
        "vl_Max",
        F.when(lo != 0, (F.col("vl_Max") - lo).cast("double") / lo.cast("double")).alias("pr_Spread"),
    )


def winner_bid_rank(winners: DataFrame, propostas: DataFrame) -> DataFrame:
    """How each inferred winner's lowest item bids ranked against the other suppliers' lowest bids.

    ``posicao`` on an item is 1 + the number of other suppliers whose lowest
    bid is strictly lower, so a winner is first exactly when its lowest bid
    equals the item's lowest bid. Bids are read once and reduced to one row per
    item and supplier before the item's minimum is taken over them.
    """
    lowest = (
        propostas.where(F.col("vl_Ofertado").isNotNull())
        .groupBy(*ITEM, "nu_CPFCNPJ")
        .agg(F.min("vl_Ofertado").alias("_m"))
        .withColumn("_floor", F.min("_m").over(Window.partitionBy(*ITEM)))
    )
    wins = winners.select(*TK, F.col("cd_Credor").alias("nu_CPFCNPJ")).distinct()
    first = F.when(F.col("_m") == F.col("_floor"), 1).otherwise(0)
    return (
        lowest.join(wins, [*TK, "nu_CPFCNPJ"], "left_semi")
        .groupBy(*TK, F.col("nu_CPFCNPJ").alias("cd_Credor"))
        .agg(F.count(F.lit(1)).alias("qt_Itens"), F.sum(first).alias("qt_Primeiro"))
        .select(
            *TK, "cd_Credor",
            F.col("qt_Itens").cast("bigint"),
            F.col("qt_Primeiro").cast("bigint"),
            (F.col("qt_Primeiro") / F.col("qt_Itens")).alias("pr_Primeiro"),
        )
    )


def supplier_canonical_names(empenhos: DataFrame) -> DataFrame:
    """One display name per creditor: its most used normalised spelling (ties: smallest text).

    ``qt_Grafias`` counts the distinct raw spellings; a creditor without any name has none and a NULL name.
    """
    raw = (
        empenhos.groupBy("cd_Credor", "no_Credor")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", normalise_name("no_Credor"))
    )
    per_norm = raw.groupBy("cd_Credor", "_norm").agg(F.sum("_n").alias("_n"), F.count("no_Credor").alias("_raw"))
    most_used = F.when(F.col("_norm").isNotNull(), F.struct((-F.col("_n")).alias("a"), F.col("_norm").alias("b")))
    return per_norm.groupBy("cd_Credor").agg(
        F.min_by("_norm", most_used).alias("no_Canonico"), F.sum("_raw").cast("bigint").alias("qt_Grafias")
    )


def tender_cycle_time(licitacao: DataFrame, empenhos: DataFrame) -> DataFrame:
    """Days from tender approval to its first dated commitment, per buying unit and tender year."""
    first = (
        empenhos.where(F.col("dt_Empenho").isNotNull())
        .groupBy(*TK)
        .agg(F.min("dt_Empenho").alias("_first"))
    )
    days = (
        licitacao.where(F.col("dt_Homologacao").isNotNull())
        .join(first, TK, "inner")
        .select("cd_UGestora", "dt_Ano", F.datediff("_first", "dt_Homologacao").alias("_d"))
    )
    return days.groupBy("cd_UGestora", "dt_Ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("qt_Licitacoes"),
        F.avg("_d").alias("md_Dias"),
        F.max("_d").cast("int").alias("max_Dias"),
    )


def approx_suppliers_per_unit(empenhos: DataFrame) -> DataFrame:
    """Distinct creditors per buying unit and fiscal year.

    Counted exactly, in two steps: a sketch is off by more than 5 % on some of the many small units.
    """
    return empenhos.select("cd_UGestora", "dt_Ano", "cd_Credor").distinct().groupBy("cd_UGestora", "dt_Ano").agg(
        F.count("cd_Credor").cast("bigint").alias("qt_Credores")
    )


def contract_value_quantiles(contratos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of contract value per signing year.

    ``accuracy`` bounds the rank error by ``1/accuracy`` of the year's rows.
    """
    value = F.col("vl_TotalContrato").cast("double")
    q = F.percentile_approx(value, [0.25, 0.5, 0.75, 0.9], accuracy)
    grouped = contratos.where(F.col("vl_TotalContrato").isNotNull()).groupBy("dt_Ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("qt_Contratos"), q.alias("_q")
    )
    return grouped.select(
        "dt_Ano", "qt_Contratos",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


SAMPLE_COLUMNS = ["cd_UGestora", "dt_Ano", "nu_Contrato", "nu_CPFCNPJ", "dt_Assinatura", "vl_TotalContrato"]


def contract_sample_by_year(contratos: DataFrame, fraction: float = 0.01, seed: int = 20140101) -> DataFrame:
    """A reproducible stratified sample of about ``fraction`` of each signing year's contracts.

    A row is kept when a seeded hash of its content falls below ``fraction``;
    of the other rows of each year the one with the smallest hash is kept too,
    so every year with contracts contributes. The same input and seed give the
    same rows, whatever the partitioning. Rows are read and grouped once:
    sampled rows by content, all others by year.
    """
    hashed = contratos.select(*SAMPLE_COLUMNS, F.xxhash64(F.lit(seed), *SAMPLE_COLUMNS).alias("_h")).withColumn(
        "_u", F.abs(F.col("_h") % 1_000_000_007) / F.lit(1_000_000_007.0)
    )
    sampled = F.col("_u") < fraction
    grouped = hashed.groupBy("dt_Ano", F.when(sampled, F.col("_h")).alias("_sampled")).agg(
        F.min_by(F.struct(*SAMPLE_COLUMNS), F.struct("_u", "_h")).alias("_row"), F.count(F.lit(1)).alias("_n")
    )
    copies = F.when(F.col("_sampled").isNotNull(), F.col("_n")).otherwise(1).cast("int")
    return grouped.select(F.explode(F.array_repeat("_row", copies)).alias("_row")).select("_row.*")


def monthly_spending_rollup(pagamentos: DataFrame) -> DataFrame:
    """Paid amounts by municipality, year and month, with year, municipality and grand subtotals.

    ``nivel`` is 0 for months, 1 for years, 2 for municipalities and 3 for
    the grand total.
    """
    dated = pagamentos.where(F.col("dt_Pagamento").isNotNull()).select(
        municipality("cd_UGestora").alias("cd_Municipio"),
        F.year("dt_Pagamento").alias("ano"),
        F.month("dt_Pagamento").alias("mes"),
        "vl_Pagamento",
    )
    rolled = dated.rollup("cd_Municipio", "ano", "mes").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("qt_Pagamentos"),
        to_money(F.coalesce(F.sum("vl_Pagamento"), F.lit(0))).alias("vl_Pago"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select("cd_Municipio", "ano", "mes", level.cast("int").alias("nivel"), "qt_Pagamentos", "vl_Pago")


def supplier_year_activity(
    licitacao: DataFrame,
    participantes: DataFrame,
    propostas: DataFrame,
    contratos: DataFrame,
    winners: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Per supplier and year: participations, bids, wins, contracts and net receipts side by side."""
    names = ["_p", "_b", "_w", "_c", "_v"]

    def shaped(df: DataFrame, who: str, year: F.Column, **values: F.Column) -> DataFrame:
        return df.select(
            F.col(who).alias("nu_CPFCNPJ"), year.alias("ano"),
            *[(values.get(n, F.lit(0) if n != "_v" else F.lit(None).cast("decimal(18,2)"))).alias(n) for n in names],
        )

    part = shaped(participantes.select(*TK, "dt_Ano", "nu_CPFCNPJ").distinct(), "nu_CPFCNPJ", F.col("dt_Ano"), _p=F.lit(1))
    bids = shaped(
        propostas.select(*TK, "nu_CPFCNPJ").join(licitacao.select(*TK, "dt_Ano"), TK, "inner"),
        "nu_CPFCNPJ", F.col("dt_Ano"), _b=F.lit(1),
    )
    wins = shaped(
        winners.where((F.col("nu_Licitacao") != NO_TENDER) & F.col("min_dt_Empenho").isNotNull())
        .select(*TK, "cd_Credor", "min_dt_Empenho").distinct(),
        "cd_Credor", F.year("min_dt_Empenho"), _w=F.lit(1),
    )
    cont = shaped(contratos, "nu_CPFCNPJ", F.col("dt_Ano"), _c=F.lit(1))
    money = shaped(
        ledger, "cd_Credor", F.col("dt_Ano"),
        _v=F.col("vl_Pago") - F.coalesce(F.col("vl_Estornado"), F.lit(0)),
    )
    union = part.unionByName(bids).unionByName(wins).unionByName(cont).unionByName(money)
    grouped = union.where(F.col("ano").isNotNull()).groupBy("nu_CPFCNPJ", "ano").agg(*[F.sum(n).alias(n) for n in names])
    return grouped.select(
        "nu_CPFCNPJ", F.col("ano").cast("int"),
        F.col("_p").cast("bigint").alias("qt_Participacoes"),
        F.col("_b").cast("bigint").alias("qt_Lances"),
        F.col("_w").cast("bigint").alias("qt_Vitorias"),
        F.col("_c").cast("bigint").alias("qt_Contratos"),
        to_money(F.coalesce(F.col("_v"), F.lit(0))).alias("vl_Liquido"),
    )


def lower_medians(counted: DataFrame, keys: list[str], min_prices: int = 1) -> DataFrame:
    """The lower median price (``vl_Mediana``) per group of at least ``min_prices`` prices.

    ``counted`` has one row per group and distinct price (``vl_Ofertado``) with
    the number of its occurrences (``_c``). The median is the smallest price
    whose running count reaches half of the group's prices, so the window sorts
    distinct prices, however often each occurs.
    """
    ordered = Window.partitionBy(*keys).orderBy("vl_Ofertado")
    running = counted.select(
        "*",
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    half = F.ceil(F.col("_n") / 2)
    return running.where(
        (F.col("_n") >= min_prices) & (F.col("_upto") >= half) & (F.col("_upto") - F.col("_c") < half)
    ).select(*keys, F.col("vl_Ofertado").alias("vl_Mediana"))


def outlier_bids(propostas: DataFrame, factor: int | Decimal = 3, min_prices: int = 3) -> DataFrame:
    """Bids priced above ``factor`` times the lower median of their item's prices.

    Items need at least ``min_prices`` non-null prices; items with a zero
    median are skipped. Prices are first counted per (item, price), which
    collapses repeated prices before any shuffle.
    """
    priced = propostas.where(F.col("vl_Ofertado").isNotNull())
    counted = priced.groupBy(*ITEM, "vl_Ofertado").agg(F.count(F.lit(1)).alias("_c"))
    medians = lower_medians(counted, ITEM, min_prices).where(F.col("vl_Mediana") != 0)
    p, m = priced.alias("p"), medians.alias("m")
    null_safe = [F.col(f"p.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ITEM]
    joined = p.join(m, null_safe, "inner").select(
        *[F.col(f"p.{c}") for c in ITEM], "p.nu_CPFCNPJ", "p.vl_Ofertado", "m.vl_Mediana"
    )
    return joined.where(F.col("vl_Ofertado") > F.col("vl_Mediana") * F.lit(Decimal(factor))).select(
        *ITEM, "nu_CPFCNPJ", "vl_Ofertado", "vl_Mediana",
        (F.col("vl_Ofertado").cast("double") / F.col("vl_Mediana").cast("double")).alias("razao"),
    )


def supplier_first_seen(
    licitacao: DataFrame, participantes: DataFrame, empenhos: DataFrame, contratos: DataFrame
) -> DataFrame:
    """The first dated appearance of each supplier and where it was seen.

    Sources, in tie-breaking order: participations (dated by their tender's
    approval), commitments and contracts.
    """
    origins = ["participacao", "empenho", "contrato"]
    part = participantes.select(*TK, "nu_CPFCNPJ").join(
        licitacao.where(F.col("dt_Homologacao").isNotNull()).select(*TK, "dt_Homologacao"), TK, "inner"
    ).select("nu_CPFCNPJ", F.col("dt_Homologacao").alias("_d"), F.lit(0).alias("_o"))
    emp = empenhos.where(F.col("dt_Empenho").isNotNull()).select(
        F.col("cd_Credor").alias("nu_CPFCNPJ"), F.col("dt_Empenho").alias("_d"), F.lit(1).alias("_o")
    )
    cont = contratos.where(F.col("dt_Assinatura").isNotNull()).select(
        "nu_CPFCNPJ", F.col("dt_Assinatura").alias("_d"), F.lit(2).alias("_o")
    )
    first = (
        part.unionByName(emp).unionByName(cont)
        .where(F.col("nu_CPFCNPJ").isNotNull())
        .groupBy("nu_CPFCNPJ")
        .agg(F.min(F.struct("_d", "_o")).alias("_f"))
    )
    origin = F.element_at(F.array(*[F.lit(o) for o in origins]), F.col("_f._o") + 1)
    return first.select("nu_CPFCNPJ", F.col("_f._d").alias("dt_Primeira"), origin.alias("origem"))


def signed_in_force() -> F.Column:
    """Whether contract ``c`` was signed while sanction ``s`` of its supplier was in force."""
    return (
        (F.col("c.nu_CPFCNPJ") == F.col("s.cd_Sancionado"))
        & (F.col("s.dt_InicioSancao") <= F.col("c.dt_Assinatura"))
        & (F.col("s.dt_FinalSancao").isNull() | (F.col("c.dt_Assinatura") <= F.col("s.dt_FinalSancao")))
    )


def contracts_during_sanction(contratos: DataFrame, intervals: DataFrame) -> DataFrame:
    """Contracts signed while one of the supplier's sanctions was in force (one row per match)."""
    return contratos.alias("c").join(intervals.alias("s"), signed_in_force(), "inner").select(
        "c.cd_UGestora", "c.dt_Ano", "c.nu_Contrato", "c.nu_CPFCNPJ", "c.dt_Assinatura", "c.vl_TotalContrato",
        "s.tp_Origem", "s.dt_InicioSancao", "s.dt_FinalSancao",
    )


def payments_to_sanctioned(empenhos: DataFrame, pagamentos: DataFrame, merged: DataFrame) -> DataFrame:
    """Per supplier and registry, payments dated while it was under sanction.

    ``merged`` holds disjoint intervals (see ``sanctions.merged_intervals``),
    so each payment is counted once per registry even where sanctions overlap.
    Payments are first reduced to one row per (supplier, day), which bounds
    the range join of the busiest supplier by its number of paid days.
    """
    daily = (
        pagamentos.where(F.col("dt_Pagamento").isNotNull())
        .select(*CK, "dt_Pagamento", "vl_Pagamento")
        .join(empenhos.select(*CK, "cd_Credor"), CK, "inner")
        .groupBy("cd_Credor", "dt_Pagamento")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("vl_Pagamento").alias("_v"))
    )
    p = daily.alias("p")
    m = merged.alias("m")
    cond = (
        (F.col("p.cd_Credor") == F.col("m.cd_Sancionado"))
        & F.col("p.dt_Pagamento").between(F.col("m.dt_InicioSancao"), F.col("m.dt_FinalSancao"))
    )
    return (
        p.join(m, cond, "inner")
        .groupBy(F.col("p.cd_Credor").alias("cd_Credor"), F.col("m.tp_Origem").alias("tp_Origem"))
        .agg(F.sum("p._n").cast("bigint").alias("qt_Pagamentos"), to_money(F.sum("p._v")).alias("vl_Pago"))
    )


def contract_term_overruns(contratos: DataFrame, empenhos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Payments made after the end of term of every contract a supplier holds on a tender.

    Per (tender, supplier) with contracts, the end of term is the latest
    ``pr_Vigencia`` of its contracts (pairs with an open-ended contract are
    skipped; the placeholder tender is excluded). Payments on the supplier's
    commitments of that tender dated after it are counted and summed
    (NULL amounts skipped). Only pairs with such payments are returned.
    """
    terms = (
        contratos.where(F.col("nu_Licitacao") != NO_TENDER)
        .groupBy(*TK, F.col("nu_CPFCNPJ").alias("cd_Credor"))
        .agg(F.max("pr_Vigencia").alias("dt_FimVigencia"), F.count("pr_Vigencia").alias("_dated"),
             F.count(F.lit(1)).alias("_all"))
        .where(F.col("_dated") == F.col("_all"))
        .drop("_dated", "_all")
    )
    paid = (
        pagamentos.where(F.col("dt_Pagamento").isNotNull())
        .select(*CK, "dt_Pagamento", "vl_Pagamento")
        .join(empenhos.select(*CK, *TK[1:], "cd_Credor"), CK, "inner")
        .groupBy(*TK, "cd_Credor", "dt_Pagamento")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("vl_Pagamento").alias("_v"))
    )
    late = paid.join(terms, [*TK, "cd_Credor"], "inner").where(F.col("dt_Pagamento") > F.col("dt_FimVigencia"))
    return late.groupBy(*TK, "cd_Credor", "dt_FimVigencia").agg(
        F.sum("_n").cast("bigint").alias("qt_PagamentosApos"),
        to_money(F.sum("_v")).alias("vl_PagoApos"),
        F.max("dt_Pagamento").alias("dt_UltimoPagamento"),
    )


def unit_supplier_loyalty(empenhos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Share of each buying unit's yearly payments that went to suppliers it had paid in an earlier year.

    Only positive payment amounts count. Per (unit, year): the number of
    suppliers paid, how many of them are new to the unit that year, and the
    share of the year's total paid to returning suppliers.
    """
    per_supplier = (
        pagamentos.where(F.col("vl_Pagamento") > 0)
        .select(*CK, "vl_Pagamento")
        .join(empenhos.select(*CK, "cd_Credor"), CK, "inner")
        .groupBy("cd_UGestora", "dt_Ano", "cd_Credor")
        .agg(F.sum("vl_Pagamento").alias("_v"))
    )
    # The first year the unit paid the supplier: a window over at most one row per year of the pair,
    # so the payments are read once instead of feeding both sides of a self-join.
    tagged = per_supplier.withColumn(
        "_first", F.min("dt_Ano").over(Window.partitionBy("cd_UGestora", "cd_Credor"))
    )
    returning = F.col("_first") < F.col("dt_Ano")
    grouped = tagged.groupBy("cd_UGestora", "dt_Ano").agg(
        F.count(F.lit(1)).alias("qt_Fornecedores"),
        F.sum(F.when(returning, 0).otherwise(1)).alias("qt_Novos"),
        F.sum("_v").alias("_t"),
        F.sum(F.when(returning, F.col("_v")).otherwise(F.lit(0))).alias("_r"),
    )
    return grouped.select(
        "cd_UGestora", "dt_Ano",
        F.col("qt_Fornecedores").cast("bigint"),
        F.col("qt_Novos").cast("bigint"),
        to_money("_t").alias("vl_Total"),
        (F.col("_r").cast("double") / F.col("_t").cast("double")).alias("pr_Recorrentes"),
    )
