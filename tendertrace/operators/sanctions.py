"""Sanction registries: normalised snapshots, per-party labels and sanction intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.functions import br_date, strip_blank, year_at

CEIS = "CEIS"
CNEP = "CNEP"

# Registry column -> library column.
SANCTION_FIELDS = {
    "cpf_cnpj_sancionado": "cd_Sancionado",
    "nome_informado_orgao": "no_Sancionado",
    "data_inicio_sancao": "dt_Inicio",
    "data_final_sancao": "dt_Final",
}

# Latest representable date, standing for "still in force".
OPEN_END = "9999-12-31"


def sanction_table(snapshot: DataFrame, registry: str) -> DataFrame:
    """One row per snapshot row: registry, id, name and the two dates as trimmed text.

    Surrounding white space is removed and empty strings become NULL; other
    columns are ignored; repeated rows are kept.
    """
    return snapshot.select(
        F.lit(registry).alias("tp_Origem"),
        *[strip_blank(F.col(src)).alias(dst) for src, dst in SANCTION_FIELDS.items()],
    )


def _normalised(snapshot: DataFrame, registry: str) -> DataFrame:
    if "cd_Sancionado" in snapshot.columns:
        return snapshot.select(
            F.lit(registry).alias("tp_Origem"), *[F.col(c) for c in SANCTION_FIELDS.values()]
        )
    return sanction_table(snapshot, registry)


def sanctions_in_years(snapshot: DataFrame, y0: int = 2015, y1: int = 2016) -> DataFrame:
    """One row per sanctioned party whose sanction started in ``[y0, y1]``.

    Rows are first kept when characters 7-10 of the start date read as a year
    in range (other date formats drop out); then, per party id, the row with
    the earliest start date (``dd/MM/yyyy``), then the smallest name, then the
    earliest end date wins, NULLs last. The choice is an aggregate (``min_by``),
    so a party with very many rows is reduced before the shuffle. Dates stay
    text; ids are compared exactly.
    """
    table = _normalised(snapshot, "")
    rows = table.where(year_at("dt_Inicio").between(y0, y1))
    start, end = br_date("dt_Inicio"), br_date("dt_Final")
    name = F.col("no_Sancionado")
    order = F.struct(
        start.isNull(), start, name.isNull(), name, end.isNull(), end,
        F.col("dt_Final").isNull(), F.col("dt_Final"),
    )
    picked = rows.groupBy("cd_Sancionado").agg(
        F.min_by(F.struct("no_Sancionado", "dt_Inicio", "dt_Final"), order).alias("_row")
    )
    return picked.select("cd_Sancionado", "_row.no_Sancionado", "_row.dt_Inicio", "_row.dt_Final")


def sanction_labels(ceis: DataFrame, cnep: DataFrame, y0: int = 2015, y1: int = 2016) -> DataFrame:
    """Parties sanctioned in ``[y0, y1]`` in either registry, tagged by registry.

    A party in both registries appears twice.
    """
    return sanctions_in_years(ceis, y0, y1).withColumn("tp_Origem", F.lit(CEIS)).unionByName(
        sanctions_in_years(cnep, y0, y1).withColumn("tp_Origem", F.lit(CNEP))
    )


def sanction_flags(labels: DataFrame) -> DataFrame:
    """One row per labelled party: which registries hold it and its earliest start date."""
    return labels.groupBy("cd_Sancionado").agg(
        F.max(F.col("tp_Origem") == CEIS).alias("em_CEIS"),
        F.max(F.col("tp_Origem") == CNEP).alias("em_CNEP"),
        F.lit(1).alias("sancionado"),
        F.min(br_date("dt_Inicio")).alias("dt_PrimeiraSancao"),
    )


def sanction_intervals(ceis: DataFrame, cnep: DataFrame) -> DataFrame:
    """Every registry row as a dated interval.

    Start and end are read as ``dd/MM/yyyy``; an unreadable start drops the
    row, a NULL, empty or unreadable end means the sanction is still in force
    (``dt_FinalSancao`` NULL).
    """
    both = _normalised(ceis, CEIS).unionByName(_normalised(cnep, CNEP))
    return both.select(
        "tp_Origem",
        "cd_Sancionado",
        br_date("dt_Inicio").alias("dt_InicioSancao"),
        br_date("dt_Final").alias("dt_FinalSancao"),
    ).where(F.col("dt_InicioSancao").isNotNull() & F.col("cd_Sancionado").isNotNull())


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """Union overlapping intervals per (registry, party) into disjoint ones.

    A date then falls in at most one merged interval, so joining events to
    them never counts an event twice. Open ends are represented by
    ``9999-12-31``.
    """
    end = F.coalesce(F.col("dt_FinalSancao"), F.lit(OPEN_END).cast("date"))
    w = Window.partitionBy("tp_Origem", "cd_Sancionado").orderBy("dt_InicioSancao", "_end")
    ordered = intervals.select("tp_Origem", "cd_Sancionado", "dt_InicioSancao", end.alias("_end"))
    running = ordered.withColumn(
        "_reach", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    starts = running.withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("dt_InicioSancao") > F.col("_reach")), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("tp_Origem", "cd_Sancionado", "_grp").agg(
        F.min("dt_InicioSancao").alias("dt_InicioSancao"), F.max("_end").alias("dt_FinalSancao")
    ).drop("_grp")


# Registry column -> library column, for what identifies one sanction in a registry snapshot.
SANCTION_IDENTITY = {
    "cpf_cnpj_sancionado": "cd_Sancionado",
    "numero_processo": "numero_processo",
    "categoria_sancao": "categoria_sancao",
    "orgao_sancionador": "orgao_sancionador",
    "data_inicio_sancao": "dt_Inicio",
}


def identified_sanctions(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot row: what identifies the sanction, its party's name and its end, as trimmed text.

    Empty text becomes NULL. Repeated rows are kept; ``standing`` chooses among them.
    """
    names = SANCTION_IDENTITY | {"nome_informado_orgao": "no_Sancionado", "data_final_sancao": "dt_Final"}
    return snapshot.select(*[strip_blank(F.col(old)).alias(new) for old, new in names.items()])


def standing(among: Column) -> Column:
    """Of one sanction's rows for which ``among`` holds, the smallest (name, end date) as text, NULLs last.

    An aggregate; NULL if there is no such row.
    """
    name, end = F.col("no_Sancionado"), F.col("dt_Final")
    return F.min_by(F.struct(name, end), F.when(among, F.struct(name.isNull(), name, end.isNull(), end)))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sanctions added, removed or changed between two snapshots of one registry.

    A sanction is identified by party id, case number, category, sanctioning
    body and start date (NULL equals NULL). If a snapshot repeats it, the
    smallest name and end date stand for it; it changed when these differ.
    Both snapshots are reduced in one aggregation, so a sanction with very
    many rows is pre-aggregated and nothing is joined.
    """
    later = F.col("_later")
    both = identified_sanctions(old).withColumn("_later", F.lit(False)).unionByName(
        identified_sanctions(new).withColumn("_later", F.lit(True))
    )
    a, b = F.col("_a"), F.col("_b")
    kind = F.when(a.isNull(), F.lit("adicionada")).when(b.isNull(), F.lit("removida")).when(~a.eqNullSafe(b), F.lit("alterada"))
    return both.groupBy(*SANCTION_IDENTITY.values()).agg(standing(~later).alias("_a"), standing(later).alias("_b")).select(
        *SANCTION_IDENTITY.values(),
        kind.alias("tp_Mudanca"),
        a["dt_Final"].alias("dt_FinalAntes"),
        b["dt_Final"].alias("dt_FinalDepois"),
        a["no_Sancionado"].alias("no_Antes"),
        b["no_Sancionado"].alias("no_Depois"),
    ).where(F.col("tp_Mudanca").isNotNull())
