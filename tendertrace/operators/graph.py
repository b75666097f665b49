"""Co-bidding graph: supplier pairs that enter the same tenders, and their groups.

Pairs are counted directly: the suppliers of each tender are paired, and pairs are added up with partial
aggregates. Suppliers that entered too few tenders to reach the wanted number are left out first. The
work is the number of (tender, pair) combinations, which the counts need in any case.

Groups are connected components of the pairs. Rings are groups whose members all entered the same tenders.
Cores are the densest parts: every member has many partners within the core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.functions.partitions import dealt
from tendertrace.plans.workspace import stored
from tendertrace.schemas import NO_TENDER, TK


SPREAD = 4  # tasks that share the pairs of one tender


def tender_incidence(participantes: DataFrame) -> DataFrame:
    """Distinct (tender, supplier) participations, placeholder tender excluded."""
    return (
        participantes.where(F.col("nu_Licitacao") != NO_TENDER)
        .select(*TK, F.col("nu_CPFCNPJ").alias("_s"))
        .where(F.col("_s").isNotNull())
        .distinct()
    )


def cobidding_pairs(participantes: DataFrame, min_common: int = 3) -> DataFrame:
    """Unordered supplier pairs sharing at least ``min_common`` distinct tenders.

    Returns ``fornecedor_a < fornecedor_b``, the shared count, each supplier's
    distinct tender count and the Jaccard index of their tender sets.
    """
    inc = tender_incidence(participantes)
    sizes = inc.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
    enough = sizes.where(F.col("_n") >= min_common)
    known = inc.join(enough, "_s")
    # A tender with very many entrants is dealt over several tasks by the second supplier.
    dealt = lambda name, n: [*TK, F.col("_s").alias(name), F.col("_n").alias(n)]
    salt = F.pmod(F.xxhash64("_s"), F.lit(SPREAD))
    left = known.select(*dealt("a", "qt_A"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_salt"))
    right = known.select(*dealt("b", "qt_B"), salt.cast("int").alias("_salt"))
    counted = (
        left.join(right, [*TK, "_salt"]).where(F.col("a") < F.col("b"))
        .groupBy("a", "b", "qt_A", "qt_B").agg(F.count(F.lit(1)).alias("qt_Comuns"))
    )
    return counted.where(F.col("qt_Comuns") >= min_common).select(
        F.col("a").alias("fornecedor_a"),
        F.col("b").alias("fornecedor_b"),
        F.col("qt_Comuns").cast("bigint"),
        F.col("qt_A").cast("bigint"),
        F.col("qt_B").cast("bigint"),
        (F.col("qt_Comuns") / (F.col("qt_A") + F.col("qt_B") - F.col("qt_Comuns"))).alias("jaccard"),
    )


def connected_components(edges: DataFrame, job: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    ``edges`` holds (``src``, ``dst``) rows of comparable ids; isolated vertices do not appear. Returns
    ``vertex`` and ``component``. Two steps alternate until nothing changes. The large step links each
    vertex's larger neighbours to the smallest vertex around it, the small step links its smaller
    neighbours to that one. Chains halve with every round, so rounds grow with the logarithm of the
    longest path, and the number of edges never grows. Minima are partial aggregates joined back, so a
    vertex with very many neighbours is not gathered in one task. Each round is stored in the shared
    folder under ``job``, which cuts the lineage.
    """
    u, v = F.col("u"), F.col("v")
    links = stored(
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (u != v)).distinct(), job
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            return links.select(u.alias("vertex"), v.alias("component")).union(links.select(v, v).distinct())
        state = found
        both = links.union(links.select("v", "u"))
        around = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where(v > u).join(around, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where(v != F.col("m")).select("v", "m").union(smallest)
        links = stored(small.toDF("u", "v").distinct(), job)


def cobidding_components(
    participantes: DataFrame, min_common: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Groups of suppliers linked by co-bidding pairs with Jaccard index >= ``min_jaccard``.

    One row per linked supplier: ``id_Grupo`` is the smallest supplier id of
    its component and ``qt_Membros`` the component's size.
    """
    pairs = cobidding_pairs(participantes, min_common).where(F.col("jaccard") >= min_jaccard)
    comp = connected_components(pairs, "cobidding-components", "fornecedor_a", "fornecedor_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("qt_Membros"))
    return comp.join(sizes, "component", "inner").select(
        F.col("vertex").alias("nu_CPFCNPJ"), F.col("component").alias("id_Grupo"), "qt_Membros"
    )


def bidding_rings(participantes: DataFrame, min_common: int = 3, min_members: int = 3) -> DataFrame:
    """Groups of suppliers that entered at least ``min_common`` tenders together.

    A group is reported if no further supplier entered all of its common tenders, so a smaller group stands beside
    a larger one only if it has more tenders in common. Returns ``fornecedores`` (ascending ids), their number and
    the number of common tenders.

    Groups grow from the empty one. A group is joined by one more supplier and, at once, by all others that entered
    every common tender left. It is kept if none of these comes before that supplier and that supplier comes after the
    one added before, so each group is found once and smaller sets with the same tenders are never listed. Each group
    carries its tenders as rows, and only counts of suppliers are brought together, so no task holds a whole group's.
    """
    entered = tender_incidence(participantes)
    enough = entered.groupBy("_s").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common)
    tenders = entered.join(enough, "_s").groupBy(*TK).agg(F.collect_list("_s").alias("others"))
    # ``others`` are a tender's suppliers outside the group, ``last`` is the supplier that was added to it.
    rows = stored(tenders.select(F.lit(0).cast("long").alias("group"), F.lit(None).cast("string").alias("last"), "others"), "bidding-ring-tenders")
    groups = rows.sparkSession.range(1).select(F.col("id").alias("group"), F.array().cast("array<string>").alias("members"), F.col("id").alias("n"))
    found = groups.limit(0)
    after = F.filter("others", lambda x: F.col("last").isNull() | (x > F.col("last")))
    while True:
        added = rows.select("group", "others", F.explode(after).alias("next"))
        pairs = rows.agg(F.sum(F.size("others") * F.size(after))).first()[0] or 0
        counts = stored(
            dealt(added.select("group", "next", F.explode("others").alias("other")), pairs, "group", "next", "other")
            .groupBy("group", "next", "other").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common), "bidding-ring-counts"
        )
        common = counts.where(F.col("next") == F.col("other")).select("group", "next", "n")
        closed = (
            counts.join(common, ["group", "next", "n"]).groupBy("group", "next", "n").agg(F.collect_list("other").alias("joined"), F.min("other").alias("first"))
            .where(F.col("first") == F.col("next")).join(groups.select("group", "members"), "group")
        )
        new = stored(closed.withColumn("id", F.monotonically_increasing_id()), "bidding-ring-groups")
        if new.isEmpty():
            break
        groups = new.select(F.col("id").alias("group"), F.concat("members", "joined").alias("members"), "n")
        found = found.union(groups)
        rest = added.join(new.select("group", "next", "id", "joined"), ["group", "next"]).select(
            F.col("id").alias("group"), F.col("next").alias("last"), F.array_except("others", "joined").alias("others")
        )
        rows = stored(rest.where(F.exists("others", lambda x: x > F.col("last"))), "bidding-ring-tenders")
    return found.select(F.array_sort("members").alias("fornecedores"), F.size("members").alias("qt_Fornecedores"), F.col("n").alias("qt_Comuns")).where(
        F.col("qt_Fornecedores") >= min_members
    )


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """How deep every vertex of an undirected graph lies in its dense parts.

    ``edges`` holds each pair of different vertices once. Returns ``vertex``, its number of neighbours ``degree``
    and ``core``: the largest k for which some set of vertices contains it and gives each member k neighbours within
    the set.

    Every vertex starts with its degree and then takes, again and again, the largest h for which h of its neighbours
    have at least h. These numbers only fall, and stop at the core numbers whatever the order of work. Neighbours are
    counted by their number before they are shuffled, so a vertex with very many neighbours stays a short list.
    """
    ends = edges.select(F.col(src).alias("vertex"), F.col(dst).alias("other"))
    both = stored(ends.union(ends.select("other", "vertex")), "core-edges")
    degrees = stored(both.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree")), "core-degrees")
    cores, total = degrees.select("vertex", F.col("degree").alias("core")), None
    from_top = Window.partitionBy("vertex").orderBy(F.desc("core"))
    while (now := cores.agg(F.sum("core")).first()[0]) != total:
        total = now
        around = both.join(cores.withColumnRenamed("vertex", "other"), "other").groupBy("vertex", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = around.select("vertex", F.least("core", F.sum("n").over(from_top)).alias("core"))
        cores = stored(reached.groupBy("vertex").agg(F.max("core").alias("core")), "core-numbers")
    return degrees.join(cores, "vertex")


def core_components(edges: DataFrame, cores: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every vertex, the smallest one connected to it through vertices of its own core number or more.

    ``cores`` has ``vertex`` and ``core``. Returns ``vertex`` and ``component``.

    An edge belongs to the lower core number of its ends, and a level needs the edges of all higher ones. Levels are
    therefore halved: the components of a range's upper half are found first and stand for their members in the lower
    half. All ranges of one size are searched together, so the number of searches is the logarithm of the highest core
    number, and each sees every edge at most once.
    """
    of = lambda end, name: cores.select(F.col("vertex").alias(end), F.col("core").alias(name))
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).join(of("a", "ka"), "a").join(of("b", "kb"), "b")
    links = stored(links.select("a", "b", F.least("ka", "kb").alias("level")), "core-links")
    members = cores.select("vertex", F.col("core").alias("level"), F.col("vertex").alias("label"))
    top = int(cores.agg(F.max("core")).first()[0] or 0)
    for bit in range(top.bit_length() - 1, -2, -1):
        # The last search has one level in each range, and all of its edges count.
        span = F.shiftright("level", bit + 1)
        upper = F.col("level").bitwiseAND(1 << bit) != 0 if bit >= 0 else F.lit(True)
        ends = links.where(upper).select(F.struct(span.alias("span"), F.col("a").alias("id")).alias("src"), F.struct(span.alias("span"), F.col("b").alias("id")).alias("dst"))
        found = connected_components(ends, "core-components").select(F.col("vertex.span").alias("span"), F.col("vertex.id").alias("id"), F.col("component.id").alias("to"))

        def relabelled(df: DataFrame, column: str) -> DataFrame:
            changes = ~upper if bit >= 0 else upper
            keyed = df.join(found, changes & (span == F.col("span")) & (F.col(column) == F.col("id")), "left")
            return keyed.withColumn(column, F.coalesce("to", column)).select(*df.columns)

        members = stored(relabelled(members, "label"), "core-members")
        if bit >= 0:
            links = stored(relabelled(relabelled(links, "a"), "b").where("a != b").distinct(), "core-links")
    return members.select("vertex", F.col("label").alias("component"))


def cobidding_cores(participantes: DataFrame, min_common: int = 3) -> DataFrame:
    """The densest groups of suppliers that enter the same tenders.

    One row per supplier that shares at least ``min_common`` tenders with another: ``qt_Vizinhos`` such partners, its
    core number ``nr_Nucleo`` and ``id_Grupo``, the smallest supplier id in the connected part of that core.
    """
    pairs = stored(cobidding_pairs(participantes, min_common).select(F.col("fornecedor_a").alias("src"), F.col("fornecedor_b").alias("dst")), "cobidding-edges")
    cores = stored(core_numbers(pairs), "cobidding-cores")
    return cores.join(core_components(pairs, cores), "vertex").select(
        F.col("vertex").alias("nu_CPFCNPJ"), F.col("degree").alias("qt_Vizinhos"), F.col("core").cast("int").alias("nr_Nucleo"),
        F.col("component").alias("id_Grupo"),
    )
