"""Quality rules whose limits follow the data: quantile sketches per source and language set them.

Each document is measured (symbols, capitals, word length, repetition). What is usual for a measure
differs by language and source, so no fixed cut-off is applied. Each (language, source) group gets a
KLL sketch of every measure; sketches merge, so a language's sketch is the merged sketches of its
sources and the corpus's sketch merges those. A document fails when it lies far outside what its own
group shows. Groups with few documents use their language's limits, then the corpus's.

Everything is a built-in function: the measures are computed within the row, the sketches are
partial aggregates (a group holding most of the corpus is reduced before the shuffle), and the
limits table, one row per group, is joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.frames import bind, fresh
from tendertrace.plans.workspace import stored

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


UPPER = (*(i / 100 for i in range(50, 100)), 0.995, 1.0)  # quantiles between which gaps are looked for
CLEAR = 2.0


@dataclass(frozen=True)
class Measure:
    """A share or rate of the text that is cut off where the group's own values leave a clear gap.

    Going up from the median (or down, for a lower limit), the first gap between quantiles that is ``CLEAR`` times
    as wide as all values before it sets the limit in its middle. Without such a gap there is none. ``unit`` is
    added to the width, so that a group whose values are all equal doesn't take the least difference for a gap.
    """

    name: str
    unit: float
    lower: bool = False

    def limit(self, sketch: Column) -> Column:
        sign = -1 if self.lower else 1
        at = lambda q: sign * F.kll_sketch_get_quantile_double(sketch, F.lit(1 - q if self.lower else q))
        quantiles = F.array(*map(at, UPPER))

        def first_gap(found: Column, i: Column) -> Column:
            low, high = found["q"][i], found["q"][i + 1]
            return F.when(high - low >= CLEAR * (low - found["start"] + self.unit), (low + high) / 2)

        steps = F.sequence(F.lit(0), F.lit(len(UPPER) - 2))
        gaps = bind(F.struct(quantiles.alias("q"), at(0.1).alias("start")), lambda x: F.filter(F.transform(steps, lambda i: first_gap(x, i)), F.isnotnull))
        return sign * F.get(gaps, F.lit(0))


MEASURES = (
    Measure("symbols_per_word", 0.03),
    Measure("capitals_per_char", 0.05),
    Measure("chars_per_word", 1.0),
    Measure("chars_per_word", 1.0, lower=True),
    Measure("dup_line_share", 0.1),
)


def _repeat_words(words: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more."""

    def marked(windows: Column) -> Column:
        same = lambda pairs, p, i: F.get(pairs, i)["h"] == p["h"]
        repeated = bind(
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda pairs: F.filter(pairs, lambda p, i: same(pairs, p, i - 1) | same(pairs, p, i + 1)),
        )
        places = F.transform(repeated, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.size(F.array_distinct(F.flatten(places)))
        )

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(F.transform(starts, lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])), marked)


def measured(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``column`` of counts over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (lines with a word), ``n_dup_lines`` (of those, lines equal to an
    earlier one) and ``n_repeat_words``. A null text counts as empty: all counts are 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, f"{SPACE}+"), "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    of_words = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    counts = bind(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda c: F.struct(
        c["w"]["n_words"].alias("n_words"),
        c["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        c["l"]["n_lines"].alias("n_lines"),
        c["l"]["n_dup_lines"].alias("n_dup_lines"),
        c["w"]["n_repeat_words"].alias("n_repeat_words"),
    ))
    return docs.withColumn(column, counts)


def _value(counts: Column, measure: str) -> Column:
    per = lambda part, whole: F.coalesce(F.try_divide(counts[part].cast("double"), counts[whole].cast("double")), F.lit(0.0))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "capitals_per_char": per("n_capitals", "word_chars"),
        "chars_per_word": per("word_chars", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
    }[measure]


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def limits(docs: DataFrame, column: str, group_by: tuple[str, str] = ("lang", "source"), least: int = 200) -> DataFrame:
    """Per (language, source) group, an array of limits in the order of ``MEASURES``.

    Learns from documents that pass ``base_failed``. Groups of fewer than ``least`` such documents
    take the limits of their language, and those of small languages take the corpus's.
    """
    lang, source = group_by
    names = sorted({m.name for m in MEASURES})
    usable = docs.select(
        F.col(lang).alias("lang"), F.col(source).alias("source"),
        *[F.when(~base_failed(F.col(column)), _value(F.col(column), n)).alias(n) for n in names],
    )
    groups = usable.groupBy("lang", "source").agg(
        F.count(names[0]).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]
    )
    merged = lambda df, *keys: df.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names]
    )

    def bounds(df: DataFrame, name: str) -> DataFrame:
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*keys, F.when(F.col("n") >= (least if keys else 1), F.array(*[m.limit(F.col(m.name)) for m in MEASURES])).alias(name))

    languages = merged(groups, "lang")
    own, of_lang, of_all = bounds(groups, "own"), bounds(languages, "of_lang"), bounds(merged(languages), "of_all")
    return (
        own.join(of_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .select("lang", "source", F.coalesce("own", "of_lang", of_all.scalar()).alias("limits"))
    )


def judged(docs: DataFrame, column: str, kept: str, group_by: tuple[str, str] = ("lang", "source"), least: int = 200) -> DataFrame:
    """Measured documents with a boolean ``kept``: within all limits of their group and not ``base_failed``.

    ``docs`` is read twice, for the limits and for the verdicts, so pass a stored table.
    """
    lang, source, bound = fresh(docs, "_lang"), fresh(docs, "_source"), fresh(docs, "_limits")
    # Stored, so that its size is known before the join: while it is small, the texts need no shuffle.
    table = stored(limits(docs, column, group_by, least).toDF(lang, source, bound), "quality-limits")
    outside = F.lit(False)
    for i, m in enumerate(MEASURES):
        value, limit = _value(F.col(column), m.name), F.col(bound)[i]
        outside = outside | F.coalesce(value < limit if m.lower else value > limit, F.lit(False))
    return (
        docs.join(table, F.col(group_by[0]).eqNullSafe(F.col(lang)) & F.col(group_by[1]).eqNullSafe(F.col(source)), "left")
        .withColumn(kept, ~base_failed(F.col(column)) & ~outside)
        .drop(lang, source, bound)
    )
