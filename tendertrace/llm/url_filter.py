"""URL filtering: explicit rules first, then the reputation of the host.

A host's reputation is the share of its pages with a bad outcome, estimated by empirical Bayes with
beta-binomial priors. The prior of a host is the posterior mean of its registered domain, the
domain's is that of its suffix, and the suffix's that of all pages. How strongly each level is pulled
to the one above follows from how much the shares scatter there. A page is blocked only when even the
lower bound of its host's posterior is high, so a host with little or mixed evidence is let through.

All steps are built-in functions. Pages are counted per host before any shuffle, so a host holding
most pages costs one row per task; the reputation table has one row per host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.frames import fresh
from tendertrace.plans.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Widely used suffixes of several labels under which domains are registered; any last label is one too.
PUBLIC_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com edu gob net org", "au": "com edu gov id net org", "br": "com edu gov jus leg net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or", "il": "ac co gov net org", "in": "ac co gov net org", "jp": "ac co go ne or",
    "kr": "ac co go ne or", "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co govt net org", "pl": "com edu gov net org",
    "sg": "com edu gov net org", "th": "ac co go in or", "tr": "com edu gov net org", "tw": "com edu gov net org",
    "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc", "za": "ac co gov net org",
}.items() for kind in kinds.split())


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and a path prefix, such as ``example.org/es/``; it also fits subdomains."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, rest = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched(url_host: Column, url_path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (``rule``, ``verdict``), or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        hit = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(url_host, url_path), hit).otherwise(found)
    return found


def registered(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain of a host and its suffix: the longest fitting one of ``suffixes``, else the last label."""
    domain, suffix = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    for labels in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        last = F.substring_index(host, ".", -labels)
        fits = last.isin([s for s in suffixes if s.count(".") + 1 == labels])
        domain, suffix = F.when(fits, F.substring_index(host, ".", -labels - 1)).otherwise(domain), F.when(fits, last).otherwise(suffix)
    return domain, suffix


def reputation(outcomes: DataFrame, host: str, bad: str, deviations: float = 2.0, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Per host of ``outcomes``, the posterior ``mean`` and lower ``bound`` of its share of bad pages.

    ``bad`` is a boolean column; pages where it is null are unlabelled, and a host without labelled
    pages has its domain's mean with the uncertainty of the prior alone. The registered domain is
    the suffix and the label before it; ``suffixes`` has those of several labels. The bound lies
    ``deviations`` standard deviations of the beta posterior under its mean.
    """
    domain, suffix = registered(F.col("host"), suffixes)
    hosts = outcomes.groupBy(F.col(host).alias("host")).agg(
        F.count(bad).cast("double").alias("n"), F.coalesce(F.sum(F.col(bad).cast("double")), F.lit(0.0)).alias("k")
    ).withColumns({"domain": domain, "suffix": suffix})

    hosts = stored(hosts, "host-outcomes")  # all levels are sums of these counts

    totals = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = totals(hosts, "suffix", "domain")
    suffixes = totals(domains, "suffix")
    # One pseudo-count each way keeps the corpus's own mean off 0 and 1.
    corpus = totals(suffixes).select(F.coalesce((F.col("k") + 1) / (F.col("n") + 2), F.lit(0.5)))

    def shrunk(known: DataFrame) -> DataFrame:
        """Posterior of each unit from its own counts and the ``prior`` of the level above it."""
        p = F.col("prior")
        # Method of moments: labelled units scatter around their priors by p(1-p)(1/n + (1-1/n)/(strength+1)).
        extra = known.where("n > 1").agg(
            F.sum((F.col("k") / F.col("n") - p) ** 2 - p * (1 - p) / F.col("n")).alias("scatter"),
            F.sum(p * (1 - p) * (1 - 1 / F.col("n"))).alias("most"),
        ).select(F.coalesce(
            F.least(F.lit(1000.0), F.greatest(F.lit(2.0), F.try_divide("most", F.greatest("scatter", F.lit(1e-9))) - 1)), F.lit(2.0)
        ))
        strength = F.col("strength")
        a, b = F.col("k") + strength * p, F.col("n") - F.col("k") + strength * (1 - p)
        return known.withColumn("strength", extra.scalar()).withColumns(
            {"mean": a / (a + b), "deviation": F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))}
        )

    as_prior = lambda df, *keys: df.select(*keys, F.col("mean").alias("prior"))
    of_suffix = as_prior(shrunk(suffixes.withColumn("prior", corpus.scalar())), "suffix")
    of_domain = as_prior(shrunk(domains.join(of_suffix, "suffix")), "domain")
    return shrunk(hosts.join(of_domain, "domain")).select(
        "host", "mean", F.greatest(F.lit(0.0), F.col("mean") - deviations * F.col("deviation")).alias("bound")
    )


def judged(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", bad: str | None = None, limit: float = 0.5, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A fitting rule decides; the longest one wins. Other pages are blocked when the lower bound of
    their host's share of bad pages exceeds ``limit``. ``bad`` names a boolean column of labelled
    outcomes; without it, pages that a rule blocks are the bad ones and pages that a rule allows the
    good ones. Null urls and urls without ``://`` have an empty host and path and are judged by the
    reputation of that empty host. ``suffixes`` are as in ``reputation``. Columns of ``pages`` with the names of the result are replaced.
    """
    hit, outcome, key, bound = (fresh(pages, n) for n in ("_hit", "_outcome", "_host", "_bound"))
    parsed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    parsed = parsed.withColumn(hit, matched(F.col("host"), F.col("path"), rules))
    parsed = parsed.withColumn(outcome, F.col(bad) if bad else F.col(hit)["verdict"] == "block")
    known = reputation(parsed, "host", outcome, suffixes=suffixes).select(F.col("host").alias(key), F.col("bound").alias(bound))
    by_host = F.when(F.col(bound) > limit, "block").otherwise("allow")
    return (
        parsed.join(known, F.col("host") == F.col(key), "left")
        .withColumns({"rule": F.col(hit)["rule"], "verdict": F.coalesce(F.col(hit)["verdict"], by_host)})
        .drop(hit, outcome, key, bound)
    )
