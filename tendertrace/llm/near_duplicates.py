"""Near-duplicate texts: all pairs whose sets of five-word shingles have a Jaccard index of 0.8 or more.

Candidates come from banded MinHash: every text has several short signatures, and two texts meet when one
of them is equal. Signatures are as long as they can be while a pair at the threshold still meets with the
wanted probability. Longer ones match fewer unrelated texts, so none is shorter than the recall calls for.

Texts with equal shingle sets are one class, compared once however many copies there are. Texts that
meet are gathered in groups through links to the smallest member of each prefix, never as pairs; then
every pair within a group is compared exactly on its whole shingle sets. A large group is dealt in
blocks, and each pair of blocks is a task of its own that returns one row per text: how many texts it
matched, and one link that keeps the matched texts connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.frames import by_bytes
from tendertrace.operators.graph import connected_components
from tendertrace.plans.workspace import stored

ODD = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, recall: float, trees: int, longest: int = 16) -> int:
    """The longest prefix with which a pair at the threshold meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, one text after the other, and where each begins.

    A word is a run without ASCII white space. A text of fewer words than a shingle has one shingle of all
    its words; a text without words, or null, has none.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    coded = split.flatten().dictionary_encode()
    own = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    which = coded.indices.to_numpy(zero_copy_only=False)
    filled = (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0)[which]
    bounds = (split.offsets.to_numpy() - split.offsets[0].as_py())
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[filled]
    hashes = own[which[filled]]
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    # The hash of a window is built up word by word; windows begin where enough words of the text are left.
    left = np.repeat(ends, counts) - np.arange(len(hashes))
    first = np.arange(len(hashes)) == np.repeat(ends - counts, counts)
    windows = np.zeros(len(hashes), np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for i in range(words):
        windows = np.where(i < left, _mixed(windows + padded[i : i + len(hashes)]), windows)
    kept = (left >= words) | first
    windows, text = windows[kept], text[kept]
    order = np.lexsort((windows, text))
    windows, text = windows[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (text[1:] != text[:-1])
    return windows[new], np.append(0, np.cumsum(np.bincount(text[new], minlength=len(texts))))


def signatures(docs: DataFrame, key: str, text: str, trees: int, length: int) -> DataFrame:
    """Per text, ``same_a`` and ``same_b`` (equal for equal shingle sets) and ``prefixes``, one hash per tree."""
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 2**63, trees * length + 2, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text, 2 << 20):
            found, starts = shingles(part.column(text))
            some = np.flatnonzero(np.diff(starts))
            if not len(some):
                continue
            at = starts[some]
            same = [np.add.reduceat(_mixed(found * f), at) for f in factors[-2:]]
            prefixes = np.zeros((len(some), trees), np.uint64)
            for i, factor in enumerate(factors[:-2]):
                least = np.minimum.reduceat(_mixed(found * factor), at)
                prefixes[:, i // length] = _mixed(prefixes[:, i // length] + least)
            yield pa.RecordBatch.from_arrays([
                part.column(key).take(pa.array(some)), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * trees, prefixes.view(np.int64).ravel()),
            ], names=["doc", "same_a", "same_b", "prefixes"])

    return docs.select(key, text).where(F.col(key).isNotNull()).mapInArrow(sign, "doc long, same_a long, same_b long, prefixes array<long>")


def linked(sets: list[np.ndarray], threshold: float, apart: np.ndarray | None = None) -> np.ndarray:
    """Which pairs of sorted sets have a Jaccard index of at least ``threshold``, as a boolean matrix.

    ``apart`` has the side of each set if only pairs across the two sides count.
    """
    sizes, flat = np.array([len(s) for s in sets]), np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # an element of one set alone is in no intersection
    _, column = np.unique(column[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(256, (8 << 20) // len(sets))
    for low in range(0, column[-1] + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        member = np.zeros((len(sets), min(step, column[-1] + 1 - low)), np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        common += member @ member.T
    close = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(close, False)
    return close if apart is None else close & (apart[:, None] != apart[None, :])


def _forest(close: np.ndarray) -> np.ndarray:
    """For each row, another row it is linked to, such that these links connect what ``close`` connects.

    The first row of each connected part has itself.
    """
    parent = np.arange(len(close))
    left = np.ones(len(close), bool)
    for root in range(len(close)):
        if left[root]:
            left[root], queue = False, [root]
            while queue:
                at = queue.pop()
                new = np.flatnonzero(close[at] & left)
                left[new], parent[new] = False, at
                queue += new.tolist()
    return parent


def groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, trees: int = 16,
    recall: float = 0.999, block: int = 512,
) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``text_id`` and ``n_links``.

    ``text_id`` is the smallest key among documents with an equal shingle set. ``n_links`` is the number of
    other such sets that are similar to it, and ``class_id`` the smallest key among all documents that
    links connect. Texts without words are alone in their class. Keys are whole numbers; rows with a null
    key have null ids and no links, and rows that share a key should hold the same text.
    """
    signed = stored(signatures(docs, key, text, trees, prefix_length(threshold, recall, trees)), "shingle-signatures")
    same = ["same_a", "same_b"]
    texts = signed.groupBy(*same).agg(F.min("doc").alias("text_id"), F.first("prefixes").alias("prefixes"))
    texts = stored(texts, "shingle-classes")

    # Links to the smallest text of every shared prefix gather the texts that meet.
    met = texts.select("text_id", F.posexplode("prefixes").alias("tree", "prefix"))
    least = met.groupBy("tree", "prefix").agg(F.min("text_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    gathered = connected_components(met.join(least, ["tree", "prefix"]).select("text_id", "least"), "near-duplicate-candidates", "text_id", "least")
    sizes = gathered.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = gathered.join(sizes, "component").select(F.col("vertex").alias("doc"), "component", "blocks")
    # Both sides grow with the corpus, so the join is the same at every size.
    # Small groups share tasks; a larger one has a task for each pair of its blocks.
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (
        docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).join(members.hint("merge"), "doc")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc", "text", "component", "own",
            F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(997))).alias("task"),
            F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("blocks") > 1).alias("large"),
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc").sort_values(["component", "doc"], ignore_index=True)
        found, starts = shingles(pa.array(rows["text"], pa.large_string()))
        doc, results = rows["doc"].to_numpy(), []
        across = rows["own"].to_numpy() if rows["i"].iat[0] != rows["j"].iat[0] else None
        edges = np.append(np.flatnonzero(rows["component"].diff().fillna(1)), len(rows))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            close = linked([found[starts[i] : starts[i + 1]] for i in range(a, b)], threshold, None if across is None else across[a:b])
            if close.any():
                results.append(pd.DataFrame({"doc": doc[a:b], "to": doc[a:b][_forest(close)], "n": close.sum(1)}))
        return pd.concat(results) if results else pd.DataFrame({"doc": [], "to": [], "n": []})

    links = stored(dealt.groupBy("large", "task", "i", "j").applyInPandas(compare, "doc long, to long, n long").where("n > 0"), "near-duplicate-links")
    joined = connected_components(links.select("doc", "to"), "near-duplicates", "doc", "to")
    counted = links.groupBy("doc").agg(F.sum("n").alias("n_links")).join(joined, F.col("doc") == F.col("vertex"))
    classes = texts.join(counted, F.col("text_id") == F.col("doc"), "left").select(
        *same, "text_id", F.coalesce("component", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    known = signed.select("doc", *same).distinct().join(classes, same).select("doc", "class_id", "text_id", "n_links")
    return docs.select(key).join(known, F.col(key) == F.col("doc"), "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("text_id", key).alias("text_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
