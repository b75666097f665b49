"""Removing runs of words that an earlier document already has, by compacting a de Bruijn graph.

In the graph, every run of ``least`` words is an edge between two nodes, its first and its last ``least - 1``
words. Where texts agree, they follow the same edges. Most edges are not looked at one by one:

* Each edge is known by the smallest hash of the four-word grams in it, and equal edges by equal grams. Edges
  whose gram stands in one place of the corpus only are left out.
* Neighbouring edges with the same gram don't branch in their text, so they are compacted to one path. Texts
  with an equal path share all of its edges, and only the earliest one keeps them.
* Where a gram has several paths, the graph branches: the paths may still have edges in common. Only there are
  single edges compared, and only those of the earliest text with each path.

Words are parted by ASCII white space. Null and empty texts have no words. Documents are ordered by id; texts
without an id are left whole and take nothing from others. Rows with one id are one document, so they never
lose words to each other. Other columns stay as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendertrace.llm.frames import by_bytes, expanded, fresh, squeezed
from tendertrace.plans.workspace import stored

GRAM = 4
PART = 8 << 20  # bytes of text that are handled at a time
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the place of each text's first word (with one more at the end)."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    starts = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))[split.offsets.to_numpy()]
    return words.filter(filled), starts


def _hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    own = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return own[coded.indices.to_numpy()] if len(own) else np.zeros(0, np.uint64)


class Hashes:
    """Hashes of runs of words: the sum of their words' hashes, each weighted by a power for its place in the run."""

    def __init__(self, words: np.ndarray) -> None:
        grow, self.shrink = (np.cumprod(np.append(np.uint64(1), np.full(len(words), b, np.uint64))) for b in (BASE, INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum(words * grow[:-1]))

    def between(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        runs = (self.sums[stop] - self.sums[start]) * self.shrink[start]
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return runs ^ (runs >> np.uint64(32))

    def of(self, length: int) -> np.ndarray:
        """The hashes of all runs of ``length`` words."""
        return self.between(slice(0, max(0, len(self.sums) - length)), slice(length, None))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _edges(hashes: Hashes, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, places (over all texts) and smallest grams of the runs of ``least`` words that lie within a text."""
    count = starts[-1] - least + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(text[:count] == text[least - 1 :])
    return text[at], at, _smallest(hashes.of(GRAM), least - GRAM + 1)[at].view(np.int64)


def _paths(of: np.ndarray, at: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring edges with the same gram begin, and the number of edges at the end."""
    if not len(of):
        return np.zeros(1, np.int64)
    new = (gram[1:] != gram[:-1]) | (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1)
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(of)]])


def repeated_paths(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 13) -> DataFrame:
    """What documents share with earlier ones: ``doc``, ``copy``, ``start`` and ``stop`` (in words).

    ``copy`` is zero, or where ids are repeated a hash that tells their texts apart. ``key`` is a whole number;
    ``least`` is 5 or more.
    """
    named = docs.where(F.col(key).isNotNull())
    unique = named.groupBy(key).count().where("count > 1").isEmpty()
    copy = F.lit(0).cast("long") if unique else F.xxhash64(text)
    texts = named.select(F.col(key).cast("long").alias("doc"), copy.alias("copy"), F.col(text).alias("text"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The paths of each text: their gram, a hash of all their words, their place and number of edges."""
        for part in by_bytes(batches, "text", PART):
            words, starts = _split(part.column("text"))
            hashes = Hashes(_hashes(words))
            of, at, gram = _edges(hashes, starts, least)
            bounds = _paths(of, at, gram)
            first, edges = bounds[:-1], np.diff(bounds)
            of, at = of[first], at[first]
            row = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[first]), pa.array(hashes.between(at, at + edges + least - 1).view(np.int64)), part.column("doc").take(row),
                 part.column("copy").take(row), pa.array((at - starts[of]).astype(np.int32)), pa.array(edges.astype(np.int32))],
                names=["gram", "words", "doc", "copy", "start", "edges"],
            )

    paths = texts.mapInArrow(follow, "gram long, words long, doc long, copy long, start int, edges int")
    shared = paths.groupBy("gram").count().where("count > 1").select("gram")
    found = stored(paths.join(shared, "gram"), "shared-paths")
    kinds = found.groupBy("gram", "words").agg(F.min("doc").alias("source"), F.max("doc").alias("latest"))
    branching = found.groupBy("gram").agg((F.min("words") != F.max("words")).alias("branching"))
    known = kinds.join(branching, "gram").where("branching or source < latest").drop("latest")
    judged = stored(found.join(known, ["gram", "words"]).where("branching or doc > source").select(
        "doc", "copy", "start", "edges", (F.col("doc") > F.col("source")).alias("later")), "judged-paths")
    whole = judged.where("later").select("doc", "copy", "start", (F.col("start") + F.col("edges") + least - 1).alias("stop"))
    return whole.unionByName(_repeated_edges(texts, judged.where("not later"), least))


def _repeated_edges(texts: DataFrame, paths: DataFrame, least: int) -> DataFrame:
    """The edges of some ``paths`` that an earlier document has in another one of them."""
    lists = paths.groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "edges")).alias("paths"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in expanded(batches, "text", "size", PART):
            words, starts = _split(part.column("text"))
            lists = part.column("paths")
            of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            first, edges = (lists.flatten().field(c).to_numpy() for c in ("start", "edges"))
            ends = np.append(0, np.cumsum(edges))
            at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first, edges)
            of = np.repeat(of, edges)
            hashes = Hashes(_hashes(words)).of(least)[at + starts[of]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), part.column("doc").take(pa.array(of)), part.column("copy").take(pa.array(of)), pa.array(at.astype(np.int32))],
                names=["edge", "doc", "copy", "start"],
            )

    edges = squeezed(texts, "text", "size").join(lists, ["doc", "copy"]).mapInArrow(compare, "edge long, doc long, copy long, start int")
    edges = stored(edges, "branching-edges")
    sources = edges.groupBy("edge").agg(F.min("doc").alias("source"), F.max("doc").alias("latest")).where("source < latest")
    return edges.join(sources, "edge").where("doc > source").select("doc", "copy", "start", (F.col("start") + least).alias("stop"))


def without_paths(docs: DataFrame, paths: DataFrame, key: str = "doc_id", text: str = "text", kept: str = "kept", n_words: str = "n_words", n_removed: str = "n_removed") -> DataFrame:
    """``docs`` with the words that are left (joined by single spaces), the number of words and of those removed."""
    given = docs.columns
    doc, copy, spans, size = (fresh(docs, c) for c in ("_doc", "_copy", "_spans", "_size"))
    lists = paths.groupBy(F.col("doc").alias(doc), F.col("copy").alias(copy)).agg(F.collect_list(F.struct("start", "stop")).alias(spans))
    own = fresh(docs, "_own")
    rows = squeezed(docs.withColumn(own, F.xxhash64(text)), text, size).join(
        lists, (F.col(key).cast("long") == F.col(doc)) & F.col(copy).isin(F.lit(0), F.col(own)), "left"
    ).select(*given, size, spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in expanded(batches, text, size, PART):
            words, starts = _split(part.column(text))
            lists = part.column(spans)
            begin = np.repeat(starts[:-1], pc.list_value_length(lists).fill_null(0).to_numpy())
            start, stop = (lists.flatten().field(c).to_numpy() + begin for c in ("start", "stop"))
            depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
            stay = np.cumsum(depth)[:-1] == 0
            ends = np.append(0, np.cumsum(stay))[starts]
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(stay)))
            total, rest = np.diff(starts), np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in given), pc.binary_join(left, " "), pa.array(total), pa.array(total - rest)],
                names=[*given, kept, n_words, n_removed],
            )

    more = [T.StructField(kept, T.StringType()), T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())]
    return rows.mapInArrow(cut, T.StructType([*docs.schema, *more]))
