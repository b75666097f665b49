"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into two halves and each half has its own codebook, so ``k`` centroids a half make
``k * k`` cells. A query walks the pairs of centroids by the sum of its two half scores, best first,
with a heap, until the visited cells hold enough vectors. Those vectors are then ranked by their exact
inner product in double precision.

Equal vectors are searched once: only the smallest ids of each distinct vector can be among the
nearest, so a vector that fills a large part of the table neither crowds a cell nor is compared with
itself over and over. The codebooks are fitted on a bounded sample; every row is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.plans.workspace import stored


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """``k`` centroids (fewer if there are fewer points) by Lloyd's k-means."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        owner = nearest_centroid(points, centroids)
        counts = np.bincount(owner, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, points)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def walk(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]``, largest first, until they hold ``enough`` vectors.

    The heap has the best unvisited pair of each started row of the (sorted) score table.
    """
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b, k = first[by_first], second[by_second], len(second)
    heap, cells, found = [(-(a[0] + b[0]), 0, 0)], [], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * k + int(by_second[j])
        if counts[cell]:
            cells.append(cell)
            found += int(counts[cell])
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
        if j + 1 < k:
            heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
    return cells


def half_scores(v: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """Inner products of each half of ``v`` with the centroids of its codebook."""
    x, half = np.asarray(v, np.float32), books[0].shape[1]
    return [books[0] @ x[:half], books[1] @ x[half:]]


def reach(
    v: np.ndarray, books: list[np.ndarray], counts: np.ndarray, enough: int, first_block: np.ndarray, n_blocks: np.ndarray
) -> tuple[np.ndarray, np.float32]:
    """The blocks that hold the cells ``v`` visits, and the lowest score among these cells."""
    first, second = half_scores(v, books)
    cells = np.array(walk(first, second, counts, enough))
    spans = np.zeros(first_block[-1] + n_blocks[-1] + 1, np.int64)
    np.add.at(spans, first_block[cells], 1)
    np.add.at(spans, first_block[cells] + n_blocks[cells], -1)
    return np.flatnonzero(np.cumsum(spans)), first[cells[-1] // len(second)] + second[cells[-1] % len(second)]


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` largest scores, ties to smaller ids."""
    if len(scores) > top:
        rest = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    else:
        rest = np.arange(len(scores))
    return rest[np.lexsort((ids[rest], -scores[rest]))][:top]


def search(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", top: int = 20,
    share: float = 0.5, least: int = 1000, sample: int = 20_000, block: int = 8192,
) -> DataFrame:
    """The ``top`` nearest other rows of every row that ``is_query`` holds for.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``key`` and ``score``; ties go to smaller
    keys. Rows with unusable vectors, null keys or another number of components than most of the
    sample take no part. Each query looks at the cells that hold the best ``share`` of the distinct
    vectors, and at ``least`` so many. Half of them find about 95 % of the true neighbours of vectors without any clusters; the
    more clustered the vectors, the smaller the share may be. The codebooks are fitted on ``sample``
    vectors, those with the smallest hash of the key.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("q")
    )
    drawn = rows.select("v", F.xxhash64("id").alias("h")).orderBy("h").limit(sample).select("v").toPandas()["v"]
    empty = "query_id long, rank int, " + f"{key} long, score double"
    if drawn.empty:
        return spark.createDataFrame([], empty)
    size = int(drawn.map(len).mode()[0])
    points = np.stack([x for x in drawn if len(x) == size]).astype(np.float32)
    rows, half = rows.where(F.size("v") == size), size // 2

    # The ids of each distinct vector: enough to fill the ranks, one to spare for the query itself.
    copies = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= top + 1)
    distinct = copies.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("rep"))
    queries = rows.where("q").join(distinct.select("v", "rep"), "v").select("id", "rep")
    asked = rows.where("q").groupBy("v").agg(F.lit(True).alias("asked"))
    distinct = distinct.join(asked, "v", "left").select("rep", "v", "ids", F.coalesce("asked", F.lit(False)).alias("asked"))

    total = rows.count()
    k = int(np.clip(np.sqrt(total / 12), 64, 1024))
    books = [codebook(np.ascontiguousarray(p), k) for p in (points[:, :half], points[:, half:])]
    width = len(books[1])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"]).astype(np.float32)
                owners = [nearest_centroid(p, c) for p, c in zip((x[:, :half], x[:, half:]), books, strict=True)]
                yield batch.assign(cell=owners[0] * width + owners[1])

    placed = stored(distinct.mapInPandas(place, "rep long, v array<float>, ids array<long>, asked boolean, cell int"), "nearest")
    # At most k * k rows, whatever the number of vectors.
    held = placed.groupBy("cell").count().toPandas()
    counts = np.zeros(len(books[0]) * width, np.int64)
    counts[held["cell"]] = held["count"]
    enough = max(least, int(np.ceil(share * counts.sum())))
    # Neighbouring cells share a block, and a cell larger than a block is dealt over several.
    ends = np.cumsum(counts)
    first_block = (ends - counts) // block
    n_blocks = np.maximum(1, -(-counts // block))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [reach(v, books, counts, enough, first_block, n_blocks) for v in batch["v"]]
            yield batch.assign(blocks=[f[0] for f in found], least=np.array([f[1] for f in found], np.float32))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            yield batch.assign(block=first_block[cell] + batch["rep"].to_numpy() % n_blocks[cell])

    def rank(entries: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(asking):
            x, ids, cell = np.stack(entries["v"]).astype(np.float64), entries["rep"].to_numpy(), entries["cell"].to_numpy()
            one, two = cell // width, cell % width
            for at in range(0, len(asking), 64):
                some = asking.iloc[at : at + 64]
                scores = np.stack(some["v"]).astype(np.float64) @ x.T
                for rep, v, least, row in zip(some["rep"], some["v"], some["least"], scores, strict=True):
                    first, second = half_scores(v, books)
                    visited = np.flatnonzero(first[one] + second[two] >= np.float32(least))
                    best = visited[_best(ids[visited], row[visited], top + 1)]
                    found.append((np.full(len(best), rep), ids[best], x[best] @ v.astype(np.float64)))
        columns = zip(*found, strict=True) if found else [[np.zeros(0)]] * 3
        return pd.DataFrame(dict(zip(["asker", "rep", "score"], map(np.concatenate, columns), strict=True)))

    # Queries of one block are dealt over tasks too, so that no group grows with the number of queries.
    parts = max(1, -(-placed.where("asked").count() // 32_768))
    # A query carries the lowest score of its cells, not their list, which would grow with the table.
    asking = placed.where("asked").select("rep", "v").mapInPandas(
        probe, "rep long, v array<float>, blocks array<long>, least float"
    ).select(F.explode("blocks").alias("block"), "rep", "v", "least", F.pmod(F.xxhash64("rep"), F.lit(parts)).alias("part"))
    entries = placed.select("rep", "v", "cell").mapInPandas(deal, "rep long, v array<float>, cell int, block long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>"))
    )
    near = entries.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(
        rank, "asker long, rep long, score double"
    )
    order = lambda by, key: Window.partitionBy(by).orderBy(F.desc("score"), key)
    best = near.withColumn("n", F.row_number().over(order("asker", "rep"))).where(F.col("n") <= top + 1).drop("n")
    named = best.join(placed.select("rep", "ids"), "rep").select("asker", "score", F.explode("ids").alias("id"))
    first = named.withColumn("n", F.row_number().over(order("asker", "id"))).where(F.col("n") <= top + 1)
    lists = first.groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("near"))
    # Each row that shares the asking vector takes the list without itself.
    return (
        queries.withColumnRenamed("rep", "asker").join(lists, "asker")
        .select(F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, top).alias("near"))
        .select("query_id", F.posexplode("near").alias("i", "x"))
        .select("query_id", (F.col("i") + 1).alias("rank"), F.col("x.id").alias(key), F.col("x.score").alias("score"))
    )
