"""Compressing vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

Components are scaled and rounded down to integers, so sums, distances and ties are exact and the codebooks
don't depend on how the table is partitioned.

Rounds of assigning parts and moving entries need not visit every part. Blocks of vectors are turned once into
metric trees, one for each part position. A tree is built from the middle out: about as many anchors as the
square root of the points take over the points nearest to them; each anchor's points become a subtree, and
subtrees are joined in pairs into ever larger balls. A ball keeps its centre, radius, sum and count. In a round, a
ball inherits the entries that may still be nearest to one of its points. An entry is struck off once another
one is nearer everywhere in the ball. With one entry left, the ball's sum and count are added to it as a whole.

Vectors that are null or hold null or non-finite components take no part. All others must have the same number
of components, a multiple of the number of parts, each below 2**27 in size once scaled. Repeated ids are
separate vectors; where ids decide, ties go to the smaller vector. With fewer vectors than entries, there are
fewer entries; an empty table has neither codes nor entries.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tendertrace.plans.workspace import stored

LEAF = 64  # points of a ball that is not divided further
BLOCK = 8192  # vectors that share a set of trees
SLACK = 1e-9  # covers rounding of centres and radii


class Tree(NamedTuple):
    """Points in the order of the leaves, and the balls over them. The last ball holds all points."""

    points: np.ndarray
    order: np.ndarray  # each point's place in the block
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    children: np.ndarray  # of a leaf: -1 and -1
    start: np.ndarray  # of a leaf: its points
    stop: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """The tree over the rows of ``points``."""
    exact, points = points, points.astype(np.float64)
    balls, order, placed = [], [], 0

    def leaf(own: np.ndarray) -> int:
        nonlocal placed
        centre, start = points[own].mean(0), placed
        radius = np.sqrt(((points[own] - centre) ** 2).sum(1).max())
        order.append(own)
        placed += len(own)
        balls.append((centre, radius, exact[own].sum(0), len(own), (-1, -1), start, start + len(own)))
        return len(balls) - 1

    def grow(own: np.ndarray) -> int:
        if len(own) <= LEAF:
            return leaf(own)
        groups = anchored(points[own])
        if len(groups) == 1:
            return leaf(own)
        return joined([grow(own[g]) for g in groups])

    def joined(roots: list[int]) -> int:
        """Joins the two balls that fit the smallest ball together until one is left."""
        centre = np.array([balls[r][0] for r in roots])
        radius = np.array([balls[r][1] for r in roots])
        size = np.array([balls[r][3] for r in roots], np.float64)

        def around(i: int) -> tuple[np.ndarray, np.ndarray]:
            """Centres and radii of the balls that would hold ball ``i`` and each other one."""
            share = (size / (size + size[i]))[:, None]
            middle = centre * share + centre[i] * (1 - share)
            to_own = np.sqrt(((middle - centre[i]) ** 2).sum(1)) + radius[i]
            return middle, np.maximum(to_own, np.sqrt(((middle - centre) ** 2).sum(1)) + radius)

        cost = np.array([around(i)[1] for i in range(len(roots))])
        np.fill_diagonal(cost, np.inf)
        for _ in range(len(roots) - 1):
            i, j = divmod(int(cost.argmin()), len(roots))
            middle, wide = around(i)
            a, b = roots[i], roots[j]
            balls.append((middle[j], wide[j], balls[a][2] + balls[b][2], balls[a][3] + balls[b][3], (a, b), 0, 0))
            roots[i], centre[i], radius[i], size[i] = len(balls) - 1, middle[j], wide[j], size[i] + size[j]
            gone = np.isinf(cost[i]) & np.isinf(cost[:, i])
            cost[i] = cost[:, i] = np.where(gone, np.inf, around(i)[1])
            cost[j] = cost[:, j] = np.inf
            cost[i, i] = np.inf
        return len(balls) - 1

    grow(np.arange(len(points)))
    order = np.concatenate(order)
    centre, radius, total, count, children, start, stop = map(np.array, zip(*balls, strict=True))
    return Tree(exact[order], order, centre, radius, np.column_stack([total, count]), children, start, stop)


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """The points dealt to anchors; each new anchor is the point farthest from its own one."""
    anchors = [points.mean(0)]
    far = np.sqrt(((points - anchors[0]) ** 2).sum(1))
    owner = np.zeros(len(points), np.int64)
    for new in range(1, int(np.sqrt(len(points))) + 1):
        farthest = int(far.argmax())
        if far[farthest] == 0:
            break
        anchor = points[farthest]
        # A point nearer to its anchor than half of the way to the new one can't change sides.
        half = np.sqrt(((np.array(anchors) - anchor) ** 2).sum(1)) / 2
        asked = np.flatnonzero(far > half[owner] * (1 - SLACK))
        distance = np.sqrt(((points[asked] - anchor) ** 2).sum(1))
        nearer = distance < far[asked]
        owner[asked[nearer]], far[asked[nearer]] = new, distance[nearer]
        anchors.append(anchor)
    turn = np.argsort(owner, kind="stable")
    return np.split(turn, np.flatnonzero(np.diff(owner[turn])) + 1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry and exact squared distance; ties go to the lower index."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold these sums exactly up to 2**53, which is the usual case and far faster.
    kind = np.float64 if 4 * points.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    x, c = points.astype(kind), entries.astype(kind)
    squares = (x**2).sum(1)[:, None] - 2 * (x @ c.T) + (c**2).sum(1)
    best = squares.argmin(1)
    return best, squares[np.arange(len(x)), best].astype(np.int64)


def descend(tree: Tree, entries: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Which balls belong to one entry as a whole, and which points must be compared one by one.

    Returns pairs of balls and their entries, and the places of the other points.
    """
    places = entries.astype(np.float64)
    apart = np.sqrt(((places[:, None] - places) ** 2).sum(2))
    balls, possible = np.array([len(tree.radius) - 1]), np.ones((1, len(entries)), bool)
    owned, loose = [], []
    while len(balls):
        squares = np.where(possible, ((tree.centre[balls][:, None] - places) ** 2).sum(2), np.inf)
        best = squares.argmin(1)
        lead = squares - squares[np.arange(len(balls)), best][:, None]
        reach = 2 * tree.radius[balls][:, None] * apart[best]
        possible &= lead <= reach + SLACK * (1 + reach + np.where(possible, squares, 0))
        whole = possible.sum(1) == 1
        owned.append((balls[whole], best[whole]))
        balls, possible = balls[~whole], possible[~whole]
        leaf = tree.children[balls, 0] < 0
        loose += [np.arange(a, b) for a, b in zip(tree.start[balls[leaf]], tree.stop[balls[leaf]], strict=True)]
        balls, possible = tree.children[balls[~leaf]].ravel(), np.repeat(possible[~leaf], 2, axis=0)
    return owned, np.concatenate(loose) if loose else np.zeros(0, np.int64)


def shares(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the points nearest to it, followed by their number."""
    result = np.zeros((len(entries), tree.total.shape[1]), np.int64)
    owned, loose = descend(tree, entries)
    for balls, entry in owned:
        np.add.at(result, entry, tree.total[balls])
    entry, _ = nearest(tree.points[loose], entries)
    np.add.at(result[:, :-1], entry, tree.points[loose])
    result[:, -1] += np.bincount(entry, minlength=len(entries))
    return result


def assigned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's entry and squared distance, in the order of the block."""
    owned, loose = descend(tree, entries)
    code = np.full(len(tree.points), -1)
    for balls, entry in owned:
        balls, entry = list(balls), list(entry)
        while balls:
            ball, own = balls.pop(), entry.pop()
            if tree.children[ball, 0] < 0:
                code[tree.start[ball] : tree.stop[ball]] = own
            else:
                balls += tree.children[ball].tolist()
                entry += [own, own]
    code[loose] = nearest(tree.points[loose], entries)[0]
    error = ((tree.points - entries[code]) ** 2).sum(1)
    codes, errors = np.empty_like(code), np.empty_like(error)
    codes[tree.order], errors[tree.order] = code, error
    return codes, errors


def _packed(trees: list[Tree]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **{f"{part}.{name}": value for part, tree in enumerate(trees) for name, value in tree._asdict().items()})
    return file.getvalue()


def _trees(packed: bytes, parts: int) -> list[Tree]:
    with np.load(io.BytesIO(packed)) as file:
        return [Tree(*(file[f"{part}.{name}"] for name in Tree._fields)) for part in range(parts)]


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(whole).max(initial=0) >= 2**27:
        raise ValueError("vectors have components too large to be scaled")
    return whole.astype(np.int64)


def usable(vector: str) -> F.Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def blocks(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Up to ``BLOCK`` vectors a row: ``rows`` holds their other columns, ``trees`` the trees of all part positions."""
    others = [c for c in vectors.columns if c != vector]
    schema = T.StructType([T.StructField("rows", T.ArrayType(T.StructType([vectors.schema[c] for c in others]))), T.StructField("trees", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def build(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        column = batch.column(vector)
        sizes = np.diff(column.offsets.to_numpy())
        if len(set(sizes.tolist())) > 1 or sizes[0] % parts:
            raise ValueError(f"vectors must have one number of components, a multiple of {parts}")
        whole = scaled(column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1), scale)
        trees = [build_tree(x) for x in np.split(whole, parts, axis=1)]
        kind = arrow.field("rows").type
        held = pa.StructArray.from_arrays([batch.column(c).cast(f.type) for c, f in zip(others, kind.value_type, strict=True)], fields=list(kind.value_type))
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), held, type=kind), pa.array([_packed(trees)], pa.binary())], schema=arrow
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                if count + part.num_rows > BLOCK:
                    yield build(rows)
                    rows, count = [], 0
                if part.num_rows:
                    rows.append(part)
                    count += part.num_rows
        if rows:
            yield build(rows)

    return vectors.mapInArrow(gather, schema)


def fit(trees: DataFrame, entries: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (by part, entry and component) after some rounds of assigning parts and moving entries."""
    for _ in range(rounds):
        now = entries

        def add(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*now.shape[:2], now.shape[2] + 1), np.int64)
            for batch in batches:
                for packed in batch.column("trees"):
                    sums += np.stack([shares(t, e) for t, e in zip(_trees(packed.as_py(), len(now)), now, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "total"])

        found = trees.select("trees").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        sums = np.zeros((*now.shape[:2], now.shape[2] + 1), np.int64)
        for cell, total in found.collect():  # one number for each component of the codebooks
            sums.flat[cell] = total
        count = sums[:, :, -1:]
        entries = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), now)
    return entries


def first_entries(vectors: DataFrame, key: str, vector: str, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest keys, by part, entry and component."""
    first = [r[0] for r in vectors.orderBy(key, vector).limit(entries).select(vector).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    return scaled(np.array(first), scale).reshape(len(first), parts, -1).swapaxes(0, 1)


def compressed(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """The usable vectors with ``code`` in place of the vector, and the codebooks.

    ``code`` is a binary value with one byte for each part; ``error`` the squared distance to the vector that it
    stands for, in scaled components. Columns of these names are replaced. There are at most 256 ``entries``.
    """
    rows = vectors.where(usable(vector)).drop("code", "error")
    books = first_entries(rows, key, vector, parts, entries, scale)
    others = [c for c in rows.columns if c != vector]
    schema = T.StructType([*(rows.schema[c] for c in others), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not books.size:
        return rows.where(F.lit(False)).select(*others, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), books
    trees = stored(blocks(rows, vector, parts, scale), "vector-trees")
    books = fit(trees, books, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch.column("trees")):
                found = [assigned(t, e) for t, e in zip(_trees(packed.as_py(), parts), books, strict=True)]
                codes, errors = np.column_stack([f[0] for f in found]).astype(np.uint8), sum(f[1] for f in found)
                held = batch.column("rows").slice(i, 1).flatten()
                bounds = np.arange(len(codes) + 1, dtype=np.int32) * parts
                code = pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays([*held.flatten(), code, pa.array(errors)], names=schema.fieldNames())

    return trees.mapInArrow(encode, schema), books
