"""Vector codes against plain rounds over all parts."""

from __future__ import annotations

import numpy as np
import pytest

from tendertrace.llm import vector_codes


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).normal(0, 900, (3000, 5)),
    np.random.default_rng(2).normal(0, 5, (2000, 3)) + np.random.default_rng(3).integers(0, 6, (2000, 1)) * 4000,
    np.random.default_rng(4).integers(0, 3, (1000, 2)),
    np.zeros((300, 4)), np.ones((1, 2)), np.random.default_rng(5).integers(-(2**26), 2**26, (500, 3)),
], ids=["spread", "clustered", "ties", "equal", "one", "large"])
def test_trees_assign_points_as_a_plain_search(points):
    points = points.astype(np.int64)
    entries = points[:9]
    tree = vector_codes.build_tree(points)
    squares = ((points[:, None] - entries) ** 2).sum(2)
    want = squares.argmin(1)
    code, error = vector_codes.assigned(tree, entries)
    assert (code == want).all() and (error == squares.min(1)).all()
    shares = vector_codes.shares(tree, entries)
    for i in range(len(entries)):
        assert shares[i].tolist() == [*points[want == i].sum(0), (want == i).sum()]


def test_whole_balls_are_owned_where_points_are_clustered():
    rng = np.random.default_rng(6)
    points = (rng.normal(0, 5, (4000, 4)) + rng.integers(0, 8, (4000, 1)) * 5000).astype(np.int64)
    entries = np.repeat(np.arange(8)[:, None] * 5000, 4, axis=1)
    _, loose = vector_codes.descend(vector_codes.build_tree(points), entries)
    assert len(loose) == 0


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[50:60] = vectors[:10]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [float("nan")] * 8, "x"), (-3, [None] * 8, "x"), (-4, [float("inf")] + [0.0] * 7, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(4)
    coded, books = vector_codes.compressed(df, parts=4, entries=5, rounds=3)
    got = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    whole, codes, errors = np.floor(vectors.astype(float) * 4096).astype(int), [], 0
    for part, book in zip(np.split(whole, 4, axis=1), books, strict=True):
        entries = part[:5].copy()
        for _ in range(3):
            own = ((part[:, None] - entries) ** 2).sum(2).argmin(1)
            entries = np.array([part[own == k].sum(0) // (own == k).sum() if (own == k).any() else entries[k] for k in range(5)])
        assert (book == entries).all()
        squares = ((part[:, None] - entries) ** 2).sum(2)
        codes.append(squares.argmin(1))
        errors = errors + squares.min(1)
    assert got == {i: ([int(c[i]) for c in codes], errors[i]) for i in range(300)}
    few, books = vector_codes.compressed(df.where("vec_id in (3, 4)"), parts=4)
    assert few.count() == 2 and books.shape == (4, 2, 2) and {r.error for r in few.collect()} == {0}
    assert vector_codes.compressed(df.where("vec_id < 0"))[0].count() == 0
