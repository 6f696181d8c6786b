"""Approximate nearest neighbours against all products. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from seamline.llm import multi_index


def nearest(rows, k):
    """Each query's best rows by exact product, ties to smaller ids."""
    out = {}
    for q in (i for i in rows if i % 20 == 0):
        out[q] = sorted((-float(np.dot(rows[q], rows[i])), i) for i in rows if i != q)[:k]
    return out


def test_finds_most_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "GROUP", 200)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = {i: (centres[i % 30] + rng.normal(0, 0.3, 16)).tolist() for i in range(1500)}
    copies = {i: rows[7] for i in range(2000, 2600)}
    frame = spark.createDataFrame([(i, v, 0.0) for i, v in (rows | copies).items()], "vec_id long, embedding array<double>, score double")
    got = multi_index.nearest_neighbours(frame.repartition(4), F.col("vec_id") % 20 == 0, k=10).collect()
    want = nearest(rows | copies, 10)
    assert len(got) == 10 * len(want)
    found = {(r["query_id"], r["vec_id"]) for r in got}
    assert np.mean([(q, i) in found for q, best in want.items() for _, i in best]) >= 0.9
    for r in got:
        assert abs(r["score"] - np.dot((rows | copies)[r["query_id"]], (rows | copies)[r["vec_id"]])) < 1e-9


def test_all_cells_give_exact_ranks_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.integers(-3, 4, 5).astype(float).tolist() for i in range(1, 300)}
    rows = {i: v for i, v in rows.items() if any(v)}
    odd = [(320, None), (340, [0.0] * 5), (360, [None] * 5), (380, [float("nan")] * 5), (400, [float("inf")] * 5), (420, []),
           (None, [1.0] * 5)]
    frame = spark.createDataFrame([*rows.items(), (20, rows[20]), (21, rows[21]), *odd], "vec_id long, embedding array<float>")
    got = multi_index.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=7, recall=1.0)
    want = sorted((q, n + 1, i, -s) for q, best in nearest(rows, 7).items() for n, (s, i) in enumerate(best))
    assert sorted(map(tuple, got.collect())) == want


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in multi_index.nearest_neighbours(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]
    assert multi_index.nearest_neighbours(frame.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert multi_index.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_heap_takes_cells_by_sum():
    rng = np.random.default_rng(6)
    first, second, held = rng.normal(size=9), rng.normal(size=7), rng.integers(0, 5, (9, 7))
    order = sorted(((a + b, n) for a, row in zip(first, held) for b, n in zip(second, row)), reverse=True)
    for wanted in (1, 20, held.sum()):
        total = np.cumsum([n for _, n in order])
        assert multi_index.last_sum(first, second, held, wanted) == order[int(np.searchsorted(total, wanted))][0]
    assert multi_index.last_sum(first, second, held, held.sum() + 1) == -np.inf
