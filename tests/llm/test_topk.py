"""Top-k search against all scores. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from seamline.llm import topk


def expected(rows, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(rows[q] @ rows[i]), i) for i in rows if i != q and len(rows[i]) == len(rows[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_same_as_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS", 300)
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 0.3, 12).tolist() for i in range(900)}
    for i in range(200, 320):
        vectors[i] = vectors[200]
    vectors |= {900: [0.5, 0.5], 920: [0.5, -1.0], 940: [1e6] * 12}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(3, vectors[3], 1), (20, vectors[20], 1)]
    bad = [(960, None, 1), (980, [0.1] * 11 + [float("nan")], 1), (1000, [None] * 12, 1), (1020, [float("inf")] * 12, 1),
           (None, [0.1] * 12, 1), (1040, [], 1)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score int").repartition(3)
    got = topk.top_k(frame, F.col("vec_id") % 20 == 0, k=7)
    quantised = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    assert sorted(map(tuple, got.collect())) == expected(quantised, [i for i in vectors if i % 20 == 0], 7)


def test_fewer_rows_than_k(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert topk.top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0
