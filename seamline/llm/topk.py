"""Exact top-k search by inner product, by no-random-access aggregation.

Every dimension of a block of vectors is a list sorted by value.  The lists are
read sequentially from both ends, all to the same depth, for a block of queries
at a time.  What is still unread of a list lies between the last values read, so
every vector has a lower and an upper bound on its score.  Reading stops when
the vectors whose upper bound reaches a query's k-th best lower bound are few;
all others cannot qualify, and only for those few are final scores resolved.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that are compared at a time.
ROWS, QUERIES = 8192, 256
#: Blocks of vectors and of queries are dealt over a grid with sides of this many cells.
GRID = 16
#: The unread middle of each list, as a share of its length, after every step.
UNREAD = (0.25, 0.12, 0.05)


def _without_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row once, and of equal vectors only the k + 1 smallest ids: ties go to smaller ids, so no other can win."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    same = np.concatenate(([False], (vectors[1:] == vectors[:-1]).all(1)))
    fresh = ~(same & np.concatenate(([False], ids[1:] == ids[:-1])))
    ids, vectors, same = ids[fresh], vectors[fresh], same[fresh]
    at = np.arange(len(ids))
    keep = at - np.maximum.accumulate(np.where(same, 0, at)) <= k
    return ids[keep], vectors[keep]


def block_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of each query's k best vectors with another id."""
    ids, vectors = _without_copies(ids, vectors, k)
    # Whole numbers up to 2**24 are exact in single precision.
    most = float(np.abs(vectors).max(initial=1)) * float(np.abs(queries).max(initial=1)) * vectors.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64
    x, q = vectors.astype(kind), queries.astype(kind)
    lists = np.sort(x, axis=0)
    read = np.zeros((len(q), len(x)), kind)
    own = query_ids[:, None] == ids[None, :]
    unread = np.ones(x.shape, bool)
    # Bounds may be off by rounding where scores are too large to be exact.
    slack = most * 1e-9 if kind is np.float64 else 0
    for share in UNREAD:
        low, high = (lists[min(len(x) - 1, int(len(x) * part))] for part in ((1 - share) / 2, (1 + share) / 2))
        rest = unread & (x >= low) & (x <= high)
        read += q @ np.where(unread & ~rest, x, 0).T
        unread = rest
        ends = rest.T.astype(kind)
        least = read + np.where(q > 0, q * low, q * high) @ ends
        upper = read + np.where(q > 0, q * high, q * low) @ ends
        least[own] = upper[own] = -np.inf
        bar = np.partition(least, len(x) - k, axis=1)[:, len(x) - k] if len(x) > k else np.full(len(q), -np.inf)
        open_pairs = (upper >= bar[:, None] - slack) & ~own
        if np.count_nonzero(open_pairs) <= 4 * k * len(q):
            break
    query, row = np.nonzero(open_pairs)
    score = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", vectors[row[a:a + 100_000]], queries[query[a:a + 100_000]])
        for a in range(0, len(row), 100_000))])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[row[rank < k]], score[rank < k]


def _blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: float, size: int) -> DataFrame:
    """Rows of ``size`` vectors or somewhat more or fewer, of equal length, as little-endian 64-bit numbers."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(n: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(n)))
            return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([ids.tobytes()], pa.binary()),
                                               pa.array([rows.tobytes()], pa.binary())],
                                              names=["dimensions", "ids", "vectors"])

        for batch in batches:
            for at in range(0, len(batch), size):
                some = batch.slice(at, size)
                ids, lengths = some.column(0).to_numpy(), some.column(1).value_lengths().to_numpy()
                values = some.column(1).flatten().to_numpy()
                starts = np.cumsum(lengths) - lengths
                for n in np.unique(lengths).tolist():
                    own = np.flatnonzero(lengths == n)
                    rows = np.floor(scale * values[starts[own][:, None] + np.arange(n)]).astype("<i8")
                    waiting.setdefault(n, []).append((ids[own], rows))
                    if sum(len(x) for x, _ in waiting[n]) >= size:
                        yield block(n)
        for n in list(waiting):
            yield block(n)

    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long"), values.alias("v"))
            .mapInArrow(gather, "dimensions long, ids binary, vectors binary"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row chosen by ``is_query``.

    Components count as floor(scale * x).  Columns: ``query_id``, ``rank`` (from
    1), the row's id and ``score``; ties go to the smaller id.  A query's own id
    is no candidate, repeated rows count once, and vectors of another length
    than the query, null ones and those with null or non-finite components take
    no part.
    """
    every = lambda: F.explode(F.sequence(F.lit(0), F.lit(GRID - 1)))
    own = lambda *c: F.pmod(F.xxhash64(*c), F.lit(GRID)).cast("int")
    rows = (_blocks(vectors, id_col, vector_col, scale, ROWS)
            .withColumn("i", own("ids")).withColumn("j", every()))
    queries = (_blocks(vectors.where(is_query), id_col, vector_col, scale, QUERIES)
               .select("dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
               .withColumn("j", own("query_ids")).withColumn("i", every()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                n, ids, x, query_ids, q = (c[i].as_py() for c in batch.columns)
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                x, q = (np.frombuffer(v, "<i8").reshape(-1, n) for v in (x, q))
                query, found, score = block_top(ids, x, query_ids, q, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(found), pa.array(score)], names=["query_id", "id", "score"])

    best = (rows.join(queries, ["i", "j", "dimensions"]).select("dimensions", "ids", "vectors", "query_ids", "queries")
            .mapInArrow(compare, "query_id long, id long, score long").distinct())
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
