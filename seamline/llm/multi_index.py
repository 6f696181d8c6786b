"""Approximate nearest neighbours by inner product, with an inverted multi-index.

The two halves of every vector are quantised separately, so K centroids a half
make K * K cells.  A query's product with a cell's two centroids is the sum of
two numbers; a heap takes the cells in order of that sum until they hold enough
vectors.  The vectors of those cells are compared exactly.

How many are enough depends on how well the data fall into clusters, so it is
measured on the sample that the centroids are learnt from.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.llm.storage import stored

#: Centroids and the share of vectors to compare are learnt from about so many rows at most.
SAMPLE = 20_000
#: Queries whose neighbours in the sample tell that share.
TRIALS = 256
#: A cell holds so many vectors on average; there are at most so many centroids a half.
PER_CELL, MOST_CENTROIDS = 8, 512
#: Vectors, and queries, that one task compares at a time.
GROUP = 8192


def centroids(points: np.ndarray, count: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm; fewer than ``count`` if fewer points differ."""
    points = points.astype("f8")
    distinct = np.unique(points, axis=0)
    found = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        own = nearest(points, found)
        held = np.bincount(own, minlength=len(found))
        order = np.argsort(own, kind="stable")
        sums = np.add.reduceat(points[order], np.flatnonzero(np.diff(own[order], prepend=-1)), axis=0)
        found[held > 0] = sums / held[held > 0, None]
    return found


def nearest(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.argmin((to ** 2).sum(1) - 2 * points @ to.T, axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query is compared with."""

    first: np.ndarray
    second: np.ndarray
    share: float

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        own = nearest(vectors[:, :self.half], self.first) * len(self.second)
        return own + nearest(vectors[:, self.half:], self.second)

    def products(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries' products with the centroids of either half."""
        return queries[:, :self.half] @ self.first.T, queries[:, self.half:] @ self.second.T


def last_sum(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> float:
    """The summed product of the last cell needed, taking the largest sums first, to find ``wanted`` vectors.

    ``held`` has the number of vectors in every cell.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    held = held[a][:, b].tolist()
    first, second = first[a].tolist(), second[b].tolist()
    heap, found = [(-first[0] - second[0], 0, 0)], 0
    while heap:
        negative, i, j = heapq.heappop(heap)
        found += held[i][j]
        if found >= wanted:
            return -negative
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
    return -np.inf


def fit(sample: np.ndarray, rows: int, k: int, recall: float) -> MultiIndex:
    """An index for ``rows`` vectors that finds ``recall`` of the ``k`` nearest ones, judged by ``sample``.

    Neighbours in a sample lie further away than those among all rows, which
    makes the share found here rather too large than too small.  A recall of 1
    takes all vectors.
    """
    count = int(np.clip(np.sqrt(rows / PER_CELL), 4, MOST_CENTROIDS))
    half = sample.shape[1] // 2
    index = MultiIndex(centroids(sample[:, :half], count), centroids(sample[:, half:], count), 1.0)
    if recall >= 1:
        return index
    trials = np.random.default_rng(1).permutation(len(sample))[:TRIALS]
    first, second = index.products(sample[trials])
    own = index.cells(sample)
    sums = first[:, own // len(index.second)] + second[:, own % len(index.second)]
    products = sample[trials] @ sample.T
    products[np.arange(len(trials)), trials] = -np.inf
    near = np.argpartition(-products, min(k, len(sample) - 1), axis=1)[:, :k]
    order = np.sort(-sums, axis=1)
    passed = [np.searchsorted(order[i], -sums[i, near[i]], "right") for i in range(len(trials))]
    return MultiIndex(index.first, index.second, float(np.quantile(passed, recall)) / len(sample))


def best_of_group(index: MultiIndex, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                  last: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and product of each query's ``k`` best vectors in the cells that it reaches."""
    # Of equal vectors only the k + 1 smallest ids can be among the best of any query.
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(),
                        return_inverse=True)
    order = np.lexsort((ids, same))
    again = (np.diff(ids[order], prepend=ids[order[0]] - 1) == 0) & (np.diff(same[order], prepend=-1) == 0)
    order = order[~again]
    place = np.arange(len(order)) - np.searchsorted(same[order], same[order])
    order = order[place <= k]
    order = order[np.argsort(cells[order], kind="stable")]
    ids, cells, vectors = ids[order], cells[order], vectors[order].astype("f8")
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    first, second = index.products(queries)
    reached = first[:, cells[starts] // len(index.second)] + second[:, cells[starts] % len(index.second)] >= last[:, None]
    products = np.full((len(queries), len(ids)), -np.inf)
    for reach, a, b in zip(reached.T, starts, [*starts[1:], len(ids)]):
        who = np.flatnonzero(reach)
        products[who, a:b] = queries[who] @ vectors[a:b].T
    products[query_ids[:, None] == ids[None, :]] = -np.inf
    bar = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # Products of equal vectors may differ in their last digits until they are summed in one order below.
    query, row = np.nonzero((products >= bar[:, None] - 1e-9 * np.abs(bar)[:, None].clip(1e-300, 1e300))
                            & (products > -np.inf))
    exact = np.einsum("ij,ij->i", queries[query], vectors[row])
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], ids[row[best]], exact[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """About ``recall`` of the ``k`` rows with the largest inner product for each row chosen by ``is_query``.

    Columns: ``query_id``, ``rank`` (from 1), the row's id and ``score``, the
    exact product; ties go to the smaller id.  A query's own id is no candidate
    and repeated rows count once.  Vectors that are null or zero or hold null or
    non-finite components take no part; shorter ones count as if zeros followed.
    """
    values = F.col(vector_col)
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & values.isNotNull() & sound & F.exists(values, lambda x: x != 0))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), values.alias("v"), is_query.alias("asks"))
    count, length = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    length += length % 2
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType == T.FloatType() else "<f8"

    def matrix(column: pa.Array) -> np.ndarray:
        """A column of lists as rows of equal length."""
        lengths = column.value_lengths().to_numpy()
        found = np.zeros((len(column), length), kind)
        found[np.arange(length) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        return found

    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(np.ceil(min(1, SAMPLE / count) * (1 << 20)))
    sample = rows.where(part).select("v").limit(2 * SAMPLE).toArrow()["v"].combine_chunks()
    if not len(sample):
        sample = rows.select("v").limit(SAMPLE).toArrow()["v"].combine_chunks()
    index = fit(matrix(sample).astype("f8"), count, k, recall)
    width = len(index.second)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(index.cells(found).astype("i4")), pa.array([x.tobytes() for x in found], pa.binary()),
                 batch.column(2)], names=["id", "cell", "v", "asks"])

    placed = rows.mapInArrow(place, "id long, cell int, v binary, asks boolean")
    held = np.zeros(len(index.first) * width, "i8")
    for cell, n in placed.groupBy("cell").count().collect():
        held[cell] = n
    held = held.reshape(-1, width)

    # Neighbouring rows of cells form groups of about equal size; a row with more vectors is dealt over several groups.
    size = held.sum(1)
    parts = np.maximum(1, -(-size // GROUP))
    group = np.zeros(len(size), "i8")
    filled = 0
    for i in range(1, len(size)):
        filled += size[i - 1]
        apart = parts[i] > 1 or parts[i - 1] > 1 or filled + size[i] > GROUP
        group[i] = group[i - 1] + (parts[i - 1] if apart else 0)
        filled = 0 if apart else filled

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([np.frombuffer(x, kind) for x in batch.column(1).to_pylist()]).astype("f8") if len(batch) else []
            last, groups = [], []
            for first, second in zip(*index.products(found)) if len(batch) else ():
                last.append(last_sum(first, second, held, index.share * count + k))
                reached = np.flatnonzero(first + second.max() >= last[-1])
                groups.append(sorted({int(group[i]) + n for i in reached for n in range(parts[i])}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(last, pa.float64()), pa.array(groups, pa.list_(pa.int64()))],
                names=["query_id", "q", "last", "groups"])

    queries = stored(placed.where("asks").select("id", "v").mapInArrow(
        ask, "query_id long, q binary, last double, groups array<long>"), "multi-index-queries")
    queries = queries.select("query_id", "q", "last", F.explode("groups").alias("group"))
    asked = {g: -(-n // GROUP) for g, n in queries.groupBy("group").count().collect()}
    shares = F.array(*[F.lit(asked.get(g, 0)) for g in range(int(group[-1] + parts[-1]))])
    row = F.floor(F.col("cell") / width).cast("int")
    listed = lambda x: F.array(*[F.lit(int(n)) for n in x])
    own = F.get(listed(group), row) + F.pmod(F.xxhash64("id"), F.get(listed(parts), row))
    entries = placed.select("id", "cell", "v", own.alias("group")).withColumn("shares", F.get(shares, F.col("group").cast("int")))
    entries = entries.where("shares > 0").select("id", "cell", "v", "group", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    queries = queries.withColumn("share", F.pmod(F.xxhash64("query_id"), F.get(shares, F.col("group").cast("int"))).cast("int"))

    def compare(entries: pa.Table, queries: pa.Table) -> pa.Table:
        read = lambda table, name: np.stack([np.frombuffer(x, kind) for x in table[name].to_pylist()])
        out = [(np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0))]
        if len(entries) and len(queries):
            ids, cells, vectors = entries["id"].to_numpy(), entries["cell"].to_numpy(), read(entries, "v")
            for at in range(0, len(queries), 512):
                some = queries.slice(at, 512)
                asks = some["query_id"].to_numpy()
                query, found, score = best_of_group(index, ids, cells, vectors, asks, some["last"].to_numpy(),
                                                    read(some, "q").astype("f8"), k)
                out.append((asks[query], found, score))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query_id", "id", "score"])

    best = entries.groupBy("group", "share").cogroup(queries.groupBy("group", "share")).applyInArrow(
        compare, "query_id long, id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
