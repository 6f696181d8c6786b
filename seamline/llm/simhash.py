"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Documents first collapse to distinct fingerprints.  Two fingerprints within
``max_distance`` bits agree on at least two of ``max_distance + 2`` blocks of
bits, so those that share two blocks meet in one cell.  A cell is compared bit
plane by bit plane: one machine word holds one bit of 64 fingerprints, a
carry-save counter adds up 64 distances at a time, and words whose distances
all exceed the limit are abandoned early.  Large cells are split into pairs of
bounded shares that different tasks compare.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.components import connected_components
from seamline.llm.storage import stored
from seamline.llm.words import spaced_words

#: Fingerprints in a share of a large cell.
SHARE = 2048
#: Cells up to this size are compared side by side instead of one by one.
SMALL = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The unsigned fingerprint: a bit is 1 if it is set in over half of the hashes of word shingles."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[:1 - shingle], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        some = zip(starts[at:at + 100_000].tolist(), ends[at:at + 100_000].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in some], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of 255 bits fit a byte, which adds up far faster than a wider count.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """The id and ``fingerprint`` (as a signed long) of every row; a null text has no words and gets 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: fingerprint(x, shingle)).astype("uint64").astype("int64")

    return documents.select(id_col, hashed(F.col(text_col).cast("binary")).alias("fingerprint"))


def _exceeded(counter: list[np.ndarray], over: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose count is above ``limit``, by comparing bits from the highest down."""
    more, equal = over.copy(), ~over
    for k in range(len(counter) - 1, -1, -1):
        if limit >> k & 1:
            equal &= counter[k]
        else:
            more |= equal & counter[k]
            equal &= ~counter[k]
    return more


def within(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
    """Compares words ``left[:, i]`` with ``right[:, j]`` lane by lane; both hold 64 bit planes.

    Returns the positions in ``i`` of words that have lanes differing in at
    most ``limit`` planes, and those lanes as set bits.
    """
    alive = np.arange(len(i))
    counter = [np.zeros(len(i), np.uint64) for _ in range(limit.bit_length())]
    over = np.zeros(len(i), np.uint64)
    for plane in range(64):
        carry = left[plane][i] ^ right[plane][j]
        for k, bit in enumerate(counter):
            counter[k], carry = bit ^ carry, bit & carry
        over |= carry
        if plane % 8 == 7:
            more = _exceeded(counter, over, limit)
            go_on = more != np.uint64(0xFFFFFFFFFFFFFFFF)
            if plane == 63 or np.count_nonzero(go_on) < 0.8 * len(go_on):
                alive, i, j, over, more = alive[go_on], i[go_on], j[go_on], over[go_on], more[go_on]
                counter = [x[go_on] for x in counter]
                if not len(alive):
                    return alive, over
    return alive, ~more


def planes(prints: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; bit r of word w belongs to fingerprint 64 * w + r."""
    bits = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    bits[:len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _lanes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and lane of every set bit."""
    return np.nonzero(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))


def _small_links(prints: np.ndarray, cell: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[tuple]:
    """Links within cells that lie side by side, largest first.

    Shifting the planes by d lanes puts each fingerprint opposite its d-th
    successor; only the leading cells of more than d rows take part.
    """
    ends = np.cumsum(sizes)
    for d in range(1, int(sizes[0]) if len(sizes) else 0):
        n = int(ends[np.count_nonzero(sizes > d) - 1])
        a, b = planes(prints[:n - d]), planes(prints[d:n])
        every = np.arange(a.shape[1])
        word, lanes = within(a, every, b, every, limit)
        w, r = _lanes(lanes)
        at = word[w] * 64 + r
        at = at[at < n - d]
        at = at[cell[at] == cell[at + d]]
        yield at, at + d


def _large_links(prints: np.ndarray, first: int, limit: int) -> Iterator[tuple]:
    """Links within one large cell: every fingerprint against all planes, a few at a time."""
    own = planes(prints)
    every = np.arange(own.shape[1])
    for at in range(0, len(prints), 256):
        some = prints[at:at + 256]
        bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        query = np.where(bits, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
        i, j = np.repeat(np.arange(len(some)), len(every)), np.tile(every, len(some))
        keep = 64 * (j + 1) > at + i
        i, j = i[keep], j[keep]
        word, lanes = within(query, i, own, j, limit)
        w, r = _lanes(lanes)
        a, b = at + i[word[w]], 64 * j[word[w]] + r
        keep = (a < b) & (b < len(prints))
        yield first + a[keep], first + b[keep]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked rows the smallest label among them, in place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def cell_links(cells: list[np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links within each cell, as two arrays of fingerprints."""
    cells = sorted(cells, key=len, reverse=True)
    sizes = np.array([len(x) for x in cells])
    prints = np.concatenate(cells)
    label, first = np.arange(len(prints)), 0
    for x in cells[:np.count_nonzero(sizes > SMALL)]:
        for a, b in _large_links(x, first, limit):
            _joined(label, a, b)
        first += len(x)
    rest = sizes[sizes <= SMALL]
    for a, b in _small_links(prints[first:], np.repeat(np.arange(len(rest)), rest), rest, limit):
        _joined(label, a + first, b + first)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def _masks(max_distance: int) -> list[int]:
    """Masks of two blocks each, as signed longs."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x - (1 << 64) if x >> 63 else x for x in (a | b for a, b in combinations(blocks, 2))]


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    Every pair within that distance is connected, directly or through others.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError("max_distance must be from 0 to 30")
    part: list[Column] = [F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                          for k, m in enumerate(_masks(max_distance))]
    cells = prints.select("fingerprint", F.explode(F.array(*part)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    shares = F.ceil(F.col("n") / SHARE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), shares).cast("int")
    met = (cells.join(sizes, "cell").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), shares - 1)))
           .groupBy("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values, ends = batch.column(0).flatten().to_numpy(), batch.column(0).value_lengths().to_numpy().cumsum()
                a, b = cell_links(np.split(values.view(np.uint64), ends[:-1]), max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 names=["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """The id, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Rows without words share fingerprint 0; repeated rows stay.
    """
    hashed = stored(fingerprints(documents, id_col, text_col, shingle), "simhash-fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "simhash-distinct")
    grouped = connected_components(links(distinct, max_distance))
    joined = distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(joined.join(smallest, "component").select("fingerprint", "component_id"), "simhash-classes")
    return hashed.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                        max_distance: int = 4) -> DataFrame:
    """``documents`` without near-duplicates of a row with a smaller id; rows with a null id stay.

    Rows that share an id are kept or dropped together.
    """
    grouped = near_duplicates(documents, id_col, text_col, shingle, max_distance)
    later = grouped.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    return documents.join(later, id_col, "left_anti").select(documents.columns)
