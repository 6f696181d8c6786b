"""Removes long passages that repeat anywhere in a corpus, byte by byte.

A suffix array over all bytes would be many times larger than the corpus, so
only suffixes that can repeat are stored.  Every string of ``length`` bytes
holds one anchor, the position whose following bytes have the smallest hash;
equal strings have equal anchors.  Strings next to each other that share an
anchor form a run.  A run whose anchor occurs nowhere else cannot repeat, and
one that occurs as a whole elsewhere repeats entirely.  Only where an anchor has
runs of different bytes, around the ends of repeated passages, are suffixes
listed, one run for all its copies: sampled splitters partition them by range of
their leading bytes, each partition is sorted, and neighbours are compared.
Splitters never fall between equal suffixes, so no boundary parts them.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.llm.storage import stored

#: Long texts are hashed in parts of so many bytes.
PART = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end", "anchor", "whole")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte value, and the first ``n`` powers of the hash's factor and of its inverse."""
    values = np.random.default_rng(1).integers(0, 2 ** 64, 256, np.uint64)
    power = lambda x: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, x, np.uint64))))
    return values, power(FACTOR), power(pow(FACTOR, -1, 2 ** 64))


class Hashes:
    """Hashes of any substring of one part, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, longest: int):
        values, powers, self._inverse = _powers(longest)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return _mixed(found ^ (ends - starts).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, 1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(down[:len(values) - width + 1], up[width - 1:len(values)])


def _parts(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts that together hold every string of ``length`` bytes once."""
    for at in range(0, len(text) - length + 1, PART):
        yield at, np.frombuffer(text, np.uint8, min(PART + length - 1, len(text) - at), at)


def runs(text: bytes, length: int) -> np.ndarray:
    """Runs of string starts [start, end) with the hashes of the anchor and of all bytes that the run covers."""
    found, anchor = [np.zeros((0, 4), np.int64)], length // 2
    for first, data in _parts(text, length):
        hashes = Hashes(data, PART + length)
        at = np.arange(len(data) - anchor + 1)
        grams = hashes.of(at, at + anchor)
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        place = (_smallest(order, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        ends = np.concatenate((starts[1:], [len(place)]))
        whole = hashes.of(starts, ends + length - 1)
        found.append(np.stack([first + starts, first + ends, grams[place[starts]].view(np.int64),
                               whole.view(np.int64)], 1))
    return np.concatenate(found)


def suffixes(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """Start, leading four bytes and hash of ``length`` bytes for every start in the runs ``wanted``."""
    found = [np.zeros((0, 3), np.int64)]
    for first, data in _parts(text, length):
        own = wanted[(wanted[:, 0] >= first) & (wanted[:, 0] < first + PART)] - first
        if len(own):
            n = own[:, 1] - own[:, 0]
            starts = np.repeat(own[:, 0] - np.cumsum(n) + n, n) + np.arange(n.sum())
            lead = np.zeros(len(starts), np.int64)
            for k in range(min(4, length)):
                lead = lead << 8 | data[starts + k]
            found.append(np.stack([first + starts, lead,
                                   Hashes(data, PART + length).of(starts, starts + length).view(np.int64)], 1))
    return np.concatenate(found)


def _structs(columns: np.ndarray, fields: list[str]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.T], fields)


def _hashed(documents: DataFrame, id_col: str, text_col: str, length: int, scope: Column) -> DataFrame:
    """Every row with a number of its own, its scope, its compressed text and its runs."""
    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("scope", T.LongType()),
                           T.StructField("packed", T.BinaryType()), T.StructField("runs", T.ArrayType(RUN))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = [x or b"" for x in some.column(2).to_pylist()]
                found = [runs(x, length) ^ [0, 0, own, own] for x, own in zip(texts, some.column(1).to_pylist())]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found])))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:2], pa.array([pack.compress(x) for x in texts], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              _structs(np.concatenate(found), RUN.names))], names=schema.names)

    return (documents.select(id_col, scope.alias("scope"), F.col(text_col).cast("binary")).mapInArrow(work, schema)
            .withColumn("row", F.monotonically_increasing_id()))


def _listed(texts: DataFrame, unclear: DataFrame, length: int) -> DataFrame:
    """The suffixes that start in unclear runs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row, scope, packed, wanted in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                found = suffixes(unpack.decompress(packed), np.array([(x["start"], x["end"]) for x in wanted]), length)
                found ^= [0, 0, scope]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row)), *map(pa.array, found.T)],
                                                 names=["row", "start", "lead", "hash"])

    wanted = unclear.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("wanted"))
    return (texts.join(wanted, "row")
            .mapInArrow(work, "row long, start long, lead long, hash long"))


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those equal to the one before or after; the last of a batch waits for the next."""
    rest, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([x.to_numpy() for x in batch.columns], 1)
        rows = rows if rest is None else np.concatenate((rest, rows))
        same = (rows[1:, 2:] == rows[:-1, 2:]).all(1)
        earlier = np.concatenate(([before is not None and (before[2:] == rows[0, 2:]).all()], same))
        hit = (earlier[:-1] | same).nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(rows[hit, 0]), pa.array(rows[hit, 1])], names=["row", "start"])
        before = rows[-2] if len(rows) > 1 else before
        rest = rows[-1:]
    if rest is not None and before is not None and (before[2:] == rest[0, 2:]).all():
        yield pa.RecordBatch.from_arrays([pa.array(rest[:, 0]), pa.array(rest[:, 1])], names=["row", "start"])


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400, scope_col: str | None = None) -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Columns: the id, ``n_bytes`` of the UTF-8 text, ``spans`` (the removed byte
    ranges [start, end), maximal and ascending) and ``kept`` (the remaining
    bytes; a cut may fall inside a character).  All copies go, the first one
    too.  Null texts are empty; repeated rows count as copies of each other.
    With ``scope_col``, only strings of rows with the same value there count.
    """
    scope = F.xxhash64(scope_col) if scope_col else F.lit(0).cast("long")
    hashed = stored(_hashed(documents, id_col, text_col, length, scope), "repeats-runs")
    # Both joins with the texts take all of these columns, so that Spark shuffles them once for both.
    texts = hashed.where("row is not null").select("row", "id", "scope", "packed")
    listed = hashed.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    anchors = (listed.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
               .where("n > 1").select("anchor", "alike"))
    # Stored first, so that Spark can split the join where very many runs share an anchor.
    repeated = stored(listed.join(stored(anchors, "repeats-anchors"), "anchor"), "repeats-found")
    # Where an anchor has runs of different bytes, one run stands for all its copies.
    distinct = repeated.where("not alike").groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "end")).alias("first"))
    distinct = stored(distinct, "repeats-distinct")
    sorted_suffixes = (_listed(texts, distinct.select("first.*"), length)
                       .repartitionByRange("lead", "hash").sortWithinPartitions("lead", "hash"))
    single = sorted_suffixes.mapInArrow(_equal_neighbours, "row long, start long")
    whole = repeated.where("alike").select("row", "start", "end").unionByName(
        repeated.where("not alike").join(distinct.where("copies > 1"), ["anchor", "whole"]).select("row", "start", "end"))
    covered = (whole.select("row", "start", (F.col("end") + length - 1).alias("end"))
               .unionByName(single.select("row", "start", (F.col("start") + length).alias("end"))))
    covered = covered.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("covered"))

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(span)),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, sizes, spans, kept = batch.slice(at, 500), [], [], []
                for packed, ranges in zip(some.column(3).to_pylist(), some.column(4)):
                    text = unpack.decompress(packed)
                    removed = np.zeros((0, 2), np.int64)
                    if ranges.is_valid:
                        edges = np.zeros(len(text) + 1, np.int64)
                        np.add.at(edges, ranges.values.field(0).to_numpy(), 1)
                        np.add.at(edges, ranges.values.field(1).to_numpy(), -1)
                        gone = np.concatenate(([False], np.cumsum(edges) > 0))
                        removed = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
                        text = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
                    sizes.append(len(text) + int((removed[:, 1] - removed[:, 0]).sum()))
                    spans.append(removed)
                    kept.append(text)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in spans])))
                yield pa.RecordBatch.from_arrays(
                    [some.column(1), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              _structs(np.concatenate(spans), span.names)),
                     pa.array(kept, pa.binary())], names=schema.names)

    return texts.join(covered, "row", "left").mapInArrow(cut, schema)
