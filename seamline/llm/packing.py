"""Packs documents into training sequences of a fixed number of tokens.

A document's token ids, closed by a separator, are cut into full windows and
one shorter rest.  Best-fit decreasing then places every piece, longest first,
in the open window that it fills most tightly; a segment tree indexed by
remaining capacity finds that window.  Which window a piece gets depends on its
length alone, so the fit is planned for the histogram of lengths, which has at
most one row per token of a window whatever the size of the corpus, and pieces
look up their place by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.llm.storage import stored
from seamline.llm.tokens import word_encoder

#: Pieces of equal length are ranked in so many shares, each by a task of its own.
SHARES = 4096
#: Texts that are encoded together, in characters.
TOGETHER = 1_000_000


class OpenWindows:
    """Runs of open windows by remaining capacity."""

    def __init__(self, window: int):
        self._size = 1 << window.bit_length()
        self._any = bytearray(2 * self._size)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def _mark(self, capacity: int) -> None:
        node = capacity + self._size
        self._any[node] = bool(self._runs[capacity])
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] | self._any[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        """``count`` windows from number ``first`` on have ``capacity`` left."""
        if capacity and count:
            self._runs[capacity].append((first, count))
            self._mark(capacity)

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of an open window that holds ``length``."""
        node = length + self._size
        while not self._any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node + (not self._any[2 * node])
        return node - self._size

    def take(self, capacity: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` windows of one run: the first number and the count."""
        first, count = self._runs[capacity].pop()
        if count > most:
            self._runs[capacity].append((first + most, count - most))
            count = most
        self._mark(capacity)
        return first, count


def best_fit(counts: dict[int, int], window: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, by best-fit decreasing.

    Each row ``(length, rank, sequence, offset)`` places the pieces from that
    rank up to the next row's in consecutive sequences at the same offset.
    """
    open_windows, opened, plan = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = open_windows.tightest(length)
            if capacity is None:
                capacity = window
                fit = capacity // length
                first, count = opened, -(-left // fit)
                opened += count
            else:
                fit = capacity // length
                first, count = open_windows.take(capacity, -(-left // fit))
            # The tightest window for the next piece is the one just used, so each takes all that fit.
            full = min(count, left // fit)
            for k in range(fit if full else 0):
                plan.append((length, rank, first, window - capacity + k * length))
                rank += full
            left -= full * fit
            open_windows.add(capacity - fit * length, first, full)
            if full < count:
                for k in range(left):
                    plan.append((length, rank, first + full, window - capacity + k * length))
                    rank += 1
                open_windows.add(capacity - left * length, first + full, 1)
                left = 0
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pieces(documents: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
           window: int = 2048, separator: int = 1) -> DataFrame:
    """Every document's token ids, cut into windows.

    Columns: the id, ``start`` (ids before the piece), ``length``,
    ``ids_crc32`` and ``ids`` (both of little-endian unsigned 32-bit ids) and
    ``doc_tokens``.  An empty or null text is its separator alone.
    """
    kind = documents.schema[id_col].dataType
    fields = [T.StructField(id_col, kind), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
              T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    schema = T.StructType(fields)
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, size, first = [], 0, at
                while at < len(batch) and (not texts or size < TOGETHER):
                    texts.append(batch.column(1)[at].as_py())
                    size += len(texts[-1] or "")
                    at += 1
                owner, rows = [], []
                for i, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start:start + 4 * window]
                        owner.append(first + i)
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                columns = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *columns], names=schema.names)

    return documents.select(id_col, text_col).mapInArrow(cut, schema)


def pack(cut: DataFrame, id_col: str = "doc_id", window: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``cut`` is read several times and should be stored.  Sequences are numbered
    from 0 and hold their pieces without gaps; ties and repeated rows get
    places of their own.
    """
    share = F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(SHARES))
    shares = cut.groupBy("length", share.alias("share")).agg(F.count("*").alias("n"))
    shares = stored(shares, "packing-shares")
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, window)
    keys = plan[:, 0] * (1 << 50) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(x)).to_numpy() for x in ("length", "rank"))
            row = np.searchsorted(keys, length * (1 << 50) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(id_col, "start", "ids_crc32"))
    ranked = (cut.withColumn("share", share)
              .join(shares.select("length", "share", before.alias("before")), ["length", "share"])
              .select(*cut.columns, (F.col("before") + within - 1).alias("rank")))
    schema = T.StructType([*cut.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, read on the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(documents: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, separator: int = 1) -> DataFrame:
    """Cut and pack whole documents; see :func:`pieces` and :func:`pack`."""
    cut = stored(pieces(documents, tokenizer_json, id_col, text_col, window, separator), "packing-pieces")
    return pack(cut, id_col, window)
