"""Benchmark passages in a corpus, found through a positional inverted index.

The index is a table of segments. Each covers some whole documents and holds,
for every term, the ascending positions of the term in their joined token
stream.  A search sends the passages to every segment, so no term and no source
can become a hot key.  Within a segment each window of passage words starts
where its two rarest terms stand close together, and is compared there with the
terms that the posting lists have around that position.  Few windows share two
rare terms, so the work hardly grows with the number of passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seamline.llm.storage import stored
from seamline.llm.words import alphanumeric_words

#: Words after which a segment is closed; a longer document has a segment of its own.
SEGMENT_WORDS = 1_000_000
#: Words of passages that one pass over the index looks for.
QUERY_WORDS = 2_000_000
#: Candidate positions held at once.
CANDIDATES = 200_000


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segments of the positional index over whole texts.

    Columns: the number of the ``segment``, ``ids`` and ``n_words`` of its rows,
    its ``terms``, how often each occurs, and ``postings``: little-endian 32-bit steps from one
    position to the next, term after term.  Null texts have no words.
    """
    kind = documents.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(kind)), T.StructField("n_words", T.ArrayType(T.LongType())),
        T.StructField("terms", T.ArrayType(T.BinaryType())), T.StructField("frequencies", T.ArrayType(T.LongType())),
        T.StructField("postings", T.BinaryType())])

    def segment(ids: list[pa.Array], n_words: list[int], words: list[bytes]) -> pa.RecordBatch:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        counts = np.bincount(codes, minlength=len(coded.dictionary))
        steps = np.diff(np.argsort(codes, kind="stable"), prepend=0).astype("<i4")
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [one(pa.concat_arrays(ids)), one(pa.array(n_words, pa.int64())), one(coded.dictionary),
             one(pa.array(counts, pa.int64())), pa.array([steps.tobytes()], pa.binary())], names=schema.names)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n_words, words = [], [], []
        for batch in batches:
            for i in range(len(batch)):
                found = alphanumeric_words(batch.column(1)[i].as_py())
                ids.append(batch.column(0).slice(i, 1))
                n_words.append(len(found))
                words += found
                if len(words) >= SEGMENT_WORDS:
                    yield segment(ids, n_words, words)
                    ids, n_words, words = [], [], []
        if ids:
            yield segment(ids, n_words, words)

    inverted = documents.select(id_col, F.col(text_col).cast("binary")).mapInArrow(invert, schema)
    return inverted.withColumn("segment", F.monotonically_increasing_id())


@dataclass
class Windows:
    """Distinct windows of one length, ordered by the pair of their two rarest terms."""

    #: Rows of term numbers.
    terms: np.ndarray
    #: The places of each row, from its rarest term to its most frequent one.
    by_rarity: np.ndarray
    #: The distinct pairs (see :func:`_pair`), ascending, and where the rows of each begin.
    pairs: np.ndarray
    first: np.ndarray
    #: The passages that hold each row, one after another, and where those of each row begin.
    owners: np.ndarray
    owned: np.ndarray


@dataclass
class Passages:
    """A bounded block of passages, ready to be sent to the segments."""

    vocabulary: pa.Array
    windows: list[Windows]


def _pair(first: np.ndarray, second: np.ndarray, n_terms: int) -> np.ndarray:
    """One number for two term numbers; the second may be -1, which is no term."""
    return first.astype(np.int64) * (n_terms + 1) + second + 1


def passages(items: list[tuple[int, bytes | None]], window: int) -> Passages:
    """Windows of ``window`` consecutive words; a passage with fewer, but not none, is one window.

    A term counts as rare by its occurrences in the passages, then by its length.
    """
    numbers: dict[bytes, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in alphanumeric_words(text)], np.int32) for _, text in items]
    stream = np.concatenate([np.zeros(0, np.int32), *coded])
    n_words = np.array([len(x) for x in coded], np.int64)
    size = np.minimum(n_words, window)
    n_windows = np.where(size > 0, n_words - size + 1, 0)
    item = np.repeat(np.arange(len(items)), n_windows)
    start = np.arange(len(item)) + np.repeat(np.cumsum(n_words) - n_words - np.cumsum(n_windows) + n_windows, n_windows)
    ids = np.array([x[0] for x in items], np.int64)
    frequency = np.bincount(stream, minlength=len(numbers)) * 256 - np.array([min(len(w), 255) for w in numbers], np.int64)
    some = [np.flatnonzero(size[item] == n) for n in np.unique(size[size > 0])]
    return Passages(pa.array(list(numbers), pa.binary()), [
        _windows(stream[start[x][:, None] + np.arange(size[item[x[0]]])], ids[item[x]], frequency) for x in some])


def _windows(terms: np.ndarray, owners: np.ndarray, frequency: np.ndarray) -> Windows:
    """Windows from rows of terms and the passage of each row."""
    row = np.arange(len(terms))
    by_term = frequency[terms]
    by_rarity = by_term.argsort(1, kind="stable").astype(np.int16)
    lead = terms[row, by_rarity[:, 0]]
    # A window of one term, repeated or not, has that term twice in its pair.
    second = terms[row, np.where(terms == lead[:, None], np.iinfo(np.int64).max, by_term).argmin(1)]
    pair = _pair(lead, second, len(frequency))
    order = np.lexsort((*terms.T, pair))
    terms, pair = terms[order], pair[order]
    new = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]).any(1))))
    pairs, first = np.unique(pair[new], return_index=True)
    return Windows(terms[new], by_rarity[order[new]], pairs, np.append(first, len(new)), owners[order], np.append(new, len(terms)))


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` whole numbers from each ``first`` on, one range after another."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


class PairFilter:
    """Tells of most pairs that no window has them, without a search."""

    def __init__(self, windows: Windows, n_terms: int):
        self.shift = np.uint64(64 - min(25, max(10, int(len(windows.pairs) * 16).bit_length())))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[self._slot(windows.pairs)] = True
        self.leads = np.zeros(n_terms + 1, bool)
        self.leads[windows.pairs // (n_terms + 1)] = True

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def may_hold(self, pairs: np.ndarray) -> np.ndarray:
        return self.maybe[self._slot(pairs)]


class Segment:
    """One segment of the index, read for a block of passages."""

    def __init__(self, row: dict, vocabulary: pa.Array):
        self.n_words = np.array(row["n_words"], np.int64)
        self.ends = np.cumsum(self.n_words)
        self.n_terms = len(vocabulary)
        positions = np.cumsum(np.frombuffer(row["postings"], "<i4"), dtype=np.int64)
        known = pc.index_in(row["terms"], value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int32)
        # The passage term at each position, so that lists are intersected by looking positions up.
        self.term = np.full(len(positions), -1, np.int32)
        self.term[positions] = np.repeat(known, row["frequencies"])

    def candidates(self, windows: Windows, pair_filter: PairFilter, span: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows and positions of their rarest term that have the second rarest within ``span`` words, a bounded number at a time."""
        every = np.flatnonzero(pair_filter.leads[self.term])
        around = np.pad(self.term, span, constant_values=-1)
        for begin in range(0, len(every), CANDIDATES):
            at = every[begin:begin + CANDIDATES]
            lead, found = self.term[at], []
            for away in range(1 - span, span):
                pair = _pair(lead, around[at + away + span], self.n_terms)
                likely = np.flatnonzero(pair_filter.may_hold(pair))
                place = np.searchsorted(windows.pairs, pair[likely])
                same = windows.pairs[np.minimum(place, len(windows.pairs) - 1)] == pair[likely]
                found.append(likely[same] * len(windows.pairs) + place[same])
            where, place = np.divmod(np.unique(np.concatenate(found)), len(windows.pairs))
            n = windows.first[place + 1] - windows.first[place]
            group = np.cumsum(n) // CANDIDATES
            for g in np.unique(group):
                some = group == g
                yield _ranges(windows.first[place[some]], n[some]), np.repeat(at[where[some]], n[some])

    def exact(self, windows: Windows, window: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and start position of the candidates that are exact occurrences."""
        size = windows.terms.shape[1]
        start = at - windows.by_rarity[window, 0]
        keep = (start >= 0) & (start + size <= len(self.term))
        for k in range(size):
            window, start = window[keep], start[keep]
            keep = self.term[start + k] == windows.terms[window, k]
        window, start = window[keep], start[keep]
        keep = self.owner(start) == self.owner(start + size - 1)
        return window[keep], start[keep]

    def near(self, windows: Windows, window: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Window and document of the candidates with all terms within ``reach`` words, in any order."""
        owner = self.owner(at)
        end = self.ends[owner]
        places = at[:, None] + np.arange(1 - reach, reach)
        inside = (places >= (end - self.n_words[owner])[:, None]) & (places < end[:, None])
        terms = np.where(inside, self.term[np.clip(places, 0, len(self.term) - 1)], -1)
        # Most candidates lack another rare term.
        for k in range(1, windows.terms.shape[1]):
            keep = (terms == windows.terms[window, windows.by_rarity[window, k]][:, None]).any(1)
            window, owner, terms = window[keep], owner[keep], terms[keep]
        # For each span of ``reach`` words that holds the candidate: whether it holds every term so far.
        whole = np.ones((len(window), reach), bool)
        for k in range(windows.terms.shape[1]):
            seen = np.cumsum(terms == windows.terms[window, k][:, None], axis=1, dtype=np.int16)
            before = np.pad(seen[:, :reach - 1], ((0, 0), (1, 0)))
            whole &= seen[:, reach - 1:] > before
        hit = whole.any(1)
        return window[hit], owner[hit]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the document that holds each position."""
        return np.searchsorted(self.ends, positions, "right")


def search(index: DataFrame, asked: Passages, reach: int | None = None) -> DataFrame:
    """One row per indexed document with what it holds of a block of passages.

    Columns: ``segment`` and ``place`` of the document in the index, ``id``,
    ``n_words``, ``spans`` (word ranges [start, end) covered by
    exact occurrences, merged), ``items`` (the passages with an exact
    occurrence) and ``near`` (those with all words of a window within ``reach``
    words in any order; empty without ``reach``).
    """
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("place", T.LongType()),
        T.StructField("id", index.schema["ids"].dataType.elementType), T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                         T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.LongType())), T.StructField("near", T.ArrayType(T.LongType()))])

    def grouped(owner: np.ndarray, value: np.ndarray, n: int) -> tuple[pa.Array, np.ndarray]:
        pairs = np.unique(np.stack([owner, value], 1), axis=0)
        return pa.array(np.searchsorted(pairs[:, 0], np.arange(n + 1)), pa.int32()), pairs[:, 1]

    def held(windows: Windows, window: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and the passages that own their windows."""
        pairs = np.unique(np.stack([window, owner], 1), axis=0)
        first, n = windows.owned[pairs[:, 0]], windows.owned[pairs[:, 0] + 1] - windows.owned[pairs[:, 0]]
        return np.repeat(pairs[:, 1], n), windows.owners[_ranges(first, n)]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [PairFilter(x, len(asked.vocabulary)) for x in asked.windows]
        for batch in batches:
            for i in range(len(batch)):
                column = lambda name: batch.column(batch.schema.get_field_index(name))[i]
                ids = column("ids").values
                segment = Segment({"n_words": column("n_words").values.to_numpy(),
                                   "frequencies": column("frequencies").values.to_numpy(),
                                   "terms": column("terms").values, "postings": column("postings").as_py()},
                                  asked.vocabulary)
                edges = np.zeros(len(segment.term) + 1, np.int64)
                exact, near = [(np.zeros(0, np.int64),) * 2], [(np.zeros(0, np.int64),) * 2]
                for windows, pair_filter in zip(asked.windows, filters):
                    size = windows.terms.shape[1]
                    for window, at in segment.candidates(windows, pair_filter, max(size, reach or 0)):
                        whole, start = segment.exact(windows, window, at)
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + size, -1)
                        exact.append(held(windows, whole, segment.owner(start)))
                        if reach:
                            near.append(held(windows, *segment.near(windows, window, at, reach)))
                covered = np.cumsum(edges)[:-1] > 0
                # A covered run ends where its document does.
                first = np.zeros(len(covered) + 1, bool)
                first[np.concatenate(([0], segment.ends))] = True
                starts = np.flatnonzero(covered & (first[:-1] | ~np.concatenate(([False], covered[:-1]))))
                ends = np.flatnonzero(covered & (first[1:] | ~np.concatenate((covered[1:], [False])))) + 1
                owner = segment.owner(starts)
                base = (segment.ends - segment.n_words)[owner]
                spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)), pa.int32()), spans)]
                for found in (exact, near):
                    offsets, values = grouped(*(np.concatenate(x) for x in zip(*found)), len(ids))
                    lists.append(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), column("segment").as_py())), pa.array(np.arange(len(ids))), ids,
                     pa.array(segment.n_words), *lists], names=schema.names)

    return index.mapInArrow(look, schema)


#: Stands for the missing id of a passage.
NAMELESS = -(1 << 63)


def find_passages(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  reach: int | None = None) -> DataFrame:
    """What every document holds of the passages in ``items``.

    Columns: the id, ``n_words``, ``n_hit`` (words inside an exact occurrence of
    a window), ``spans``, ``items`` and ``near``; see :func:`search`.  Passages
    reach the index in blocks of bounded size.  Null and empty passages have no
    window, passages that share an id count once, and repeated documents each
    keep their row.  Passage ids must be whole numbers; the words of a passage
    without an id count in ``n_hit`` and ``spans``, but it has no name in the lists.
    """
    index = stored(build_index(documents, id_col, text_col), "phrase-index")
    blocks, block, size = [], [], 0
    for row in items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("binary")).toLocalIterator():
        block.append((NAMELESS if row[0] is None else row[0], row[1]))
        size += len(row[1] or b"") // 2
        if size >= QUERY_WORDS:
            # Written at once, so that the driver holds one block of passages at a time.
            blocks.append(stored(search(index, passages(block, window), reach), "phrase-matches"))
            block, size = [], 0
    found = search(index, passages(block, window), reach)
    if blocks:
        found = _merged([*blocks, found])
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), "spans",
                        *[F.array_remove(c, F.lit(NAMELESS).cast("long")).alias(c) for c in ("items", "near")])


def _merged(blocks: list[DataFrame]) -> DataFrame:
    """Results of several blocks of passages, joined by document."""
    every = reduce(DataFrame.unionAll, blocks)
    joined = every.groupBy("segment", "place").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")))
    # Overlapping spans of different blocks become one; those that only touch stay apart.
    spans = F.aggregate(
        F.array_sort("spans"), F.slice("spans", 1, 0),
        lambda done, s: F.when(
            F.try_element_at(done, F.lit(-1))["end"] > s["start"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return joined.select("id", "n_words", spans.alias("spans"), F.array_distinct("items").alias("items"),
                         F.array_distinct("near").alias("near"))
