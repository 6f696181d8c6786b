"""Toxicity scores from a counterfactually regularised linear classifier.

The classifier adds up weights of the distinct words of a text and of their
beginnings.  For training, identity terms in labelled texts are swapped for
others of their group, and every change of the score that a swap causes is
penalised.  A group's name thereby gets no weight of its own, however often it
occurs beside insults, so neutral mentions of a group are not taken for toxic.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.storage import stored
from seamline.llm.words import alphanumeric_words

#: Names of groups of people and a neutral word for each group; any may stand for any other of its line.
IDENTITY_TERMS = (
    "people women men girls boys transgender nonbinary",
    "person woman man girl boy",
    "believers muslims christians jews hindus buddhists atheists catholics",
    "religious muslim christian jewish hindu buddhist atheist catholic",
    "folk gays lesbians bisexuals heterosexuals",
    "human gay lesbian bisexual heterosexual queer",
    "citizens immigrants refugees foreigners africans asians europeans mexicans arabs",
    "local african asian european mexican arab black white latino",
    "neighbours disabled blind deaf elderly young",
)
FEATURES = 1 << 20
#: A word's beginnings of these lengths, in characters, count beside the word itself.
BEGINNINGS = (4, 5, 6)
KEPT_WORDS = 1_000_000
#: Words whose features a task keeps while it reads labelled texts.
KEPT_FEATURES = 100_000


def word_features(word: bytes) -> set[int]:
    text = word.decode("utf-8", "replace")
    parts = {f"{text}$", *(text[:n] for n in BEGINNINGS)}
    return {zlib.crc32(x.encode()) % FEATURES for x in parts}


def swaps(words: dict[bytes, set[int]], groups: dict[bytes, list[bytes]]) -> Iterator[tuple[list[int], list[int]]]:
    """Features that a text loses and gains when one identity term gives way to another of its group.

    ``words`` holds the features of each distinct word of the text.
    """
    terms = words.keys() & groups.keys()
    if not terms:
        return
    holders = Counter(chain.from_iterable(words.values()))
    for term in sorted(terms):
        own = {f for f in words[term] if holders[f] == 1}
        for other in groups[term]:
            new = word_features(other)
            yield sorted(own - new), sorted(f for f in new if f not in holders)


@dataclass
class ToxicityModel:
    """Weights by feature; features without a weight count nothing."""

    weights: dict[int, float]
    bias: float
    _seen: set[bytes] = field(default_factory=set, repr=False)
    _telling: dict[bytes, frozenset[int]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_seen": set(), "_telling": {}}

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; a null or empty text gets the score of no words."""
        words = set(alphanumeric_words(text))
        if len(self._seen) > KEPT_WORDS:
            self._seen.clear()
            self._telling.clear()
        for word in words - self._seen:
            if known := word_features(word) & self.weights.keys():
                self._telling[word] = frozenset(known)
        self._seen |= words
        present = set().union(*(self._telling[w] for w in words & self._telling.keys()))
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in present), -30, 30))))


def _train(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], n: int,
           penalty: float, decay: float, steps: int, rate: float) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam; ``pairs`` holds the features that each swap takes away and adds."""
    flat = lambda x: (np.repeat(np.arange(len(x)), [len(y) for y in x]), np.concatenate([np.zeros(0, int), *x]))
    (row, col), (was, lost), (now, gained) = flat(rows), flat([a for a, _ in pairs]), flat([b for _, b in pairs])
    x = np.zeros(n + 1)
    x[n] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.bincount(row, x[col], len(rows)) - x[n]))
        error = (p - labels) / len(labels)
        slope = np.append(np.bincount(col, error[row], n) + decay * x[:n], error.sum())
        if pairs:
            change = np.bincount(was, x[lost], len(pairs)) - np.bincount(now, x[gained], len(pairs))
            change *= 2 * penalty / len(pairs)
            slope[:n] += np.bincount(lost, change[was], n) - np.bincount(gained, change[now], n)
        first += 0.1 * (slope - first)
        second += 0.001 * (slope ** 2 - second)
        x -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return x[:n], float(x[n])


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_rows: int = 20_000, penalty: float = 1.0,
        identity_terms: tuple[str, ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on labelled documents.

    At most ``max_rows`` labels take part, those with the smallest hash of
    their id, so the fit needs the same memory for any corpus.  Null labels and
    labels without a document are left out; without any label of 1 all scores
    are low.
    """
    chosen = (labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
              .where("__id is not null and __label is not null").orderBy(F.xxhash64("__id"), "__label").limit(max_rows))
    texts = (documents.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
             .select(F.col("__label").alias("label"), F.col(text_col).cast("binary").alias("text")))
    lines = [x.encode().split() for x in identity_terms]
    groups = {term: [x for x in line if x != term] for line in lines for term in line}

    changes = pa.list_(pa.struct([("lost", pa.list_(pa.int32())), ("gained", pa.list_(pa.int32()))]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_features = lru_cache(KEPT_FEATURES)(word_features)
        for batch in batches:
            texts = [{w: known_features(w) for w in set(alphanumeric_words(x))} for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(set().union(*words.values())) for words in texts], pa.list_(pa.int32())),
                 pa.array([[{"lost": x, "gained": y} for x, y in swaps(words, groups)] for words in texts], changes)],
                names=["label", "features", "swaps"])

    sample = stored(texts.mapInArrow(extract, "label int, features array<int>, "
                                              "swaps array<struct<lost:array<int>,gained:array<int>>>"), "toxicity-sample")
    total = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (F.col("toxic") + 0.2) / (total[1] + 1) / ((F.col("n") - F.col("toxic") + 0.2) / (total[0] - total[1] + 1))
    telling = (sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where((F.col("toxic") >= 3) & (rate > 4)))
    known = np.sort(np.array([r["feature"] for r in telling.select("feature").collect()], np.int64))

    def places(found: list[int]) -> list[int]:
        at = np.searchsorted(known, found)
        return at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == found)].tolist() if len(known) else []

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(places, batch.column(1).to_pylist()), pa.list_(pa.int32())),
                 pa.array([[{k: places(v) for k, v in swap.items()} for swap in x] for x in batch.column(2).to_pylist()],
                          changes)], names=batch.schema.names)

    rows = sample.mapInArrow(reduce, sample.schema).toArrow().to_pylist()
    pairs = [(np.array(x["lost"], int), np.array(x["gained"], int)) for r in rows for x in r["swaps"] if x["lost"] or x["gained"]]
    weights, bias = _train([np.array(r["features"], int) for r in rows], np.array([r["label"] for r in rows], float),
                           pairs, len(known), penalty, decay=1e-5, steps=400, rate=0.05) if rows else ((), -5.0)
    return ToxicityModel({int(f): float(w) for f, w in zip(known, weights)}, bias)


def score(documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with every whole text's score in ``score_col``, which replaces a column of that name."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return documents.withColumn(score_col, scored(F.col(text_col).cast("binary")))
