"""Repeated passages against a comparison of every substring. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from seamline.llm import repeats


def expected(texts, length):
    every = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if every[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("part", [1 << 20, 50])
def test_same_as_every_substring(spark, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART", part)
    repeats._powers.cache_clear()
    rng = random.Random(part)
    some = lambda n: "".join(rng.choice("abcdefghijklmnopé ") for _ in range(n))
    shared = [some(rng.randint(5, 90)) for _ in range(6)]
    texts = [some(rng.randint(0, 40)) + rng.choice(shared) + some(rng.randint(0, 60)) + rng.choice(shared)[3:40]
             for _ in range(80)]
    texts += [None, "", "a" * 30, "ab" * 40, texts[0], texts[0], "x" * 11, "x" * 12, some(3000)]
    docs = spark.createDataFrame([(i % 80 or None, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, packed string").repartition(4)
    got = repeats.remove_repeats(docs, length=12).collect()
    found = [(r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in got]
    want = expected([(t or "").encode() for t in texts], 12)
    assert sorted(found) == sorted(want)
    assert sum(x[1] for x in want) > 1000


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_count_from_the_given_length_on(spark):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    long, short = some(400), some(399)
    texts = [some(90) + "1" + long + "2", "3" + long + "4" + some(50), "5" + short + "6", some(70) + "7" + short + "8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs, length=400).collect()}
    assert got == {i: (len(t), t.replace(long, "")) for i, t in enumerate(texts)}
