"""Exact and near passages against a search word by word. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from seamline.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        asked = words(passage)
        size = min(window, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == asked[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def near(text, items, window, reach):
    own, found = words(text), set()
    for item, passage in items:
        asked = words(passage)
        size = min(window, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            if any(set(asked[i:i + size]) <= set(own[at:at + reach]) for at in range(len(own))):
                found.add(item)
    return sorted(found)


@pytest.mark.parametrize("query_words", [2_000_000, 20])
def test_same_as_word_by_word(spark, monkeypatch, query_words):
    monkeypatch.setattr(phrase_index, "QUERY_WORDS", query_words)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "B", "c9", "É", "the"]) for _ in range(n))
    items = [(i, some(rng.randint(1, 9))) for i in range(12)] + [(90, None), (91, " ?! "), (92, "a B."), (92, "É, É")]
    docs = [(i, some(rng.randint(0, 60)), "x") for i in range(60)]
    docs += [(None, "a b", "x"), (7, docs[7][1], "x"), (70, None, "x"), (71, "", "x"), (72, items[0][1] + "\x00!", "x"),
             (73, "rare " * 3000 + items[1][1], "x")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3)
    passages = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.find_passages(documents, passages, window=4, reach=6).select(
        "doc_id", "n_words", "n_hit", F.array_sort("items"), F.array_sort("near")).collect()
    want = [(d, *expected(t, items, 4), near(t, items, 4, 6)) for d, t, _ in docs]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert phrase_index.find_passages(none, items).count() == 0
    assert [r["n_hit"] for r in phrase_index.find_passages(one, items).collect()] == [0]


def test_passages_without_an_id_count_but_have_no_name(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "QUERY_WORDS", 5)
    words = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "something else")], "doc_id long, text string")
    items = spark.createDataFrame([(None, " ".join(words[2:12])), (7, " ".join(words[20:31])), (8, None)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in phrase_index.find_passages(docs, items).collect()}
    assert got == {1: (21, [7]), 2: (0, [])}


def test_terms_that_are_apart_are_not_compared(spark):
    names = [f"name{i}" for i in range(100)]
    documents = spark.createDataFrame([(1, " of the ".join(names * 20))], "doc_id long, text string")
    # Every passage has terms that are frequent in the document, but never close together.
    apart = [(i, f"{names[i]} of the {names[(i + 50) % 100]}".encode()) for i in range(100)]
    asked = phrase_index.passages([*apart, (100, b"name7 of the name8")], 10)
    row = phrase_index.build_index(documents).toArrow().slice(0, 1)
    held = {c: row[c][0].values for c in ("n_words", "frequencies", "terms")} | {"postings": row["postings"][0].as_py()}
    segment = phrase_index.Segment(held, asked.vocabulary)
    windows, = asked.windows
    found = segment.candidates(windows, phrase_index.PairFilter(windows, len(asked.vocabulary)), 12)
    assert sum(len(window) for window, _ in found) == 20
