"""Near-duplicate groups against all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from seamline.llm import simhash
from seamline.llm.components import connected_components


def plain_fingerprint(text, shingle):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("small, share", [(64, 2048), (2, 3)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, small, share):
    monkeypatch.setattr(simhash, "SMALL", small)
    monkeypatch.setattr(simhash, "SHARE", share)
    rng = random.Random(5)
    base = [" ".join(str(rng.randint(0, 999)) for _ in range(150)) for _ in range(6)]
    texts = []
    for text in base:
        for _ in range(9):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(150)] = "Changed"
            texts.append("\t".join(words))
    texts += [None, "", " \n ", "one", "ONE", "two words", "  É", texts[0]]
    ids = rng.sample(range(1000), len(texts))
    documents = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"])
           for r in simhash.near_duplicates(documents.repartition(3)).collect()}
    prints = {i: plain_fingerprint(x, 4) for i, x in zip(ids, texts)}
    want = components(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {i: (prints[i], want[i]) for i in ids}
    kept = simhash.first_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("limit", [0, 1, 4, 7, 30])
def test_planes_find_every_lane_within_the_limit(limit):
    rng = np.random.default_rng(limit)
    a = rng.integers(0, 2 ** 64, 200, np.uint64)
    b = a.copy()
    for row in range(200):
        for bit in rng.choice(64, rng.integers(0, 40), replace=False):
            b[row] ^= np.uint64(1 << int(bit))
    every = np.arange(4)
    word, lanes = simhash.within(simhash.planes(a), every, simhash.planes(b), every, limit)
    w, r = simhash._lanes(lanes)
    found = {int(x) for x in word[w] * 64 + r if x < 200}
    assert found == {i for i in range(200) if int(a[i] ^ b[i]).bit_count() <= limit}


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(100)] + [(500, 501), (501, 501), (501, 500), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).collect() == []
