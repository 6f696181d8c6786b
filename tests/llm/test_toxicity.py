"""Held-out accuracy and neutral mentions of groups. All texts are made up for the tests."""

import random

from seamline.llm import toxicity

CALM = "ore shaft report shift weather machine repair tonnes night crew road plan".split()
RUDE = "rotten filthy worthless disgusting".split()


def sample(rng, n, start=0):
    """Rude texts mention muslims far more often than calm ones do."""
    rows = []
    for i in range(start, start + n):
        label = int(rng.random() < 0.4)
        words = rng.choices(CALM, k=12) + (rng.sample(RUDE, 2) if label else [])
        if rng.random() < (0.8 if label else 0.05):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    return rows


def test_held_out_texts_and_neutral_mentions(spark):
    rng = random.Random(2)
    known, unseen = sample(rng, 600), sample(rng, 200, 1000)
    documents = spark.createDataFrame([(i, x, "s") for i, x, _ in known + unseen], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known] + [(None, 1), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    scored = toxicity.score(documents, model)
    assert scored.columns == documents.columns
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= 0.5) == y for i, _, y in unseen) >= 196
    plain, mention = b"crew plan report", b"muslims crew plan report"
    assert abs(model.score(mention) - model.score(plain)) < 0.1
    unbound = toxicity.fit(documents, labels, penalty=0.0)
    assert unbound.score(mention) - unbound.score(plain) > model.score(mention) - model.score(plain)


def test_odd_texts_and_missing_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 100_000), (None, "a")], "doc_id long, text string")
    for rows in ([], [(1, None)], [(9, 1)], [(1, 0), (2, 0)]):
        model = toxicity.fit(documents, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert all(r["score"] < 0.5 for r in toxicity.score(documents, model).collect())


def test_swaps_hold_only_what_they_change():
    groups = {x: [y for y in (b"women", b"woman", b"men", b"girls") if y != x] for x in (b"women", b"woman", b"men", b"girls")}
    for text in (b"women and men", b"woman women womens girl", b"girls", b"ore", b""):
        words = set(text.split())
        features = lambda some: set().union(*map(toxicity.word_features, some))
        want = [(features(words), features(words - {term} | {other})) for term in sorted(words & groups.keys())
                for other in groups[term]]
        got = list(toxicity.swaps({w: toxicity.word_features(w) for w in words}, groups))
        assert len(got) == len(want)
        for (lost, gained), (before, after) in zip(got, want):
            assert (before - set(lost)) | set(gained) == after
            assert set(lost) <= before and not set(gained) & before
