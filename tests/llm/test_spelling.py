"""Spelling variants against a comparison of all words. All words are made up for the tests."""

import random
from collections import Counter

from seamline.llm.spelling import long_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_same_as_all_pairs(spark):
    rng = random.Random(11)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 12)))
        words[word] += rng.choice([1, 2, 30, 400])
        for _ in range(12):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "bé", "é"]) + word[i + 1:]
            words[word] += rng.choice([1, 2, 3, 40])
    words |= Counter({"aaaaaaa": 500, "aaaaaaaa": 40, "aaaaaaab": 3, "zzzzzz": 9})
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)]
    got = {r["word"]: tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    form = {w: min(near[w], key=lambda x: (-kept[x], x)) for w in kept if near[w]}
    form = {w: f for w, f in form.items() if kept[f] >= 10 * kept[w]}
    want = {}
    for w, n in kept.items():
        root = w
        while root in form:
            root = form[root]
        want[w] = (w, form.get(w), root, n, len(near[w]), kept.get(form.get(w)))
    assert got == want
    assert len({x[2] for x in want.values()}) < len(want)


def test_short_words_and_repeated_letters_meet_once(spark):
    words = ["", "a", "b", "aa", "ab", "ba", "aab", "abb", "aabb"]
    pairs = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    found = sorted(tuple(sorted((p["word"], p["near"]))) for p in pairs)
    assert found == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_words_of_texts(spark):
    texts = [(1, "ÉTÉS Straßen, straßen! abcdefg1hijklmn", 0), (2, None, 0), (3, "", 0), (4, "x" * 50_000, 0)]
    found = long_words(spark.createDataFrame(texts, "doc_id long, text string, word int")).collect()
    assert [tuple(r) for r in found] == [(1, "straßen"), (1, "straßen"), (1, "abcdefg"), (1, "hijklmn"), (4, "x" * 50_000)]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("letters", 9), ("leters", 1)], "word string, n long")
    near = near_words(words)
    assert [tuple(r) for r in near.collect()] == [("letters", 9, "leters", 1)]
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
