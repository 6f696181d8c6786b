"""Packing against the tokenizer itself and a plain best fit. All texts are made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seamline.llm import packing, queries


def plain_best_fit(lengths, window):
    left = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, x in enumerate(left) if x >= n]
        if fits:
            left[min(fits, key=lambda i: left[i])] -= n
        else:
            left.append(window - n)
    return len(left)


@pytest.mark.parametrize("seed", range(20))
def test_as_few_windows_as_a_plain_best_fit(seed):
    rng = random.Random(seed)
    window = rng.choice([5, 16, 33])
    lengths = [rng.randint(1, window) for _ in range(rng.randint(1, 200))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.best_fit(counts, window)
    used = defaultdict(list)
    for n, count in counts.items():
        rows = plan[plan[:, 0] == n]
        for rank in range(count):
            _, first, sequence, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
            used[sequence + rank - first].append((offset, n))
    assert len(used) == plain_best_fit(lengths, window)
    assert sorted(used) == list(range(len(used)))
    for pieces in used.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= window


def test_every_id_lies_in_one_piece(spark):
    definition = packing.tokenizer_text()
    plain = Tokenizer.from_str(definition)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Ore", "coal,", "naïve", "x\n\ny", " ", "ΑΣ", "don't", "12.5"])
                      for _ in range(rng.randint(0, 90))) for _ in range(40)]
    texts += [None, "", " ", "\x00 a\x00b", "word" * 500, "tail  \t end\r\n"]
    rows = [(i, x, "a", 5) for i, x in enumerate(texts)] + [(None, "no id", "a", 5), (3, texts[3], "a", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, share string, length int").repartition(3)
    got = packing.pack_documents(documents, definition, window=32).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] <= 32 and zlib.crc32(r["ids"]) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["start"], ids.tolist(), r["doc_tokens"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in rows:
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[doc_id])
        copies = 2 if doc_id == 3 else 1
        assert [x for _, ids, _ in own[::copies] for x in ids] == want
        assert {n for *_, n in own} == {len(want)}
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 32


def test_places_are_those_of_packed_ids(spark, tmp_path):
    documents = spark.createDataFrame([(1, "ore and coal"), (2, None)], "doc_id long, text string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.packed_pieces(spark, str(tmp_path))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert " ids#" in got._jdf.queryExecution().optimizedPlan().toString() and got.count() == 2


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, packing.tokenizer_text()).collect() == []
