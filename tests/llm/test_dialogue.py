"""Conversation repair against a search over whole lists of edits. All turns are made up for the tests."""

import random

import pytest

from seamline.llm import dialogue

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(codes):
    """The cheapest edits, least in the alphabet, carrying every list of edits along."""
    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                role = "a" if last == "u" else "u"
                best[role] = min(best.get(role, (10**9, "")), (cost + 2, edits + "I"))
        return best

    best = {"": (0, "")}
    for code in codes:
        found = {}
        for last, (cost, edits) in with_inserts(dict(best)).items():
            ways = [(last, cost + 3, "D")]
            if code not in "bd":
                cost += code.isupper()
                ways += [(role, cost + 2, "R") for role in FOLLOWS[last] if role != "s"]
                ways += [(role, cost, "K") for role in FOLLOWS[last] if role == code.lower()]
            for role, total, edit in ways:
                found[role] = min(found.get(role, (10**9, "")), (total, edits + edit))
        best = found
    best = with_inserts(best)
    return min(best[x] for x in ("", "a") if x in best)[1]


def test_best_edits():
    rng = random.Random(3)
    for _ in range(3000):
        codes = "".join(rng.choice("sSuUaAoObduaua") for _ in range(rng.randint(1, 24)))
        assert dialogue._piece_edits(codes, *dialogue._piece_borders([{"piece": 0, "step": dialogue._piece_step(codes)}])[0][1:]) \
            == plain_edits(codes), codes


CLOSED = [("system", "Be kind."), ("user", "Why?"), ("assistant", "So."), ("user", "And?"), ("assistant", "Then so.")]


@pytest.mark.parametrize("bits", [12, 1])
def test_faults_and_repairs(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogue, "PIECE_BITS", bits)
    rng = random.Random(bits)
    rows = [(1, n, r, t, "clash") for n, (r, t) in enumerate(CLOSED)]
    rows += [(2, 0, "user", " \t", "x"), (2, 5, "user", "Why", "x"), (2, 5, "user", "Why", "x"), (None, 1, None, "Hm.", "x"),
             (None, None, "user", None, "x"), (3, None, None, None, "x")]
    long = [rng.choice(CLOSED + [("user", f"Number {n}."), ("assistant", f"Number {n}")]) for n in range(300)]
    rows += [(4, n, *x, "x") for n, x in enumerate(long)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    found = {r["conv_id"]: r for r in dialogue.repair_reports(frame).collect()}
    counts = lambda r: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KKKKK")
    assert counts(found[2]) == (4, 1, 1, 1, 2, 9, "DDD")
    assert counts(found[None]) == (0, 1, 0, 0, 1, 6, "DD")
    assert counts(found[3]) == (0, 1, 0, 0, 0, 3, "D")
    seen, codes = set(), ""
    for role, text in long:
        codes += "d" if (role, text) in seen else role[0] if text[-1] in ".?" else role[0].upper()
        seen.add((role, text))
    assert found[4]["audit"] == plain_edits(codes)
    turns = dialogue.repaired_turns(frame).where("conv_id = 4 and edit <> 'D'").orderBy("place").collect()
    roles = "".join(t["role"][0] for t in turns)
    assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
    assert [t["text"] for t in turns if t["edit"] != "I"] == [
        x[1] for x, e in zip(long, found[4]["audit"].replace("I", "")) if e != "D"]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.repair_reports(none).count() == 0
