"""Repair of conversations whose turns are empty, repeated, missing or in the wrong role.

A repaired conversation is empty, or has pairs of a user and an assistant turn,
with a system turn before them if one was there.  Turns are kept, given another
role, deleted or inserted at the least total cost; of equally cheap repairs the
one whose edits come first in the alphabet is taken.

What may follow depends on four states only: nothing yet, after a system, a user
or an assistant turn.  The repair is found by divide and conquer: costs from the
start forwards and from the end backwards meet in the middle, the best state to
cross there is chosen, and both halves are solved alone.  That needs memory for
two vectors of four costs, not for a table.  Long conversations are cut into
pieces first: each piece is reduced to its costs between any two states, the
same search over pieces finds the states at their borders, and then every piece
is solved on its own, wherever it lies.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections import Counter, deque
from functools import lru_cache
from itertools import islice
from typing import Callable, Iterator, NamedTuple, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seamline.llm.storage import stored

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: Stands behind the last turn, where only inserts are possible.
END = "$"
#: Turns of a piece, as a power of two.
PIECE_BITS = 12
SPACE = " \t\n\x0b\x0c\r"

#: Cost and edits of the best way from each state to each other one, or None.
Step = tuple[tuple["tuple[int, str | int] | None", ...], ...]
#: For every state, the least cost to reach it and the alphabetical place of the edits that do.
Vector = tuple["tuple[int, int] | None", ...]


def _turn_after(state: int) -> int:
    """The only turn that may be inserted: an assistant's after a user's, else a user's."""
    return ASSISTANT if state == USER else USER


def _row_step(code: str) -> Step:
    """The edits of one turn, with any inserts before it.

    ``code`` is the initial of the turn's role, in upper case if its text is
    unfinished, ``b`` or ``d`` for a blank or duplicate turn, or :data:`END`.
    """
    ways: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for start in STATES:
        state = start
        for inserts in range(3):
            cost, edits = inserts * INSERT, "I" * inserts
            if code == END:
                if state in (NOTHING, ASSISTANT):
                    ways.setdefault((start, NOTHING), []).append((cost, edits))
            else:
                ways.setdefault((start, state), []).append((cost + DELETE, edits + "D"))
                if code not in "bd":
                    cost += UNFINISHED * code.isupper()
                    role = INITIALS.get(code.lower())
                    if role == _turn_after(state) or role == SYSTEM and state == NOTHING:
                        ways.setdefault((start, role), []).append((cost, edits + "K"))
                    ways.setdefault((start, _turn_after(state)), []).append((cost + RENAME, edits + "R"))
            state = _turn_after(state)
    return tuple(tuple(min(ways[a, b]) if (a, b) in ways else None for b in STATES) for a in STATES)


STEPS = {code: _row_step(code) for code in "sSuUaAoObd" + END}


def _ahead(costs: Vector, step: Step) -> Vector:
    """Costs after one more step.

    No way's edits are the start of another's that ends at the same turn, so the
    places of two ways stay in order whatever follows.
    """
    best = [min(((costs[a][0] + step[a][b][0], costs[a][1], step[a][b][1]) for a in STATES if costs[a] and step[a][b]),
                default=None) for b in STATES]
    order = sorted({x[1:] for x in best if x})
    least = min(x[0] for x in best if x)
    return tuple((x[0] - least, order.index(x[1:])) if x else None for x in best)


def _back(costs: tuple, step: Step) -> tuple:
    """Costs to the end from before a step, given those from after it."""
    best = [min((costs[b] + step[a][b][0] for b in STATES if costs[b] is not None and step[a][b]), default=None)
            for a in STATES]
    least = min(x for x in best if x is not None)
    return tuple(x if x is None else x - least for x in best)


# Costs differ by little between states, so few vectors occur and nearly all steps are looked up.
_ahead_of_turn = lru_cache(1 << 16)(lambda costs, code: _ahead(costs, STEPS[code]))
_back_of_turn = lru_cache(1 << 16)(lambda costs, code: _back(costs, STEPS[code]))


def crossings(items: Sequence, start: int, end: int, ahead: Callable = _ahead_of_turn,
              back: Callable = _back_of_turn) -> list[int]:
    """The state after each item on the best way from ``start`` to ``end``."""
    if len(items) == 1:
        return [end]
    middle = len(items) // 2
    forward = tuple((0, 0) if s == start else None for s in STATES)
    for item in items[:middle]:
        forward = ahead(forward, item)
    backward = tuple(0 if s == end else None for s in STATES)
    for item in reversed(items[middle:]):
        backward = back(backward, item)
    meet = min((f[0] + b, f[1], s) for s, f, b in zip(STATES, forward, backward) if f and b is not None)[2]
    return crossings(items[:middle], start, meet, ahead, back) + crossings(items[middle:], meet, end, ahead, back)


@lru_cache(1 << 16)
def _short_edits(codes: str, start: int, end: int) -> str:
    states = [start, *crossings(codes, start, end)]
    return "".join(STEPS[code][a][b][1] for code, a, b in zip(codes, states, states[1:]))


def best_edits(codes: str, start: int = NOTHING, end: int = NOTHING) -> str:
    """The edits of turns ``codes``: K, R, D for each, with an I for every turn inserted before it."""
    return (_short_edits if len(codes) <= 16 else _short_edits.__wrapped__)(codes, start, end)


_least_of_turn = lru_cache(1 << 16)(
    lambda costs, code: min(costs[a][0] + x[0] for a in STATES if costs[a] for x in STEPS[code][a] if x))


def _piece_step(codes: str) -> list[tuple[int, int, int, int]]:
    """(start, end, cost, alphabetical place) of a piece's best edits between any two states."""
    found = []
    for start in STATES:
        # Vectors hold costs above their least one, so the least ones are added up beside them.
        costs, total = tuple((0, 0) if s == start else None for s in STATES), 0
        for code in codes:
            total += _least_of_turn(costs, code)
            costs = _ahead_of_turn(costs, code)
        found += [(start, end, total + x[0], x[1]) for end, x in enumerate(costs) if x]
    return found


def _piece_borders(pieces: list) -> list[tuple[int, int, int, bool]]:
    """(piece, start, end, last) for every (piece, step) of a conversation, in order."""
    steps = []
    for piece in pieces:
        step = [[None] * 4 for _ in STATES]
        for start, end, cost, place in piece["step"]:
            step[start][end] = (cost, place)
        steps.append(tuple(map(tuple, step)))
    steps.append(tuple(tuple(x and (x[0], 0) for x in row) for row in STEPS[END]))
    states = [NOTHING, *crossings(steps, NOTHING, NOTHING, _ahead, _back)]
    return [(p["piece"], a, b, p is pieces[-1]) for p, a, b in zip(pieces, states, states[1:])]


def _piece_edits(codes: str, start: int, end: int, last: bool) -> str:
    """The edits of a piece, and behind the last one those that end the conversation."""
    return best_edits(codes, start, end) + (STEPS[END][end][NOTHING][1] if last else "")


def _in_order(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns of a conversation in one partition and in order, each piece's edits before its turns.

    The repair is found from one letter for every turn.  Texts are shuffled once,
    here, and are only read one after another.
    """
    order = ["conversation", "turn", "role", "head", "digest"]
    text = F.coalesce(F.col(text_col), F.lit(" "))
    # Turns with equal numbers stand by role and text.
    turns = conversations.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.left(text, F.lit(32)).alias("head"),
        F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    body = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*INITIALS), initial).otherwise("o")
    code = F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    letters = stored(turns.select(*order, code.alias("code"), F.monotonically_increasing_id().alias("row")), "dialogue-turns")
    placed = stored(letters.repartitionByRange(*order, "row").sortWithinPartitions(*order, "row")
                    .withColumn("place", F.monotonically_increasing_id()), "dialogue-order")
    same = ["conversation", "role", "digest"]
    first = (placed.where("code <> 'b'").groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select(*[F.col(c).alias(f"first_{c}") for c in same], "first"))
    coded = placed.join(first, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in same], "left").withColumn(
        "code", F.when((F.col("code") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("code")))
    piece = F.shiftright("place", PIECE_BITS).alias("piece")
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    pieces = stored(coded.groupBy("conversation", piece).agg(
        F.min(F.struct(*order[1:])).alias("start_at"), F.array_join(F.transform(in_order, lambda x: x["code"]), "")
        .alias("codes")), "dialogue-pieces")
    step = F.udf(_piece_step, "array<struct<start:int,end:int,cost:long,place:int>>")
    borders = F.udf(_piece_borders, "array<struct<piece:long,start:int,end:int,last:boolean>>")
    states = (pieces.select("conversation", F.struct("piece", step("codes").alias("step")).alias("x"))
              .groupBy("conversation").agg(borders(F.array_sort(F.collect_list("x"))).alias("x"))
              .select(F.col("conversation").alias("of"), F.inline("x").alias("of_piece", "start", "end", "last")))
    edits = F.udf(_piece_edits, "string")("codes", "start", "end", "last")
    plan = pieces.join(states, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("of_piece"))).select(
        "conversation", "start_at.*", "piece", "codes", edits.alias("edits"))
    return (plan.unionByName(turns, allowMissingColumns=True).repartition("conversation")
            .sortWithinPartitions(*order, F.asc_nulls_last("piece"))
            .select("conversation", "turn", "role", "text", "codes", "edits"))


class Turn(NamedTuple):
    """A turn of a repaired conversation, or a deleted one.

    ``edit`` is K, R, D or I; inserted turns have no number and no old role.
    """

    place: int
    turn: int | None
    role: str
    text: str
    edit: str
    fault: str | None
    old_role: str | None


FAULTS = {"b": "blank", "d": "duplicate"}


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Turn | None]]:
    """(conversation, turn) for the rows of :func:`_in_order`; None instead of a turn ends a conversation."""
    current, place, state, tail = None, 0, NOTHING, ""
    waiting: deque[tuple[str, str]] | None = None

    def inserted(edits: str) -> Iterator[tuple[object, Turn]]:
        nonlocal place, state
        for _ in edits:
            place, state = place + 1, _turn_after(state)
            yield current, Turn(place, None, ROLES[state], "", "I", None, None)

    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = zip(*(x.to_pylist() for x in batch.slice(at, 1000).columns))
            for conversation, turn, role, text, codes, edits in rows:
                if waiting is None or conversation != current:
                    if waiting is not None:
                        yield from inserted(tail)
                        yield current, None
                    current, place, state, waiting = conversation, 0, NOTHING, deque()
                if edits is not None:
                    tail = edits[len(edits.rstrip("I")):]
                    waiting.extend(zip(re.findall("I*[KRD]", edits), codes, strict=True))
                    continue
                own, code = waiting.popleft()
                yield from inserted(own[:-1])
                place, edit, old_role = place + 1, own[-1], role
                if edit == "R":
                    state = _turn_after(state)
                    role = ROLES[state]
                elif edit == "K":
                    state = INITIALS[code.lower()]
                fault = FAULTS.get(code, "truncated" if code.isupper() else None)
                yield current, Turn(place, turn, role, text, edit, fault, old_role)
    if waiting is not None:
        yield from inserted(tail)
        yield current, None


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), schema)], schema=schema)


def repaired_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Every turn of every conversation after its repair, deleted ones included.

    Columns: the id and those of :class:`Turn`.  Turns are taken by number, null
    ones first, and by role and text where numbers are equal.  Null texts and
    roles count as one space, so such turns are blank or get a role.  Turns
    without an id form one conversation.
    """
    ids = conversations.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, ids)]).add("place", "long").add("turn", "long").add("role", "string") \
        .add("text", "string").add("edit", "string").add("fault", "string").add("old_role", "string")
    arrow = to_arrow_schema(schema)

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((c, *t) for c, t in _replayed(batches) if t), arrow)

    return _in_order(conversations, id_col, turn_col, role_col, text_col).mapInArrow(turns, schema)


LEGAL = {"su", "ua", "au"}


def repair_reports(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """A row for every conversation: its faults, and the audit, cost and digest of its repair.

    Takes the rows as :func:`repaired_turns` does.  ``gaps`` counts the numbers
    missing between the first and the last turn; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` lists the edits, and
    ``repaired_sha256`` is the digest of the repaired lines ``role:text``.  A
    conversation is read in order and never held, as its digest needs no more.
    """
    schema = T.StructType([T.StructField(id_col, conversations.schema[id_col].dataType)])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fresh = lambda: (Counter(), io.StringIO(), hashlib.sha256(), None, None, None)
        n, audit, digest, before, first, last = fresh()
        for conversation, t in _replayed(batches):
            if t is None:
                gaps = last - first + 1 - n["numbers"] if n["numbers"] else 0
                yield (conversation, gaps, n["blank"], n["duplicate"], n["truncated"], n["illegal"], n["cost"],
                       audit.getvalue(), digest.hexdigest())
                n, audit, digest, before, first, last = fresh()
                continue
            audit.write(t.edit)
            n["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[t.edit]
            if t.edit != "D":
                n["cost"] += UNFINISHED * (t.fault == "truncated")
                digest.update(f"{chr(10) * (n['kept'] > 0)}{t.role}:{t.text}".encode())
                n["kept"] += 1
            if t.edit != "I":
                n[t.fault] += 1
                n["illegal"] += before is not None and before + t.old_role[:1] not in LEGAL
                before = t.old_role[:1]
                if t.turn is not None and t.turn != last:
                    n["numbers"] += 1
                    first, last = t.turn if first is None else first, t.turn

    return _in_order(conversations, id_col, turn_col, role_col, text_col).mapInArrow(
        lambda batches: _batches(reports(batches), arrow), schema)
