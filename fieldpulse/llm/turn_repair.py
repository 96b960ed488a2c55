"""Repair of the turn structure of conversations, by the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn. Turns are kept, given another role, deleted or inserted. How
a conversation stands after any of its turns is one of four states, so the edits
of a stretch of turns are summed up in a small table: what it costs to get from
each state to each other one, and which ways come first in the alphabet. Such
tables join like links of a chain. A conversation is halved, costs from the
front and from the back meet in the middle, the best state there is fixed, and
both halves are solved in the same way. So is a conversation that is spread over
many tasks: first the states between its stretches, then each stretch by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.tables import saved, small

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEW, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow in each state, by their initials, and where they lead.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}
#: What edits cost; a turn without a proper end adds one where it stays.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
NEVER = 1 << 60

#: Turns that are taken together, as a power of two.
STRETCH = 16

#: Blank turns and repeated ones must go.
FAULTS = ("", "blank", "duplicate", "truncated")

#: A step: its cost and edits, inserted turns first.
Step = tuple[int, str]
#: Costs and ranks from each state to each other one. Of ways from one state, those with
#: a smaller rank come first in the alphabet.
Table = tuple[tuple[tuple[int, int], ...], ...]


@lru_cache(maxsize=None)
def steps(initial: str, fault: int) -> tuple[tuple[Step, ...], ...]:
    """The cheapest step over one turn from each state to each other one, and of equally cheap ones the first."""
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    stays = UNFINISHED if FAULTS[fault] == "truncated" else 0
    for start in range(4):
        # More than two turns in a row are never worth inserting.
        for inserted in (x for n in range(3) for x in product("ua", repeat=n)):
            at: int | None = start
            for role in inserted:
                at = None if at is None else FOLLOWS[at].get(role)
            if at is None:
                continue
            ways = [(at, DELETE, "D")]
            if FAULTS[fault] not in ("blank", "duplicate"):
                ways += [(FOLLOWS[at].get(initial), KEEP + stays, "K")]
                ways += [(FOLLOWS[at].get(role), REROLE + stays, "R") for role in ROLES]
            for end, cost, edit in ways:
                if end is not None:
                    best[start][end] = min(best[start][end], (cost + INSERT * len(inserted), "I" * len(inserted) + edit))
    return tuple(map(tuple, best))


#: The cheapest way to end in each state: insert what is missing.
TAILS: tuple[Step, ...] = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


@lru_cache(maxsize=None)
def one_turn(initial: str, fault: int) -> Table:
    """The table of a single turn. All its steps end with the turn's own edit, so
    that none is the beginning of another."""
    return tuple(tuple((cost, sorted(x for _, x in row).index(edits)) for cost, edits in row) for row in steps(initial, fault))


def _extended(front: list[tuple[int, int]], table: Table) -> list[tuple[int, int]]:
    """Costs and ranks of the best ways to each state, one stretch further on."""
    ways = []
    for end in range(4):
        cost, rank, start = min((front[s][0] + table[s][end][0], front[s][1], s) for s in range(4))
        ways.append((min(cost, NEVER), (rank, table[start][end][1])))
    order = sorted(rank for _, rank in ways)
    return [(cost, order.index(rank)) for cost, rank in ways]


def joined(first: Table, second: Table) -> Table:
    """The table of two stretches, one after the other."""
    return tuple(tuple(_extended(list(row), second)) for row in first)


def crossings(tables: list[Table], start: int, end: int) -> list[int]:
    """The states between stretches on the best way from ``start`` to ``end``."""
    found = [start] * (len(tables) + 1)
    found[-1] = end
    todo = [(0, len(tables))]
    while todo:
        i, j = todo.pop()
        if j - i < 2:
            continue
        middle = (i + j) // 2
        front = [(0 if s == found[i] else NEVER, 0) for s in range(4)]
        for table in tables[i:middle]:
            front = _extended(front, table)
        back = [0 if s == found[j] else NEVER for s in range(4)]
        for table in reversed(tables[middle:j]):
            back = [min(cost + b for (cost, _), b in zip(row, back)) for row in table]
        found[middle] = min((f + b, rank, s) for s, ((f, rank), b) in enumerate(zip(front, back)))[2]
        todo += [(i, middle), (middle, j)]
    return found


def last_state(tables: Iterable[Table], start: int = NEW) -> int:
    """The state after the last stretch on the best way to a complete conversation."""
    front = reduce(_extended, tables, [(0 if s == start else NEVER, 0) for s in range(4)])
    return min((cost + TAILS[s][0], rank, s) for s, (cost, rank) in enumerate(front))[2]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Neighbouring turns of one conversation in one stretch."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv_id"], row["stretch"]) != (held[0]["conv_id"], held[0]["stretch"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The table of each stretch of a conversation that has several."""
    for run in _runs(batches):
        table = reduce(joined, (one_turn(r["initial"], r["fault"]) for r in run))
        yield pa.record_batch({"conv_id": pa.array([run[0]["conv_id"]], pa.int64()), "stretch": pa.array([run[0]["stretch"]], pa.int64()),
                               "cells": pa.array([[x for row in table for cell in row for x in cell]], pa.list_(pa.int64()))})


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each stretch of a conversation starts and ends."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            tables = []
            for part in row["parts"]:
                cells = list(zip(part["cells"][::2], part["cells"][1::2]))
                tables.append(tuple(tuple(cells[i:i + 4]) for i in range(0, 16, 4)))
            states = crossings(tables, NEW, last_state(tables))
            out += [{"conv_id": row["conv_id"], "stretch": part["stretch"], "enter": a, "leave": b, "final": part is row["parts"][-1]}
                    for part, a, b in zip(row["parts"], states, states[1:])]
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("conv_id", pa.int64()), ("stretch", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()), ("final", pa.bool_())]))


EDITS = "conv_id long, place long, step int, edit string, turn long, role string, text string, initial string, fault string, cost int"
_EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("turn", pa.int64()),
                    ("role", pa.string()), ("text", pa.string()), ("initial", pa.string()), ("fault", pa.string()), ("cost", pa.int32())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each stretch, with the turns that they leave."""
    out: list[dict] = []
    for run in _runs(batches):
        tables = [one_turn(r["initial"], r["fault"]) for r in run]
        whole = run[0]["enter"] is None
        start, end = (NEW, last_state(tables)) if whole else (run[0]["enter"], run[0]["leave"])
        states = crossings(tables, start, end)
        for row, before, after in zip(run, states, states[1:]):
            cost, edits = steps(row["initial"], row["fault"])[before][after]
            _write(out, row, before, edits, cost)
        if whole or run[0]["final"]:
            _write(out, run[-1], end, TAILS[end][1], TAILS[end][0], len(edits))
        if len(out) > 5000:
            yield pa.RecordBatch.from_pylist(out, schema=_EDITS)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema=_EDITS)


def _write(out: list[dict], row: dict, state: int, edits: str, cost: int, first: int = 0) -> None:
    """Add a row for each edit made on the way over a turn or after the last one."""
    for step, edit in enumerate(edits, first):
        base = {"conv_id": row["conv_id"], "place": row["place"], "step": step, "edit": edit}
        if edit == "I":
            role = "a" if state == USER else "u"
            out.append(base | {"role": ROLES[role], "text": "", "cost": INSERT})
            state, cost = FOLLOWS[state][role], cost - INSERT
            continue
        base |= {"turn": row["turn"], "initial": row["initial"], "fault": FAULTS[row["fault"]] or None, "cost": cost}
        role = row["role"] if edit == "K" else ROLES["a" if state == USER else "u"]
        out.append(base if edit == "D" else base | {"role": role, "text": row["text"]})


def _solved(turns: DataFrame, conv_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns in order, with their faults and the states that their stretch leads between."""
    rows = turns.select(
        F.col(conv_column).cast("long").alias("conv_id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"),
    ).where("conv_id is not null")
    order = "conv_id", "turn", "role", "text", "row"
    # These numbers ascend over all partitions, so a conversation may lie in several.
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                   .withColumn("place", F.monotonically_increasing_id()).withColumn("stretch", F.shiftright("place", STRETCH)))
    code = F.xxhash64("role", "text").alias("code"), F.hash("text", "role").alias("code2")
    again = small(saved(placed.select("conv_id", *code, "place").groupBy("conv_id", "code", "code2").agg(
        F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")))
    end = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (F.when(end == "", 1).when(F.col("place") > F.col("first"), 2)
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    judged = placed.select("*", *code).join(again, ["conv_id", "code", "code2"], "left").select(
        "conv_id", "stretch", "place", "turn", "role", "text", fault.alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"))

    def in_order(df: DataFrame) -> DataFrame:
        """Whole stretches in order, which only joins with large tables take apart."""
        return df.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place")

    spread = saved(placed.groupBy("conv_id").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a < b").select("conv_id"))
    tables = in_order(judged.join(small(spread), "conv_id", "left_semi")).mapInArrow(_tables, "conv_id long, stretch long, cells array<long>")
    bounds = saved(tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "cells"))).alias("parts")).mapInArrow(
        _bounds, "conv_id long, stretch long, enter int, leave int, final boolean"))
    return in_order(judged.join(small(bounds), ["conv_id", "stretch"], "left"))


def repaired(turns: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
             text_column: str = "text") -> DataFrame:
    """Repair conversations to an optional system turn and pairs of a user and an assistant turn.

    Turns are taken in the order of turn, nulls first, then of role and text.
    Returns a row for each edit, in the order of conv_id, place and step: edit is
    K (kept), R (given another role), D (deleted) or I (inserted, with an empty
    text); role and text are those of the repaired turn, null if it is deleted;
    turn, initial (of the old role, if it is s, u or a) and fault describe the old
    one, and cost is what the edit costs.

    Faults are blank (nothing but white space), duplicate (role and text were
    there before) and truncated (no full stop, exclamation or question mark at the
    end), the first that fits. The first two must be deleted. All edits together
    are the cheapest, and of equally cheap ones the first in the alphabet. A null
    role or text is empty; rows without a conversation id are left out. Other
    columns are not read.
    """
    return _solved(turns, conv_column, turn_column, role_column, text_column).mapInArrow(_edited, EDITS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the edits of each conversation, which stream by in order."""
    now: _Summary | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.counts["conv_id"]:
                if now is not None:
                    done.append(now.row())
                now = _Summary(row["conv_id"])
            now.add(row)
        yield pa.RecordBatch.from_pylist(done, schema=_SUMMARY)
    if now is not None:
        yield pa.RecordBatch.from_pylist([now.row()], schema=_SUMMARY)


_SUMMARY = pa.schema([(c, pa.string() if t == "string" else pa.int64()) for c, t in (x.split() for x in SUMMARY.split(", "))])


class _Summary:
    """What the edits of one conversation come to."""

    def __init__(self, conv_id: int) -> None:
        self.counts = {"conv_id": conv_id} | dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.text, self.some = hashlib.sha256(), False
        self.turn: int | None = None
        self.initial: str | None = None

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.counts["cost"] += row["cost"]
        if row["edit"] != "D":
            self.text.update(("\n" * self.some + f"{row['role']}:{row['text']}").encode())
            self.some = True
        if row["edit"] == "I":
            return
        if row["fault"]:
            self.counts[row["fault"]] += 1
        if self.initial is not None and self.initial + row["initial"] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = row["initial"]
        if row["turn"] is not None and row["turn"] != self.turn:
            if self.turn is not None:
                self.counts["gaps"] += row["turn"] - self.turn - 1
            self.turn = row["turn"]

    def row(self) -> dict:
        return self.counts | {"audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def repair_summaries(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and what its repair costs and leaves.

    Returns conv_id, gaps (missing numbers between its turns), blank, duplicate
    and truncated turns, illegal neighbours of roles, cost, audit (all edits in
    order) and repaired_sha256 (of the repaired turns as role:text, joined by line
    breaks). Ids of ``conversations`` that have no turns get zeros, an empty audit
    and the hash of an empty text. Other rules are those of ``repaired``.
    """
    solved = _solved(turns, "conv_id", "turn", "role", "text")
    whole = solved.where("enter is null").mapInArrow(_edited, EDITS).mapInArrow(_summed, SUMMARY)
    # A hash reads its text from start to end, so conversations in several stretches are put together for it.
    parts = solved.where("enter is not null").mapInArrow(_edited, EDITS).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step").mapInArrow(_summed, SUMMARY)
    found = whole.union(parts)
    if conversations is None:
        return found
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return conversations.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left").withColumns(
        counts | {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))})
