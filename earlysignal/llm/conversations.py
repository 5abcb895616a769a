"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

The cheapest edits are found by iterative deepening A*: a depth-first search
under a cost bound that grows until a path is accepted. Edits are tried in
ASCII order of their initials, so the first accepted path is also the least of
equally cheap ones. A table of failed states, with the budget that each failed
on, keeps the search from trying them again.

* ``D`` delete a turn, cost 2; blank and repeated turns must go
* ``I`` insert an empty user or assistant turn, cost 5
* ``K`` keep a turn, cost 0
* ``R`` change a turn's role to user or assistant, cost 1

A turn that stays although its sentence is cut off adds 5.

Turns are range-partitioned in order, so a very long conversation spreads over
many tasks. Each task searches stretches of SEGMENT turns. A conversation that
lies within a task is finished there. For one that goes on in another task, each
stretch is searched from every role that may come before it to every role it
may end with, and the stretches are then joined in order, as a stream.

Defined cases: a null role or text is one space. Turns are ordered by number,
nulls first, then by role and text. Repeated rows are repeated turns. A null id
is a conversation of its own. A conversation without turns needs no edits.
Columns other than the four used are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlysignal.llm.components import stored

#: Turns that are searched at a time.
SEGMENT = 64
DELETE, INSERT, RELABEL, CUT_OFF = 2, 5, 1, 5
_SPACES = " \t\n\v\f\r"

#: What came last: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow by keeping a turn of this initial, and by relabelling or inserting one.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_MADE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_ENDS = (START, ASSISTANT)
#: Roles that may come last after more edits.
_REACHED = {START: {START, SYSTEM, USER, ASSISTANT}, SYSTEM: {SYSTEM, USER, ASSISTANT}, USER: {USER, ASSISTANT}, ASSISTANT: {USER, ASSISTANT}}
_LEGAL = ("su", "ua", "au")


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``."""
    said = text.rstrip(_SPACES)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


def cheapest_edits(turns: list[Turn], before: int, ends: Iterable[int]) -> tuple[int, str] | None:
    """(cost, initials) of the cheapest edits that lead from the role ``before`` to one of ``ends``; None if there are none."""
    n = len(turns)
    least = [0] * (n + 1)  # what the turns from here on cost at least: a faulty one is deleted or adds more
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i].fault else 0)
    hopeful = {state for state, reached in _REACHED.items() if reached.intersection(ends)}
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, budget: int) -> str | None:
        if i == n and state in ends:
            return ""
        if failed.get((i, state), -1) >= budget:
            return None
        made = _MADE[state]
        moves = [("I", INSERT, i, made)]
        if i < n:
            moves.insert(0, ("D", DELETE, i + 1, state))
            if turns[i].fault not in ("blank", "duplicate"):
                more = CUT_OFF if turns[i].fault else 0
                kept = _KEPT.get((state, turns[i].role[:1]))
                moves += [("K", more, i + 1, kept)] * (kept is not None) + [("R", RELABEL + more, i + 1, made)]
        for initial, cost, to, then in moves:
            if then in hopeful and budget - cost >= least[to]:
                rest = search(to, then, budget - cost)
                if rest is not None:
                    return initial + rest
        failed[i, state] = budget
        return None

    # deleting all turns and inserting up to two leads to every end but a system turn, which can't be made
    for bound in range(least[0], DELETE * n + 2 * INSERT + 1):
        path = search(0, before, bound)
        if path is not None:
            return bound, path
    return None


def edited(turns: list[Turn], edits: str, before: int) -> Iterator[str]:
    """``role:text`` of each turn that is left."""
    left = iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(left)
        if edit == "K":
            before = _KEPT[before, turn.role[:1]]
            yield f"{turn.role}:{turn.text}"
        elif edit != "D":
            before = _MADE[before]
            yield f"{_NAMES[before]}:{turn.text if turn else ''}"


class Repair:
    """A conversation put together from stretches in order, holding only those whose edits are still open."""

    def __init__(self) -> None:
        self.open: dict[int, tuple[int, list[tuple[int, int, str]]]] = {START: (0, [])}  # by last role: cost; stretch, role before, edits
        self.turns: dict[int, list[Turn]] = {}
        self.stretches = self.distinct = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.lowest = self.last = None
        self.initial = self.audit = ""
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turns: list[Turn], options: list[tuple[int, int, int, str]]) -> None:
        """``options`` has (role before, role after, cost, edits) of the stretch."""
        for turn in turns:
            if turn.fault:
                self.faults[turn.fault] += 1
            if turn.number is not None and turn.number != self.last:
                self.distinct, self.last = self.distinct + 1, turn.number
                self.lowest = turn.number if self.lowest is None else self.lowest
            self.illegal += bool(self.stretches or turn is not turns[0]) and self.initial + turn.role[:1] not in _LEGAL
            self.initial = turn.role[:1]
        self.turns[self.stretches] = turns
        found: dict[int, tuple[int, str, list]] = {}
        for before, after, cost, edits in options:
            if before in self.open:
                total, path = self.open[before]
                path = [*path, (self.stretches, before, edits)]
                new = (total + cost, "".join(p[2] for p in path), path)
                if after not in found or new[:2] < found[after][:2]:
                    found[after] = new
        self.open = {after: (cost, path) for after, (cost, _, path) in found.items()}
        self.stretches += 1
        while len({tuple(path[:1]) for _, path in self.open.values()}) == 1 and all(path for _, path in self.open.values()):
            self._settle(next(iter(self.open.values()))[1][0])
            self.open = {after: (cost, path[1:]) for after, (cost, path) in self.open.items()}

    def _settle(self, piece: tuple[int, int, str]) -> None:
        stretch, before, edits = piece
        for line in edited(self.turns.pop(stretch), edits, before):
            self.digest.update(("\n" * (self.lines > 0) + line).encode())
            self.lines += 1
        self.audit += edits

    def result(self) -> dict:
        cost, _, path = min((cost, "".join(p[2] for p in path), path) for end, (cost, path) in self.open.items() if end in _ENDS)
        for piece in path:
            self._settle(piece)
        gaps = 0 if self.lowest is None else self.last - self.lowest + 1 - self.distinct
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": self.audit, "repaired_sha256": self.digest.hexdigest()}


_RESULT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_STRETCH = "turns array<struct<number:bigint,role:string,text:string,fault:string>>, options array<struct<before:int,after:int,cost:int,edits:string>>"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _finish(stretches: list[list[Turn]]) -> dict:
    """A whole conversation."""
    repair = Repair()
    for i, turns in enumerate(stretches):
        if i == len(stretches) - 1:
            found = [(b, _ENDS[-1], cheapest_edits(turns, b, _ENDS)) for b in repair.open]
        else:
            found = [(b, a, cheapest_edits(turns, b, (a,))) for b in repair.open for a in _REACHED[b]]
        repair.add(turns, [(b, a, *f) for b, a, f in found if f])
    return repair.result()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (id, turn, role, text): its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the
    last, ``blank``, ``duplicate`` and ``truncated`` the turns with that first
    fault, ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has the initials of the edits. ``conversations`` may name more ids:
    those without turns are reported too.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("conv"), F.col("turn").cast("bigint").alias("number"), text("role").alias("role"), text("text").alias("text"))
    rows = rows.withColumn("said", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    # a turn repeats an earlier one unless its number is the least with this role and text; sums within tasks come first
    number = F.struct("number")  # structs order a null before all numbers
    first = stored(rows.groupBy("conv", "said").agg(F.min(number).alias("first")), "first_turns")
    met = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said"))
    rows = rows.join(first.select(F.col("conv").alias("_conv"), F.col("said").alias("_said"), "first"), met).select("conv", "number", "role", "text", (~number.eqNullSafe(F.col("first"))).alias("later"))
    order = ["conv", "number", "role"]
    # a text's beginning is enough to deal out turns of equal number and role
    ordered = rows.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")

    kind = rows.schema["conv"].dataType.simpleString()
    schema = f"conv {kind}, place bigint, {_RESULT}, {_STRETCH}"
    arrow = _arrow_schema(schema)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[Turn]]]:
        before = None
        held: list[Turn] = []
        for batch in batches:
            for conv, number, role, said, later in zip(*(c.to_pylist() for c in batch.columns)):
                row = (conv, number, role, said)
                if before and held and (conv != before[0] or len(held) == SEGMENT):
                    yield before[0], held
                    held = []
                held.append(Turn(number, role, said, fault_of(said, later or row == before)))
                before = row
        if held:
            yield before[0], held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        out: list[dict] = []
        edge: tuple[object, list] | None = None  # the conversation at hand, which the next task may continue

        def as_stretches(conv: object, found: Iterable[list[Turn]]) -> Iterator[dict]:
            nonlocal place
            for turns_ in found:
                options = [(b, a, cheapest_edits(turns_, b, (a,))) for b in _REACHED for a in _REACHED[b]]
                yield {"conv": conv, "place": place, "turns": [t._asdict() for t in turns_], "options": [{"before": b, "after": a, "cost": f[0], "edits": f[1]} for b, a, f in options if f]}
                place += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(out, schema=arrow)
            out.clear()
            return batch

        first_conv = True
        for conv, group in groupby(stretches(batches), key=lambda s: s[0]):
            if edge:
                out.append({"conv": edge[0], **_finish(edge[1])})
                edge = None
            found = (turns_ for _, turns_ in group)
            if first_conv:  # it may have begun in the task before
                for row in as_stretches(conv, found):
                    out.append(row)
                    if len(out) >= SEGMENT:
                        yield flush()
                first_conv = False
                continue
            held = []
            for turns_ in found:
                held.append(turns_)
                if len(held) > SEGMENT:  # too long to hold: joined later, like those of several tasks
                    break
            if len(held) <= SEGMENT:
                edge = conv, held
            else:
                for row in (r for part in (held, found) for r in as_stretches(conv, part)):
                    out.append(row)
                    if len(out) >= SEGMENT:
                        yield flush()
            if len(out) >= 1000:
                yield flush()
        if edge:
            out += as_stretches(*edge)
        yield flush()

    found = stored(ordered.mapInArrow(search, schema), "searched")
    results = _arrow_schema(f"conv {kind}, {_RESULT}")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_ = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for conv, group in groupby(rows_, key=lambda r: r["conv"]):
            repair = Repair()
            for row in group:
                repair.add([Turn(**t) for t in row["turns"]], [(o["before"], o["after"], o["cost"], o["edits"]) for o in row["options"]])
            yield pa.RecordBatch.from_pylist([{"conv": conv, **repair.result()}], schema=results)

    several = found.filter("place is not null").select("conv", "place", "turns", "options").repartition("conv").sortWithinPartitions("conv", "place")
    names = [f.name for f in results]
    out = found.filter("place is null").select(*names).union(several.mapInArrow(join, f"conv {kind}, {_RESULT}"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("_conv")).distinct()
        none = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
        out = ids.join(out, F.col("_conv").eqNullSafe(F.col("conv")), "left").select(F.col("_conv").alias("conv"), *[F.coalesce(c, none.get(c, F.lit(0))).alias(c) for c in names[1:]])
    return out.withColumnRenamed("conv", id_col)
