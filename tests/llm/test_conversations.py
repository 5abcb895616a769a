"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from earlysignal.llm import conversations as cv

SCHEMA = "conv_id long, turn int, role string, text string, cost int, place string, first int, said string"


def faults(rows):
    """Rows (turn, role, text) in order, each with its first fault."""
    out, seen = [], set()
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def repaired(rows) -> tuple[int, str, list[str]]:
    """Least (cost, edits) over all ways, by keeping the best way to each sequence position and last role."""
    marks, best = faults(rows), {(0, ""): (0, "", [])}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def offer(key, entry):
        if key not in best or entry[:2] < best[key][:2]:
            best[key] = entry
            return True
        return False

    for i in range(len(rows) + 1):
        grown = True
        while grown:  # insertions stay at the same place
            grown = False
            for last in ("", "s", "u", "a"):
                if (i, last) in best:
                    cost, edits, lines = best[i, last]
                    for new in set(follows[last]) - {"s"}:
                        grown |= offer((i, new), (cost + 5, edits + "I", [*lines, {"u": "user:", "a": "assistant:"}[new]]))
        if i == len(rows):
            break
        _, role, text = rows[i]
        for last in ("", "s", "u", "a"):
            if (i, last) in best:
                cost, edits, lines = best[i, last]
                offer((i + 1, last), (cost + 2, edits + "D", lines))
                if marks[i] not in ("blank", "duplicate"):
                    more = 5 * (marks[i] == "truncated")
                    if role[:1] and role[:1] in follows[last]:
                        offer((i + 1, role[:1]), (cost + more, edits + "K", [*lines, f"{role}:{text}"]))
                    for new in set(follows[last]) - {"s"}:
                        offer((i + 1, new), (cost + more + 1, edits + "R", [*lines, {"u": "user:", "a": "assistant:"}[new] + text]))
    return min(best[len(rows), last] for last in ("", "a") if (len(rows), last) in best)


def expected(rows) -> tuple:
    rows = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = [n for n, _, _ in rows if n is not None]
    marks, initials = faults(rows), [r[:1] for _, r, _ in rows]
    cost, edits, lines = repaired(rows)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, marks.count("blank"), marks.count("duplicate"), marks.count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(draw: random.Random, n: int) -> list[tuple]:
    roles = ("user", "assistant", "user", "assistant", "system", "tool", None, "")
    said = ("Hello.", "Yes!", "It is so", " \n", "", None, "Why? ", "One. Two")
    return [
        (None if draw.random() < 0.05 else i + draw.randrange(2), ("user", "assistant")[i % 2] if draw.random() < 0.7 else draw.choice(roles), f"Turn {i}." if draw.random() < 0.6 else draw.choice(said))
        for i in range(n)
    ]


def by_conversation(df) -> dict:
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in df.collect()}


def table(spark, rows: dict, parts: int):
    return spark.createDataFrame([(c, *r, 1, "x", 2, "y") for c, turns in rows.items() for r in turns], SCHEMA).repartition(parts)


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(11)
    rows = {c: made_up(draw, draw.randrange(1, 12)) for c in range(150)}
    rows[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    rows[900] = [(4, "user", "Same.")] * 5 + [(5, "assistant", "Same.")]
    assert by_conversation(cv.repair_conversations(table(spark, rows, 4))) == {c: expected(turns) for c, turns in rows.items()}


def test_long_conversations_are_joined_from_stretches(spark):
    draw = random.Random(12)
    rows = {c: made_up(draw, n) for c, n in enumerate((700, 130, 3, 64, 65))}
    rows[5] = [(i, "user", f"Only me, {i}.") for i in range(200)]
    got = by_conversation(cv.repair_conversations(table(spark, rows, 3)))
    assert got == {c: expected(turns) for c, turns in rows.items()}


def test_stretches_joined_in_any_cut_give_the_same_edits():
    draw = random.Random(13)
    for _ in range(60):
        rows = sorted(((n or 0, r or " ", t or " ") for n, r, t in made_up(draw, 14)))
        turns = [cv.Turn(*r, mark) for r, mark in zip(rows, faults(rows))]
        repair, at = cv.Repair(), 0
        while at < len(turns):
            part = turns[at : (at := at + draw.randrange(1, 6))]
            found = [(b, a, cv.cheapest_edits(part, b, (a,))) for b in range(4) for a in range(4)]
            repair.add(part, [(b, a, *f) for b, a, f in found if f])
        assert tuple(repair.result().values()) == expected(rows)


def test_conversations_without_turns(spark):
    none = table(spark, {}, 1)
    assert cv.repair_conversations(none).collect() == []
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert by_conversation(cv.repair_conversations(none, ids)) == {7: empty, None: empty}
