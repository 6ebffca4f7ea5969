"""Conversation repair against every possible way to edit small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from matchlens.llm import conversation_repair as repair

WELL_FORMED = re.compile(r"(s?(ua)+)?")
TEXTS = ["Yes.", "No!", "and then", "", " \n", "Why?", "Yes. "]
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", ""]


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if turn in seen else None if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and result of the best repair, trying all with at most two inserted turns at a place."""
    faults = _faults(turns)

    @cache
    def rest(at: int, roles: str, inserted: int) -> tuple[int, str, tuple]:
        # Only the shape matters for what may follow, so long beginnings are shortened.
        found = [(0, "", ())] if at == len(turns) and WELL_FORMED.fullmatch(roles) else []
        steps = [(3, "I", role, "", at, inserted + 1) for role in ("user", "assistant") if inserted < 2]
        if at < len(turns):
            role, text = turns[at]
            steps.append((4, "D", None, text, at + 1, 0))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                steps.append((extra, "K", role, text, at + 1, 0))
                steps += [(3 + extra, "R", other, text, at + 1, 0) for other in ("user", "assistant")]
        for cost, edit, role, text, then, count in steps:
            shape = roles if role is None else roles + (role[:1] or "?")
            if not re.fullmatch(r"(s?(ua)*u?)?", shape):
                continue
            shape = shape[-1:] if shape[-1:] != "a" else "ua"
            cost_after, edits, kept = rest(then, shape, count)
            if cost_after < 10**9:
                found.append((cost + cost_after, edit + edits, (*([(role, text)] if role is not None else []), *kept)))
        return min(found, default=(10**9, "", ()), key=lambda f: f[:2])

    cost, edits, kept = rest(0, "", 0)
    return cost, edits, "\n".join(f"{role}:{text}" for role, text in kept)


def test_cheapest_edits_equal_all_ways():
    chance = random.Random(5)
    for _ in range(400):
        turns = [(chance.choice(ROLES), chance.choice(TEXTS)) for _ in range(chance.randint(0, 9))]
        repairing, edits = repair.Repair(), []
        repairing.next_look = chance.choice([1, 32])
        for (role, text), fault in zip(turns, _faults(turns)):
            edits += repairing.add(role, fault, (None, role, text, fault))
        edits += repairing.end()
        result = "\n".join(f"{e.role}:{e.turn[2] if e.turn else ''}" for e in edits if e.role is not None)
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits), result) == cheapest(turns)


def test_long_conversations_are_decided_on_the_way():
    """Ten thousand turns: only a short stretch is ever undecided."""
    repairing, decided = repair.Repair(), 0
    for n in range(10_000):
        role = ("user", "assistant", "assistant")[n % 3]
        decided += sum(e.turn is not None for e in repairing.add(role, None, (n, role, f"{n}.", None)))
        assert n - decided < 200
    assert decided + sum(e.turn is not None for e in repairing.end()) == 10_000


def test_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello"),
        (2, None, None, None), (2, None, "user", " "),
        (3, 4, "assistant", "One."), (3, 9, "user", "Two."), (3, 9, "user", "Two?"), (3, None, "user", "First."),
        (None, 1, "user", "Hey."), (None, 2, "assistant", "Ho."),
    ]
    messages = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, edit string")
    report = {r.conv_id: r for r in repair.repair_report(repair.repair_conversations(messages.repartition(3))).collect()}
    assert set(report) == {1, 2, 3, None}
    for key, row in report.items():
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = [(r[2] or "", r[3] or "") for r in mine]
        cost, edits, result = cheapest(turns)
        faults = _faults(turns)
        initials = [role[:1] for role, _ in turns]
        numbers = {r[1] for r in mine} - {None}
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, hashlib.sha256(result.encode()).hexdigest())
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("columns", ["conv_id long, turn long, role string, text string", "conv_id string, turn int, role string, text string"])
def test_no_conversations(spark, columns):
    assert repair.repair_report(repair.repair_conversations(spark.createDataFrame([], columns))).collect() == []
