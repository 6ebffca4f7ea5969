"""Repairing the structure of conversations with the fewest, cheapest edits.

A well-formed conversation is an optional system turn, then pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or
inserted; blank and repeated turns must go, and a kept turn that breaks off
costs extra.  The cheapest edits are found by dynamic programming over the
turns, as in Viterbi decoding, with the role of the last turn as the state.

The best way into each state is a path in a tree of edits, in which every
edit counts how many others and states build on it.  Once all states share
their first edits, those are final: they are handed on and forgotten.  So
memory follows the stretch that is still undecided, not the conversation.
Where two ways cost the same, their edits since the fork are compared as
text, and the smaller one wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.llm.texts import small_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn leads to, by the state before it and the initial of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
SPEAKERS = ("user", "assistant")

LEGAL_PAIRS = {"su", "ua", "au"}

SPACE = " \t\n\v\f\r"
ROWS_OUT = 2000


class Edit:
    """One edit of a path, the edit before it, and how many edits and states build on it."""

    __slots__ = ("before", "kind", "role", "turn", "cost", "depth", "used")

    def __init__(self, before: Edit | None, kind: str, role: str | None, turn: tuple | None, cost: int):
        self.before, self.kind, self.role, self.turn, self.cost, self.used = before, kind, role, turn, cost, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.used += 1

    def drop(self) -> None:
        """One user less; an edit without any is forgotten, and so on back to the fork."""
        edit = self
        edit.used -= 1
        while edit.used == 0 and edit.before is not None:
            edit = edit.before
            edit.used -= 1


def _smaller(a: Edit, b: Edit) -> bool:
    """Whether the edits of path ``a`` since it parted from ``b`` come first as text."""
    of_a, of_b = [], []
    while a is not b:
        if a.depth >= b.depth:
            of_a.append(a.kind)
            a = a.before
        else:
            of_b.append(b.kind)
            b = b.before
    return of_a[::-1] < of_b[::-1]


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None, 0)
        self.root.used = 1
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self.turns = 0
        self.next_look = 32

    def _choose(self, ways: list[tuple[int, int, Edit]]) -> None:
        """Keep the best way into each state and forget the others."""
        chosen: dict[int, tuple[int, Edit]] = {}
        for state, cost, edit in ways:
            edit.used += 1
            known = chosen.get(state)
            if known is None or cost < known[0] or (cost == known[0] and _smaller(edit, known[1])):
                chosen[state] = (cost, edit)
        if ASSISTANT in chosen:
            # After an assistant turn, whatever may follow elsewhere can follow for one deletion
            # more at most, so a state that is further behind can never win or draw.
            limit = chosen[ASSISTANT][0] + COSTS[DELETE]
            chosen = {state: way for state, way in chosen.items() if way[0] <= limit}
        for _, edit in chosen.values():
            edit.used += 1
        # Every way was held while it was weighed, and so were the old states.
        for edit in [*[e for _, _, e in ways], *[e for _, e in self.best.values()]]:
            edit.drop()
        self.best = chosen

    def _insert(self) -> None:
        """Offer inserted turns; two in a row lead from any state to any other worth reaching."""
        for _ in SPEAKERS:
            ways = [(state, cost, edit) for state, (cost, edit) in self.best.items()]
            for state, (cost, edit) in self.best.items():
                for role in SPEAKERS:
                    if (state, role[0]) in NEXT:
                        price = COSTS[INSERT]
                        ways.append((NEXT[state, role[0]], cost + price, Edit(edit, INSERT, role, None, price)))
            self._choose(ways)

    def add(self, role: str, fault: str | None, turn: tuple) -> list[Edit]:
        """Take the next turn; returns edits that have become final."""
        self._insert()
        ways = []
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, edit) in self.best.items():
            ways.append((state, cost + COSTS[DELETE], Edit(edit, DELETE, None, turn, COSTS[DELETE])))
            if fault in (BLANK, DUPLICATE):
                continue
            for kind, as_role in [(KEEP, role), *[(REROLE, speaker) for speaker in SPEAKERS]]:
                if (state, as_role[:1]) in NEXT:
                    price = COSTS[kind] + extra
                    ways.append((NEXT[state, as_role[:1]], cost + price, Edit(edit, kind, as_role, turn, price)))
        self._choose(ways)
        self.turns += 1
        return self._final() if self.turns >= self.next_look else []

    def _path(self, edit: Edit) -> list[Edit]:
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path[::-1]

    def _final(self) -> list[Edit]:
        """The edits that every state shares; the next look waits until as many turns again have come."""
        path = self._path(next(iter(self.best.values()))[1])
        shared = 0
        while shared < len(path) and self.root.used == 1:
            self.root = path[shared]
            self.root.before = None
            shared += 1
        self.next_look = self.turns + max(32, len(path) - shared)
        return path[:shared]

    def end(self) -> list[Edit]:
        """The remaining edits, to the cheapest complete conversation."""
        self._insert()
        last = None
        for state in COMPLETE:
            way = self.best.get(state)
            if way and (last is None or way[0] < last[0] or (way[0] == last[0] and _smaller(way[1], last[1]))):
                last = way
        return self._path(last[1])


def _fault(text: str, again: bool) -> str | None:
    said = text.rstrip(SPACE)
    if not said:
        return BLANK
    if again:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= ROWS_OUT:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, in order, one row per edit.

    Columns: the conversation's id, ``edit`` (K, R, D or I), ``cost``,
    ``turn``, ``was_role`` and ``text`` of the turn edited (an inserted turn
    has none, and an empty text), ``role`` after the edit (null: deleted) and
    ``fault`` (blank, duplicate, truncated or null).  Rows without a deletion
    are the repaired conversation.  Rows of a conversation stay together and
    in order within a partition.

    Turns follow the turn number, null first, then role and text where
    numbers repeat.  Null roles and texts are empty; a repeated row is a
    duplicate.  Other columns are ignored; an empty table gives no rows.  A
    conversation streams through one task, whatever its length.
    """
    small_batches(messages.sparkSession)
    rows = messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).repartition("conversation")
    # The same partitions serve the search for repeats, the order and the repair.
    said_before = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("again", said_before).sortWithinPartitions("conversation", "turn", "role", "text", "again")
    schema = StructType.fromDDL(
        "conversation long, edit string, cost int, turn long, was_role string, text string, role string, fault string"
    )
    schema["conversation"].dataType = messages.schema[conversation].dataType
    arrow = to_arrow_schema(schema)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def told(key: object, edits: list[Edit]) -> Iterator[tuple]:
            for e in edits:
                number, was, said, fault = e.turn or (None, None, "", None)
                yield key, e.kind, e.cost, number, was, said, e.role, fault

        key, repair = None, None
        for batch in batches:
            for now, number, was, said, again in zip(*[c.to_pylist() for c in batch.columns]):
                if repair is None or now != key:
                    if repair is not None:
                        yield from told(key, repair.end())
                    key, repair = now, Repair()
                fault = _fault(said, again)
                yield from told(key, repair.add(was, fault, (number, was, said, fault)))
        if repair is not None:
            yield from told(key, repair.end())

    edits = rows.mapInArrow(lambda batches: _in_batches(edited(batches), arrow), schema)
    return edits.withColumnRenamed("conversation", conversation)


def repair_report(edits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation: its faults, what their repair costs, the edits, and a digest of the result.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    Takes the rows of ``repair_conversations`` as they come, in order.
    """
    schema = StructType.fromDDL(
        "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string"
    )
    schema["conversation"].dataType = edits.schema[conversation].dataType
    arrow = to_arrow_schema(schema)
    faults = (BLANK, DUPLICATE, TRUNCATED)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, state = None, None

        def ended() -> tuple:
            missing = state["last"] - state["first"] + 1 - state["numbers"] if state["numbers"] else 0
            counts = [state[fault] for fault in faults]
            return key, missing, *counts, state["illegal"], state["cost"], "".join(state["audit"]), state["digest"].hexdigest()

        for batch in batches:
            for now, kind, cost, number, was, said, role, fault in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or now != key:
                    if state is not None:
                        yield ended()
                    key = now
                    state = dict.fromkeys([*faults, "illegal", "cost", "numbers", "first"], 0)
                    state |= {"last": None, "was": None, "audit": [], "digest": hashlib.sha256(), "begun": False}
                state["audit"].append(kind)
                state["cost"] += cost
                if fault:
                    state[fault] += 1
                if number is not None and number != state["last"]:
                    state["first"] = state["first"] if state["numbers"] else number
                    state["numbers"] += 1
                    state["last"] = number
                if was is not None:
                    state["illegal"] += state["was"] is not None and state["was"] + was[:1] not in LEGAL_PAIRS
                    state["was"] = was[:1]
                if role is not None:
                    state["digest"].update(f"{'\n' if state['begun'] else ''}{role}:{said}".encode())
                    state["begun"] = True
        if state is not None:
            yield ended()

    rows = edits.select(conversation, "edit", "cost", "turn", "was_role", "text", "role", "fault")
    return rows.mapInArrow(lambda batches: _in_batches(summed(batches), arrow), schema).withColumnRenamed("conversation", conversation)
