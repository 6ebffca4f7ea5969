"""Keyed state for streams: hero state per (game, name), team state per (game, teamNumber).

Each processor receives a key's new rows of one micro-batch, applies them
in (eventTime, partition, offset) order after everything earlier, and
keeps its state in the state store (RocksDB) with no expiry.  Arrays are
processed with numpy; only the short team-member loop is per row.

The hero processor fuses every hero-keyed view: it emits one update per
complete snapshot carrying the snapshot, the health of the hero's
previous snapshot (for health gains) and any new primary attribute
record.  The team processor emits, per team snapshot, the team total
level (when a member joins or changes level) and the member positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from matchlens.schemas import MESSAGE_ORDER, POINTS, SNAPSHOT_SCHEMA, TRACKED_PROPERTIES

STATE_COLUMNS = [column for _, column, _ in TRACKED_PROPERTIES]
SET_COLUMNS = [f"{column}_set" for column in STATE_COLUMNS]
INT_COLUMNS = {column for _, column, kind in TRACKED_PROPERTIES if kind == "int"}
HEALTH = STATE_COLUMNS.index("health")

# Attributes in the order the primary attribute rule tries them.
ATTRIBUTES = ["strength", "agility", "intellect"]
ATTRIBUTE_COLUMNS = [STATE_COLUMNS.index(a) for a in ATTRIBUTES]

HEALTH_BEFORE_FIRST = -1
RECORD_START = 0.0


def _typed(kind: str) -> T.DataType:
    return T.IntegerType() if kind == "int" else T.FloatType()


HERO_STATE_SCHEMA = T.StructType(
    [
        *[T.StructField(f"{column}_set", T.BooleanType()) for column in STATE_COLUMNS],
        *[T.StructField(column, _typed(kind)) for _, column, kind in TRACKED_PROPERTIES],
        T.StructField("previousHealth", T.IntegerType()),
        T.StructField("record", T.DoubleType()),
    ]
)

HERO_UPDATE_SCHEMA = T.StructType(
    [
        *SNAPSHOT_SCHEMA.fields,
        T.StructField("previousHealth", T.IntegerType()),
        T.StructField("recordAttribute", T.StringType()),
        T.StructField("recordValue", T.FloatType()),
    ]
)

TEAM_STATE_SCHEMA = T.StructType(
    [
        T.StructField("members", T.ArrayType(T.StringType())),
        T.StructField("levels", T.ArrayType(T.IntegerType())),
        T.StructField("xs", T.ArrayType(T.DoubleType())),
        T.StructField("ys", T.ArrayType(T.DoubleType())),
        T.StructField("total", T.LongType()),
    ]
)

TEAM_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("game", T.IntegerType()),
        T.StructField("teamNumber", T.IntegerType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("levelChanged", T.BooleanType()),
        T.StructField("totalLevel", T.IntegerType()),
        T.StructField("positions", POINTS),
    ]
)


def _batch(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """A key's rows of one micro-batch, in message order."""
    return pd.concat(list(rows), ignore_index=True).sort_values(MESSAGE_ORDER, kind="stable", ignore_index=True)


def _first_beating(record: float, values: list[float]) -> int:
    for index, value in enumerate(values):
        if value > record:
            return index
    return -1


def advance_hero(saved: tuple | None, pdf: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
    """Apply one micro-batch of a hero's messages, in order, to its saved state.

    Returns the new state and the updates to emit.  Input per message: for
    each tracked property ``<column>_set`` (the message sets it) and
    ``<column>`` (its parsed value, null when unparseable).  A set value
    replaces the state's value even when null.
    """
    n = len(pdf)
    count = len(STATE_COLUMNS)
    if saved:
        known_before = np.array(saved[:count], dtype=bool)
        value_before = np.array([np.nan if v is None else float(v) for v in saved[count : 2 * count]])
        previous_health, record = saved[2 * count], saved[2 * count + 1]
    else:
        known_before = np.zeros(count, dtype=bool)
        value_before = np.full(count, np.nan)
        previous_health, record = None, None

    # Rows by properties: which message sets each property, and to what.
    sets = pdf[SET_COLUMNS].to_numpy(dtype=bool)
    values = pdf[STATE_COLUMNS].to_numpy(dtype="float64", na_value=np.nan)
    last_set = np.maximum.accumulate(np.where(sets, np.arange(n)[:, None], -1), axis=0)
    filled = np.where(last_set >= 0, values[np.maximum(last_set, 0), np.arange(count)], value_before)
    emitted = np.flatnonzero(~np.isnan(filled).any(axis=1))
    snapshots = filled[emitted]

    health = snapshots[:, HEALTH].astype("int64")
    first_previous = HEALTH_BEFORE_FIRST if previous_health is None else previous_health
    previous = np.concatenate([[first_previous], health[:-1]]) if len(emitted) else health

    current = RECORD_START if record is None else float(record)
    attributes: list[str | None] = []
    records = np.full(len(emitted), np.nan)
    for row, values_row in enumerate(snapshots[:, ATTRIBUTE_COLUMNS].tolist()):
        index = _first_beating(current, values_row)
        if index >= 0:
            current = float(values_row[index])
            records[row] = current
            attributes.append(ATTRIBUTES[index])
        else:
            attributes.append(None)

    last = filled[-1]
    state = (
        *[bool(k) for k in known_before | sets.any(axis=0)],
        *[
            None if np.isnan(v) else (int(v) if column in INT_COLUMNS else float(v))
            for column, v in zip(STATE_COLUMNS, last)
        ],
        int(health[-1]) if len(emitted) else previous_health,
        current,
    )
    if not len(emitted):
        return state, pd.DataFrame(columns=HERO_UPDATE_SCHEMA.fieldNames())
    out = {"game": pdf["game"].to_numpy()[emitted], "name": pdf["name"].to_numpy()[emitted]}
    for position, column in enumerate(STATE_COLUMNS):
        out[column] = snapshots[:, position].astype("int32" if column in INT_COLUMNS else "float32")
    for column in MESSAGE_ORDER:
        out[column] = pdf[column].to_numpy()[emitted]
    out["previousHealth"] = previous.astype("int32")
    out["recordAttribute"] = np.array(attributes, dtype=object)
    out["recordValue"] = records.astype("float32")
    return state, pd.DataFrame(out)


class HeroStateProcessor(StatefulProcessor):
    """Hero state after every message, with previous health and attribute records."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("hero", HERO_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        saved = self.state.get() if self.state.exists() else None
        state, out = advance_hero(saved, _batch(rows))
        self.state.update(state)
        if len(out):
            yield out

    def close(self) -> None:
        pass


class TeamStateProcessor(StatefulProcessor):
    """Team total level and member positions after every snapshot of the team."""

    def __init__(self, team_size: int = 5) -> None:
        self.team_size = team_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("team", TEAM_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows)
        saved = self.state.get() if self.state.exists() else None
        members = list(saved[0]) if saved else []
        levels = list(saved[1]) if saved else []
        xs = list(saved[2]) if saved else []
        ys = list(saved[3]) if saved else []
        total = int(saved[4]) if saved else 0
        index = {name: i for i, name in enumerate(members)}

        changed: list[bool] = []
        totals: list[int] = []
        positions: list[list[dict] | None] = []
        for name, level, x, y in zip(pdf["name"], pdf["level"], pdf["worldX"], pdf["worldY"]):
            level = int(level)
            i = index.get(name)
            if i is None:
                index[name] = len(members)
                members.append(name)
                levels.append(level)
                xs.append(float(x))
                ys.append(float(y))
                total += level
                changed.append(True)
            else:
                changed.append(level != levels[i])
                total += level - levels[i]
                levels[i] = level
                xs[i] = float(x)
                ys[i] = float(y)
            totals.append(total)
            positions.append(
                [{"x": px, "y": py} for px, py in zip(xs, ys)] if len(members) == self.team_size else None
            )
        self.state.update((members, levels, xs, ys, total))
        yield pd.DataFrame(
            {
                "game": pdf["game"].to_numpy(),
                "teamNumber": pdf["teamNumber"].to_numpy(),
                "eventTime": pdf["eventTime"].to_numpy(),
                "partition": pdf["partition"].to_numpy(),
                "offset": pdf["offset"].to_numpy(),
                "levelChanged": changed,
                "totalLevel": pd.Series(totals, dtype="int32"),
                "positions": pd.Series(positions, dtype="object"),
            }
        )

    def close(self) -> None:
        pass
