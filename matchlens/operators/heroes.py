"""Hero state over time, rebuilt from the change log, and views of it.

A hero entity is (game, name).  Its messages apply in (eventTime,
partition, offset) order; each message sets some properties, and the
state after the message is the last value of every property so far.  A
snapshot row is emitted for a message once all tracked properties parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import f32, plain_float_sql, plain_int_sql
from matchlens.operators.decode import hero_messages, state_changes
from matchlens.operators.scan import RANGE, Running, bounded_tasks, cut_into_ranges, running, same_ranges
from matchlens.schemas import MESSAGE_ORDER, SNAPSHOT_COLUMNS, STATE_COLUMNS, TRACKED_PROPERTIES

HERO_KEY = ["game", "name"]

# The team (2, Radiant) and the player id that the selections keep.
RADIANT_TEAM = 2
FIRST_PLAYER = 0

# Health before a hero's first snapshot; its first snapshot is a gain of health + 1.
HEALTH_BEFORE_FIRST = -1


def _parsed(column: str, kind: str) -> F.Column:
    """A property's value as set by one message: struct(v), v null when unparseable.

    Parsing where a message sets a property, rather than after filling,
    parses each value once; an unparseable value still replaces the
    previous one in the state.
    """
    value = plain_int_sql(column) if kind == "int" else plain_float_sql(column)
    return F.expr(f"CASE WHEN `{column}` IS NOT NULL THEN named_struct('v', {value}) END")


def snapshot_states(feed: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every valid message with the hero's typed state after it (nulls where unparsed).

    Messages are dealt out by hero and time as raw lines, so properties are
    extracted and parsed once, by as many tasks as there are ranges, however
    few files the topic has.  Keeps the ``_range`` column.
    """
    messages = cut_into_ranges(hero_messages(feed), HERO_KEY, MESSAGE_ORDER, ranges or bounded_tasks(feed))
    filled = running(
        state_changes(messages, RANGE),
        keys=HERO_KEY,
        order=MESSAGE_ORDER,
        specs=[Running(column, "last", _parsed(column, kind)) for _, column, kind in TRACKED_PROPERTIES],
    )
    typed = [F.col(column)["v"].alias(column) for column in STATE_COLUMNS]
    return filled.select("game", "name", *typed, "eventTime", "partition", "offset", RANGE)


def _complete() -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STATE_COLUMNS])


def hero_snapshots(feed: DataFrame, ranges: int | None = None, keep_range: bool = False) -> DataFrame:
    """One typed snapshot per valid hero message whose state is complete.

    With ``keep_range`` the ``_range`` column stays, so that later scans per
    hero need not cut the rows into ranges again.
    """
    snapshots = snapshot_states(feed, ranges).filter(_complete())
    return snapshots if keep_range else snapshots.select(*SNAPSHOT_COLUMNS)


def health_gains(snapshots: DataFrame, ranges: int | None = None, written: bool = False) -> DataFrame:
    """Health increases between consecutive snapshots of each hero.

    The health before a hero's first snapshot counts as -1, and every
    snapshot, drops included, becomes the next previous value.  Pass
    ``written`` when ``snapshots`` is a written table.
    """
    with_previous = running(
        snapshots.select(*HERO_KEY, *MESSAGE_ORDER, "health", *same_ranges(snapshots)),
        keys=HERO_KEY,
        order=MESSAGE_ORDER,
        specs=[Running("_previous", "last", F.col("health"), include_current=False)],
        ranges=ranges,
        written=written,
    )
    change = F.col("health") - F.coalesce(F.col("_previous"), F.lit(HEALTH_BEFORE_FIRST))
    return (
        with_previous.select("game", "name", change.alias("hpChange"), "eventTime", "partition", "offset")
        .filter(F.col("hpChange") > 0)
    )


def basic_attributes(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("game", "name", "level", "health", "xp", "eventTime")


def team_selection(snapshots: DataFrame, team: int = RADIANT_TEAM) -> DataFrame:
    """Snapshots on a team, with primary attributes; the team is read per snapshot."""
    return snapshots.filter(F.col("teamNumber") == team).select(
        "game", "name", "strength", "agility", "intellect", "eventTime"
    )


def player_selection(snapshots: DataFrame, player: int = FIRST_PLAYER) -> DataFrame:
    """All snapshot columns of one player id, read per snapshot."""
    return snapshots.filter(F.col("id") == player).select(*SNAPSHOT_COLUMNS[:-2])


def world_x(cell_x: F.Column, vec_x: F.Column) -> F.Column:
    """World x in 32-bit float arithmetic: cellX * 128 + vecX."""
    return f32(f32(cell_x.cast("double") * 128) + vec_x)


def world_y(cell_y: F.Column, vec_y: F.Column) -> F.Column:
    """World y in 32-bit float arithmetic: cellY * -128 - vecY + 32768."""
    return f32(f32(f32(cell_y.cast("double") * -128) - vec_y) + F.lit(32768).cast("float"))


def world_position(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "game",
        "name",
        world_x(F.col("cellX"), F.col("vecX")).alias("worldX"),
        world_y(F.col("cellY"), F.col("vecY")).alias("worldY"),
        "eventTime",
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each hero's last snapshot in message order (a map-side combined max)."""
    position = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    latest = snapshots.groupBy(*HERO_KEY).agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), position).alias("s"))
    return latest.select("s.*")


def property_history(changes: DataFrame, ranges: int | None = None) -> DataFrame:
    """From when to when each property of each hero had each value.

    A value holds from its change until the next different one; the last
    has no end.  Of several changes at one time only the last counts, and a
    change to the value already held begins nothing new.
    """
    keys = [*HERO_KEY, "property"]
    at_once = F.struct("partition", "offset", "pair_index")
    last = changes.groupBy(*keys, F.col("eventTime").alias("valid_from")).agg(F.max_by("value", at_once).alias("value"))
    held = running(last, keys, ["valid_from"], [Running("_before", "last", F.col("value"), include_current=False)], ranges=ranges)
    begun = held.filter("_before IS NULL OR value <> _before").drop("_before")
    periods = running(begun, keys, ["valid_from"], [Running("valid_to", "next", F.col("valid_from"))])
    return periods.select(*keys, "value", "valid_from", "valid_to")
