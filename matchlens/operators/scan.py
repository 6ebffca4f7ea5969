"""Running values over ordered rows of a key, split into ranges of rows.

Hero state, health deltas, team totals and watermarks are all running
values over one key's rows in event order: the last non-null value, a
running sum or a running maximum.  A plain ``Window.partitionBy(key)``
would put every row of a key into one task, and one long game can hold a
large share of all rows.  Here the rows of all keys, in order, are cut into
ranges of about equally many rows, however busy a key or a minute is:

1. every (key, range) is summarised in parallel (last value, sum, max);
2. a window over the small per-key list of range summaries gives each
   range the value carried in from the ranges before (or after) it;
3. a window over (key, range) combines the rows of the range with that
   carry-in.

A busy key lies in many ranges, a quiet one in one range with others.  The
rows feed steps 1 and 3, so they are written once, with their range, as a
table in the shared folder: nothing before the scan is computed twice, and
lineage ends there.  The ranges of one scan serve later scans over the same
keys and order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

RANGE = "_range"

# A task's memory follows the rows it sorts, so larger tables get more tasks.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is 'last' (last non-null), 'sum', 'max' or 'next'.

    With ``include_current`` false the value covers only earlier rows, so
    'last' gives the previous non-null value.  'next' looks ahead: it is the
    value of the key's next row, null after its last one; its source must
    not be null.
    """

    name: str
    kind: str
    source: Column
    include_current: bool = True


# The window aggregate that carries each kind of running value.
_CARRY = {
    "last": "last(`{0}`, true)",
    "sum": "sum(`{0}`)",
    "max": "max(`{0}`)",
}


def bounded_tasks(rows: DataFrame) -> int | None:
    """How many tasks share the rows so that none sorts many more than ``ROWS_PER_TASK``.

    None where there are few rows for the session's cores; its own shuffle
    settings serve then.  Counts the rows, so pass a table read from files,
    which is counted without reading its columns.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def deal_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A written table dealt out by (keys, _range), with a bounded number of rows a task."""
    tasks = bounded_tasks(rows)
    # A join adds its filter on nulls to one side only; stated here, it lets
    # all steps read one exchange.
    whole = rows.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in [*keys, RANGE]))
    return whole.repartition(*([tasks] if tasks else []), *keys, RANGE)


def cut_into_ranges(rows: DataFrame, keys: list[str], order: list[str], ranges: int | None = None) -> DataFrame:
    """Deal rows out by keys and order, and number the resulting ranges in ``_range``.

    Rows with a null key are left out.  Without ``ranges`` the session's
    shuffle settings decide how many there are.  The numbers hold only once
    the rows are written, which ``running`` does.
    """
    keyed = rows.dropna(subset=keys)
    places = [ranges] if ranges else []
    return keyed.repartitionByRange(*places, *keys, *order).withColumn(RANGE, F.spark_partition_id())


def running(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[Running],
    *,
    ranges: int | None = None,
    written: bool = False,
) -> DataFrame:
    """Add one column per spec holding its running value in ``order`` within ``keys``.

    A spec named like an existing column replaces it.  Rows that carry a
    ``_range`` column from an earlier scan over the same keys and order keep
    it; others are cut into ranges first.  Pass ``written`` when such rows
    are a written table, which is then read as it is.

    The result keeps ``_range`` and is hash-partitioned on (keys, _range).
    """
    sources = [f"_src{i}" for i in range(len(specs))]
    carries = [f"_carry{i}" for i in range(len(specs))]
    columns = [c for c in rows.columns if c != RANGE]
    if RANGE not in rows.columns:
        rows, written = cut_into_ranges(rows, keys, order, ranges), False
    rows = rows.select("*", *[spec.source.alias(src) for spec, src in zip(specs, sources)])
    if not written:
        rows = write_table(rows, run_folder(rows.sparkSession, "scans"))

    # Expressions are written as SQL text: one call per column keeps plan
    # building cheap when there are many running values.
    key_list = ", ".join(f"`{k}`" for k in keys)
    order_list = ", ".join(f"`{c}`" for c in order)
    position = f"named_struct({', '.join(f"'{c}', `{c}`" for c in order)})"
    summaries, carried = [], []
    per_key = f"OVER (PARTITION BY {key_list} ORDER BY `{RANGE}`"
    for spec, src, carry in zip(specs, sources, carries):
        if spec.kind == "last":
            summary = f"max_by(`{src}`, CASE WHEN `{src}` IS NOT NULL THEN {position} END)"
        elif spec.kind == "next":
            summary = f"min_by(`{src}`, {position})"
        else:
            summary = f"{spec.kind}(`{src}`)"
        summaries.append(F.expr(summary).alias(src))
        if spec.kind == "next":
            carried.append(F.expr(f"lead(`{src}`) {per_key})").alias(carry))
        else:
            earlier = f"{per_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            carried.append(F.expr(f"{_CARRY[spec.kind].format(src)} {earlier}").alias(carry))
    dealt = deal_out(rows, keys)
    carry_in = dealt.groupBy(*keys, RANGE).agg(*summaries).select(*keys, RANGE, *carried)

    inner, outputs = [], []
    for i, (spec, src, carry) in enumerate(zip(specs, sources, carries)):
        window = f"OVER (PARTITION BY {key_list}, `{RANGE}` ORDER BY {order_list}"
        within = f"_within{i}"
        if spec.kind == "next":
            inner.append(F.expr(f"lead(`{src}`) {window})").alias(within))
        else:
            end_row = "CURRENT ROW" if spec.include_current else "1 PRECEDING"
            frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end_row}"
            inner.append(F.expr(f"{_CARRY[spec.kind].format(src)} {window} {frame})").alias(within))
        if spec.kind == "sum":
            value = f"coalesce(`{within}`, 0) + coalesce(`{carry}`, 0)"
        elif spec.kind == "max":
            value = f"greatest(`{within}`, `{carry}`)"
        else:
            value = f"coalesce(`{within}`, `{carry}`)"
        outputs.append(F.expr(value).alias(spec.name))
    replaced = {spec.name for spec in specs}
    kept = [c for c in columns if c not in replaced]
    values = dealt.select(*dict.fromkeys([*keys, *kept]), RANGE, *inner)
    return values.join(carry_in, on=[*keys, RANGE], how="inner").select(*kept, RANGE, *outputs)


def latest_at(
    events: DataFrame,
    states: DataFrame,
    keys: list[str],
    event_time: str,
    state_order: list[str],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Every event with the latest state of its key at or before it, however old that is.

    ``state_order`` names the states' time and what breaks ties among them.
    ``name`` holds the state's remaining columns as a struct, null where the
    key has no state yet.  Events and states form one sequence per key, in
    which the last state is carried on, so no event is ever paired with more
    than one state.  Both sides need the same key columns; events with a
    null key are left out.
    """
    ties = [f"_tie{i}" for i in range(1, len(state_order))]
    event_values = [c for c in events.columns if c not in keys]
    state_values = [c for c in states.columns if c not in {*keys, *state_order}]
    left = events.select(
        *keys, F.col(event_time).alias("_time"), F.lit(True).alias("_is_event"), F.struct(*event_values).alias("_event")
    )
    right = states.select(
        *keys,
        F.col(state_order[0]).alias("_time"),
        F.lit(False).alias("_is_event"),
        *[F.col(c).alias(tie) for c, tie in zip(state_order[1:], ties)],
        F.struct(*state_values).alias("_state"),
    )
    carried = running(
        left.unionByName(right, allowMissingColumns=True),
        keys=keys,
        order=["_time", "_is_event", *ties],
        specs=[Running("_state", "last", F.col("_state"))],
        ranges=ranges,
    )
    return carried.filter("_is_event").select(*keys, "_event.*", F.col("_state").alias(name))


def same_ranges(rows: DataFrame) -> list[str]:
    """The range column, where rows carry one, for use in a selection."""
    return [RANGE] if RANGE in rows.columns else []
