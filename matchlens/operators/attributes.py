"""Primary attribute records: a sequential rule, run as a parallel scan.

Per hero, a record (attribute, value) starts at value 0.  On each snapshot
the first of strength, agility and intellect, in that order, that is
strictly greater than the record's value becomes the record and is
emitted.  This is not a running maximum: (20, 25, 30) three times emits
strength 20, agility 25, then intellect 30.

The rule has no associative form, so a hero's rows cannot simply be
summed up in pieces.  But the record after a stretch of snapshots is a
monotone step function of the record before it, and such functions
compose.  The scan runs in three steps, each bounded by a range of rows or
by the short list of a hero's ranges, never by a hero's whole match:

1. each (hero, range) is summarised as its step function, in parallel;
2. per hero, the functions of its ranges are chained in time order to find
   the record value entering each range;
3. each (hero, range) replays its snapshots from that value and emits.

A step function is held as ascending breakpoints ``t`` and values ``o``:
the result is ``o[k]`` for the first ``k`` with ``v < t[k]``, and ``v``
itself once ``v >= t[-1]``.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.scan import RANGE, cut_into_ranges, deal_out, same_ranges
from matchlens.schemas import MESSAGE_ORDER
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

HERO_KEY = ["game", "name"]

# The attributes, in the order the rule tries them.
ATTRIBUTES = ["strength", "agility", "intellect"]

NO_RECORD = float("-inf")
START_VALUE = 0.0

SUMMARY_SCHEMA = "game int, name string, _range long, t array<double>, o array<double>"
ENTRY_SCHEMA = "game int, name string, _range long, _entry double"
RECORD_SCHEMA = (
    "game int, name string, attribute string, value float, eventTime timestamp, partition int, offset bigint"
)


def _step(v: float, values: tuple[float, float, float]) -> tuple[float, int]:
    """One snapshot: the new record value and the index of the attribute that set it, or -1."""
    for index, candidate in enumerate(values):
        if candidate > v:
            return candidate, index
    return v, -1


def _apply(t: list[float], o: list[float], v: float) -> float:
    k = bisect_right(t, v)
    return v if k == len(t) else o[k]


def _then(t: list[float], o: list[float], values: tuple[float, float, float]) -> tuple[list[float], list[float]]:
    """The step function of (t, o) followed by one snapshot."""
    top = max([*t[-1:], *values])
    cuts = sorted({x for x in [*t, *values] if x <= top})
    outs = [_step(_apply(t, o, x), values)[0] for x in [NO_RECORD, *cuts[:-1]]]
    merged_t: list[float] = []
    merged_o: list[float] = []
    for cut, out in zip(cuts, outs):
        if merged_o and merged_o[-1] == out:
            merged_t[-1] = cut
        else:
            merged_t.append(cut)
            merged_o.append(out)
    # Records never fall below the start value, so pieces below it never apply.
    while len(merged_t) > 1 and merged_t[0] <= START_VALUE:
        merged_t.pop(0)
        merged_o.pop(0)
    if merged_t and merged_t[-1] <= START_VALUE:
        return [], []
    return merged_t, merged_o


def _summaries(batches):
    """Step function of each (hero, range), from partitions sorted by hero, range and order.

    A (hero, range) may continue into the next batch; its function is
    carried across batch boundaries.
    """
    out: list[tuple] = []
    t: list[float] = []
    o: list[float] = []
    current = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(pdf[[*HERO_KEY, RANGE]].itertuples(index=False, name=None))
        values = pdf[ATTRIBUTES].to_numpy(dtype="float64")
        for position, key in enumerate(keys):
            if key != current:
                if current is not None:
                    out.append((*current, t, o))
                current, t, o = key, [], []
            t, o = _then(t, o, tuple(values[position]))
    if current is not None:
        out.append((*current, t, o))
    yield pd.DataFrame(out, columns=[*HERO_KEY, RANGE, "t", "o"])


def _entries(batches):
    """Record value entering each range, chaining the functions of a hero's ranges in time order."""
    out: list[tuple] = []
    value = START_VALUE
    current = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(pdf[HERO_KEY].itertuples(index=False, name=None))
        ranges = pdf[RANGE].to_numpy()
        for position, key in enumerate(keys):
            if key != current:
                current, value = key, START_VALUE
            out.append((*key, int(ranges[position]), value))
            value = _apply(list(pdf["t"].iat[position]), list(pdf["o"].iat[position]), value)
    yield pd.DataFrame(out, columns=[*HERO_KEY, RANGE, "_entry"])


def _emitting(batches):
    value = START_VALUE
    previous = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(pdf[[*HERO_KEY, RANGE]].itertuples(index=False, name=None))
        entries = pdf["_entry"].to_numpy()
        values = pdf[ATTRIBUTES].to_numpy(dtype="float64")
        picked: list[int] = []
        names: list[str] = []
        records: list[float] = []
        for position, key in enumerate(keys):
            if key != previous:
                value = float(entries[position])
                previous = key
            value, index = _step(value, tuple(values[position]))
            if index >= 0:
                picked.append(position)
                names.append(ATTRIBUTES[index])
                records.append(value)
        chosen = pdf.iloc[picked]
        yield pd.DataFrame(
            {
                "game": chosen["game"].values,
                "name": pd.Series(chosen["name"].values, dtype="object").values,
                "attribute": pd.Series(names, dtype="object").values,
                "value": pd.Series(records, dtype="float32").values,
                "eventTime": chosen["eventTime"].values,
                "partition": chosen["partition"].values,
                "offset": chosen["offset"].values,
            }
        )


def _without_repeats(rows: DataFrame) -> DataFrame:
    """Leave out snapshots that can set no record.

    After three snapshots in a row with the same three attributes, further
    equal ones change nothing: each can raise the record at most once per
    attribute.  Attributes change at level-ups only, so few rows stay.
    """
    same_hero = Window.partitionBy(*HERO_KEY, RANGE).orderBy(*MESSAGE_ORDER)
    attributes = F.struct(*ATTRIBUTES)
    unchanged = reduce(lambda a, b: a & b, [attributes.eqNullSafe(F.lag(attributes, k).over(same_hero)) for k in (1, 2, 3)])
    return rows.withColumn("_repeats", unchanged).filter("NOT _repeats").drop("_repeats")


def primary_attribute(snapshots: DataFrame, ranges: int | None = None) -> DataFrame:
    """New primary attribute records per (game, name), one row per record set.

    Each step streams through partitions sorted by hero and time, so no
    group is ever gathered whole.  The snapshots that may set a record are
    written once to the shared folder, as two steps read them.
    """
    rows = snapshots.select(*HERO_KEY, *ATTRIBUTES, *MESSAGE_ORDER, *same_ranges(snapshots))
    if RANGE not in rows.columns:
        rows = cut_into_ranges(rows, HERO_KEY, MESSAGE_ORDER, ranges)
    rows = deal_out(write_table(_without_repeats(rows), run_folder(rows.sparkSession, "scans")), HERO_KEY)
    summaries = rows.sortWithinPartitions(*HERO_KEY, RANGE, *MESSAGE_ORDER).mapInPandas(_summaries, SUMMARY_SCHEMA)
    entries = (
        summaries.repartition(*HERO_KEY).sortWithinPartitions(*HERO_KEY, RANGE).mapInPandas(_entries, ENTRY_SCHEMA)
    )
    replayed = rows.join(entries, on=[*HERO_KEY, RANGE], how="inner")
    return replayed.sortWithinPartitions(*HERO_KEY, RANGE, *MESSAGE_ORDER).mapInPandas(_emitting, RECORD_SCHEMA)
