"""Sorting the mixed output topic into one typed table per query.

The output topic holds the JSON results of many queries.  A record belongs
to the query whose telling field it carries; each query's records become a
table with that query's own fields, and all other records are kept apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import is_json_object, message_text, plain_int
from matchlens.operators.metrics import full_time, stated_event_time
from matchlens.schemas import POINTS, SNAPSHOT_SCHEMA
from matchlens.sources.sinks import JSON_OPTIONS, write_table

_HERO = "game string, name string"
_MESSAGE = "eventTime timestamp, partition int, offset bigint"
_SNAPSHOT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA[2:-3])

# The field that tells a query's results, in the order they are tried; the query; its fields.
RESULTS: list[tuple[str, str, str]] = [
    ("attackEfficiency", "attack_efficiency", "game string, attackerName string, attackEfficiency double, eventTime timestamp"),
    (
        "damageTotal",
        "damage_sliding_window",
        "window struct<start: timestamp, end: timestamp>, attacker string, game string, damageTotal double, eventTime timestamp",
    ),
    ("damageMin", "player_selection", f"{_HERO}, {_SNAPSHOT}, eventTime timestamp"),
    ("xp", "hero_basic_attributes", f"{_HERO}, level int, health int, xp int, eventTime timestamp"),
    ("strength", "team_selection", f"{_HERO}, strength float, agility float, intellect float, eventTime timestamp"),
    ("totalLevel", "team_total_level", f"game string, teamNumber int, totalLevel int, {_MESSAGE}"),
    ("worldX", "hero_world_position", f"{_HERO}, worldX float, worldY float, eventTime timestamp"),
    (
        "combatType",
        "damage_events",
        "game string, combatType string, attacker string, target string, value double, combatTime timestamp",
    ),
    ("hpChange", "health_gains", f"{_HERO}, hpChange int, {_MESSAGE}"),
    ("attribute", "primary_attribute", f"{_HERO}, attribute string, value float, {_MESSAGE}"),
    ("positions", "team_positions", f"game string, teamNumber int, positions {POINTS.simpleString()}, {_MESSAGE}"),
    ("area", "team_territory_area", f"game string, teamNumber int, {_MESSAGE}, area double"),
]

# Where records of no known query go.
UNKNOWN = "unknown"

INDEX_COLUMNS = ["partition", "offset", "query", "game", "eventTime", "writeTime"]


def result_query(text: Column) -> Column:
    """The query whose result a JSON object is, else null."""
    held = reduce(
        lambda found, result: found.when(F.get_json_object(text, f"$.{result[0]}").isNotNull(), result[1]),
        RESULTS[1:],
        F.when(F.get_json_object(text, f"$.{RESULTS[0][0]}").isNotNull(), RESULTS[0][1]),
    )
    return F.when(is_json_object(text), held)


def sort_records(records: DataFrame) -> DataFrame:
    """Every output record with its query (``unknown`` for none), game, event time and text."""
    text = message_text(F.col("value"))
    return records.select(
        "partition",
        "offset",
        F.coalesce(result_query(text), F.lit(UNKNOWN)).alias("query"),
        plain_int(F.get_json_object(text, "$.game")).alias("game"),
        stated_event_time(F.col("value")).alias("eventTime"),
        F.col("timestamp").alias("writeTime"),
        text.alias("text"),
    )


def typed_results(sorted_records: DataFrame, query: str) -> DataFrame:
    """One query's results with its own fields; ``record`` says which output record holds each.

    A field that does not fit its type is null.  ``game`` is a number
    whether the record states it as a number or as text.
    """
    fields = next(fields for _, name, fields in RESULTS if name == query)
    parsed = F.from_json("text", fields, JSON_OPTIONS)
    rows = sorted_records.filter(F.col("query") == query).select(
        F.struct("partition", "offset", "writeTime").alias("record"), parsed.alias("_fields")
    )
    return rows.select("record", "_fields.*").withColumn("game", plain_int(F.col("game")))


def archive_results(records: DataFrame, folder: str) -> DataFrame:
    """Write the archive into a folder and return its index, one row per record of a known query.

    The topic is read once, into ``sorted`` with one partition per query;
    each table under ``tables`` is made from its own partition alone.  The
    ``unknown`` partition is the quarantine: partition, offset and raw text.
    """
    sort_records(records).write.partitionBy("query").parquet(f"{folder}/sorted")
    found = records.sparkSession.read.schema(sort_records(records).schema).parquet(f"{folder}/sorted")
    for _, query, _ in RESULTS:
        write_table(typed_results(found, query), f"{folder}/tables/{query}")
    return found.filter(F.col("query") != UNKNOWN).select(*INDEX_COLUMNS)


# Totals closer than this are equal.
DAMAGE_TOLERANCE = 0.01

WINDOW_KEY = ["window_start", "attacker", "game"]


def published_windows(records: DataFrame) -> DataFrame:
    """The windowed damage totals on the output topic; of several for one window the latest written counts.

    Records without a readable window start, an attacker, a game or a number
    as their total are left out.
    """
    text = message_text(F.col("value"))
    total = F.get_json_object(text, "$.damageTotal").try_cast("double")
    found = records.filter(result_query(text) == "damage_sliding_window").select(
        full_time(F.get_json_object(text, "$.window.start")).alias("window_start"),
        F.get_json_object(text, "$.attacker").alias("attacker"),
        plain_int(F.get_json_object(text, "$.game")).alias("game"),
        F.when(F.abs(total) < float("inf"), total).alias("total"),
        F.struct("timestamp", "partition", "offset").alias("written"),
    )
    return found.dropna().groupBy(*WINDOW_KEY).agg(F.max_by("total", "written").alias("published"))


def compare_windows(windows: DataFrame, records: DataFrame) -> DataFrame:
    """Every window that should be or is on the output topic, with both totals and how they compare."""
    expected = windows.select(*WINDOW_KEY, F.col("damageTotal").alias("expected"))
    both = expected.join(published_windows(records), on=WINDOW_KEY, how="full")
    verdict = (
        F.when(F.col("published").isNull(), "missing")
        .when(F.col("expected").isNull(), "stray")
        .when(F.abs(F.col("expected") - F.col("published")) < DAMAGE_TOLERANCE, "equal")
        .otherwise("different")
    )
    return both.withColumn("verdict", verdict)


def audit_counts(compared: DataFrame) -> DataFrame:
    """Per game, how many windows are as they should be, differ, are missing or belong to nothing."""
    verdicts = [F.count_if(F.col("verdict") == v).alias(v) for v in ("equal", "different", "missing", "stray")]
    return compared.groupBy("game").agg(F.count("expected").alias("expected"), F.count("published").alias("published"), *verdicts)
