"""Streaming jobs: stateful views of the hero topic and the sinks they write.

Views take streaming DataFrames and return streaming DataFrames; sinks
start queries with a checkpoint, so a restart resumes after the last
committed micro-batch.  Append-only outputs use the file sink, whose
commit log makes each batch land exactly once.  Outputs that need update
mode or two tables per batch use ``foreachBatch`` and write each batch to
its own folder, replacing it on a replay, which is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.names import is_hero_unit, unify_name
from matchlens.functions.text import plain_float, plain_int
from matchlens.operators.combat import DAMAGE, GAIN_REACH_SECONDS, WATERMARK_DELAY_SECONDS
from matchlens.operators.decode import hero_state_changes
from matchlens.operators.heroes import world_x, world_y
from matchlens.schemas import MESSAGE_ORDER, SNAPSHOT_COLUMNS, TRACKED_PROPERTIES
from matchlens.session import run_folder
from matchlens.sources.sinks import as_output_records, kafka_sink_options
from matchlens.streaming.processors import (
    HERO_UPDATE_SCHEMA,
    TEAM_UPDATE_SCHEMA,
    HeroStateProcessor,
    TeamStateProcessor,
)

# Watermark delays of the attack efficiency stream: gains and hits.
GAIN_WATERMARK = "2 minutes"
HIT_WATERMARK = "10 seconds"
WINDOW_WATERMARK = f"{WATERMARK_DELAY_SECONDS} seconds"

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class StreamFolders:
    """Where one run of a streaming job keeps its output and checkpoint."""

    output: str
    checkpoint: str
    quarantine: str

    @staticmethod
    def at(root: str) -> StreamFolders:
        """The folders of a job that is started again and again; each start goes on where the last one ended."""
        return StreamFolders(f"{root}/output", f"{root}/checkpoint", f"{root}/quarantine")

    @staticmethod
    def new(spark: SparkSession, job: str) -> StreamFolders:
        """New folders for a single run."""
        return StreamFolders.at(run_folder(spark, "streams", job))


def hero_updates(feed: DataFrame) -> DataFrame:
    """Per complete hero snapshot: the snapshot, previous health and any new attribute record.

    Property values are parsed by Spark before the state operator; the
    state keeps the typed values between micro-batches.  The operator is
    ``transformWithStateInPandas``, which another state operator (the team
    state) may follow in the same query.
    """
    changes = hero_state_changes(feed)
    inputs = changes.select(
        "game",
        "name",
        *MESSAGE_ORDER,
        *[F.col(column).isNotNull().alias(f"{column}_set") for _, column, _ in TRACKED_PROPERTIES],
        *[
            (plain_int(F.col(column)) if kind == "int" else plain_float(F.col(column))).alias(column)
            for _, column, kind in TRACKED_PROPERTIES
        ],
    )
    return inputs.groupBy("game", "name").transformWithStateInPandas(
        statefulProcessor=HeroStateProcessor(),
        outputStructType=HERO_UPDATE_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def snapshots_of(updates: DataFrame) -> DataFrame:
    return updates.select(*SNAPSHOT_COLUMNS)


def gains_of(updates: DataFrame) -> DataFrame:
    change = F.col("health") - F.col("previousHealth")
    return updates.filter(change > 0).select("game", "name", change.alias("hpChange"), *MESSAGE_ORDER)


def attribute_records_of(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("recordAttribute").isNotNull()).select(
        "game",
        "name",
        F.col("recordAttribute").alias("attribute"),
        F.col("recordValue").alias("value"),
        *MESSAGE_ORDER,
    )


def team_updates(updates: DataFrame, team_size: int = 5) -> DataFrame:
    """Per team snapshot: whether the total level changed, the total, and member positions."""
    members = updates.select(
        "game",
        "teamNumber",
        "name",
        "level",
        world_x(F.col("cellX"), F.col("vecX")).cast("double").alias("worldX"),
        world_y(F.col("cellY"), F.col("vecY")).cast("double").alias("worldY"),
        *MESSAGE_ORDER,
    )
    return members.groupBy("game", "teamNumber").transformWithStateInPandas(
        statefulProcessor=TeamStateProcessor(team_size),
        outputStructType=TEAM_UPDATE_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def team_levels_of(teams: DataFrame) -> DataFrame:
    return teams.filter("levelChanged").select("game", "teamNumber", "totalLevel", *MESSAGE_ORDER)


def team_positions_of(teams: DataFrame) -> DataFrame:
    return teams.filter(F.col("positions").isNotNull()).select("game", "teamNumber", "positions", *MESSAGE_ORDER)


def attack_efficiency_stream(updates: DataFrame, hero_damage: DataFrame) -> DataFrame:
    """Hits joined to earlier gains of the same hero, aggregated once the watermark passes.

    Gains are watermarked 2 minutes behind, hits 10 seconds; the query
    follows the slower of the two.  Both join bounds are inclusive.
    """
    gains = gains_of(updates).withWatermark("eventTime", GAIN_WATERMARK).select(
        F.col("game").alias("gain_game"),
        unify_name(F.col("name")).alias("gain_hero"),
        "hpChange",
        F.col("eventTime").alias("updateTime"),
    )
    hits = hero_damage.withWatermark("combatTime", HIT_WATERMARK).select(
        "game", unify_name(F.col("attacker")).alias("attackerName"), "combatTime", "value"
    )
    joined = hits.join(
        gains,
        (F.col("game") == F.col("gain_game"))
        & (F.col("attackerName") == F.col("gain_hero"))
        & (F.col("updateTime") <= F.col("combatTime"))
        & (F.col("combatTime") <= F.col("updateTime") + F.expr(f"INTERVAL {GAIN_REACH_SECONDS} SECONDS")),
        "inner",
    )
    grouped = joined.groupBy("attackerName", "game", "combatTime", "value").agg(F.sum("hpChange").alias("_gained"))
    return grouped.select(
        "game",
        "attackerName",
        F.try_divide(F.col("value"), F.col("_gained")).alias("attackEfficiency"),
        F.col("combatTime").alias("eventTime"),
    )


# The reach of a health gain; a longer silence of a game starts a new match.
MATCH_SILENCE = f"{GAIN_REACH_SECONDS} seconds"


def match_reports(hero_messages: DataFrame, combat_events: DataFrame) -> DataFrame:
    """One row per match, once neither topic can bring anything more of it.

    A match is a session of one game's events from both topics.  Its state
    is a handful of totals, dropped when the match is emitted: when both
    topics have passed its last event by the silence and the watermark delay.
    """
    messages = hero_messages.select("game", F.col("eventTime").alias("time"), "name", F.lit(1).alias("_messages"))
    events = combat_events.select(
        "game",
        F.col("combatTime").alias("time"),
        F.lit(1).alias("_events"),
        F.when((F.col("combatType") == DAMAGE) & is_hero_unit(F.col("attacker")), F.col("value")).alias("_damage"),
    )
    both = messages.withWatermark("time", WINDOW_WATERMARK).unionByName(
        events.withWatermark("time", WINDOW_WATERMARK), allowMissingColumns=True
    )
    matches = both.groupBy("game", F.session_window("time", MATCH_SILENCE)).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count("_messages").alias("hero_messages"),
        F.count("_events").alias("combat_events"),
        F.size(F.collect_set("name")).cast("long").alias("heroes"),
        F.coalesce(F.sum("_damage"), F.lit(0.0)).alias("hero_damage"),
    )
    return matches.drop("session_window")


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to stop and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def output_records_to_folder(rows: DataFrame, folders: StreamFolders, mode: str = "append", **trigger) -> StreamingQuery:
    """Start writing rows as JSON output records into a folder, exactly once per batch."""
    writer = (
        as_output_records(rows)
        .writeStream.format("parquet")
        .option("path", folders.output)
        .option("checkpointLocation", folders.checkpoint)
        .outputMode(mode)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def output_records_to_kafka(
    rows: DataFrame, folders: StreamFolders, bootstrap_servers: str, topic: str, mode: str = "append", **trigger
) -> StreamingQuery:
    """Start writing rows as JSON output records to a Kafka topic; needs the Kafka connector.

    Kafka takes every record at least once: after a crash the last
    micro-batch may be written again.
    """
    writer = (
        as_output_records(rows)
        .select("value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(bootstrap_servers, topic))
        .option("checkpointLocation", folders.checkpoint)
        .outputMode(mode)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def table_to_folder(rows: DataFrame, folders: StreamFolders, **trigger) -> StreamingQuery:
    """Start appending rows to a parquet table folder, exactly once per batch."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", folders.output)
        .option("checkpointLocation", folders.checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def per_batch(
    rows: DataFrame, folders: StreamFolders, handle: Callable[[DataFrame, int], None], mode: str = "append", **trigger
) -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``handle``."""
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", folders.checkpoint).outputMode(mode)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_COLUMN}={batch_id}"


def replace_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing a partial earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def to_console(rows: DataFrame, folders: StreamFolders, mode: str = "append", rows_per_batch: int = 100, **trigger) -> StreamingQuery:
    """Start printing each micro-batch, untruncated, for a look at a running job."""
    writer = (
        rows.writeStream.format("console")
        .option("numRows", rows_per_batch)
        .option("truncate", False)
        .option("checkpointLocation", folders.checkpoint)
        .outputMode(mode)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
