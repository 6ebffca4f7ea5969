"""Stream jobs: each reads topic tables as streams from the start and returns what it wrote.

The topics are read with the file source over the tables' record
columns; the same jobs run on Kafka sources with ``read_kafka_stream``.
Each job runs until the input is consumed and returns its output read back
as a table.

Every job takes two more arguments.  ``run`` names the folders of its
output and checkpoint (``StreamFolders.at``): a job started again with them
reads only what has arrived since, keeps its state, and returns all output
so far.  Without it a job starts anew in folders of its own.  ``max_files``
bounds the files of a micro-batch; without it all files present go into the
first one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators import combat, decode, heroes, metrics, teams
from matchlens.session import prepare
from matchlens.sources.feeds import read_topic_stream
from matchlens.sources.sinks import as_output_records, parse_output, read_output
from matchlens.streaming import jobs, state_table
from matchlens.streaming.jobs import StreamFolders

# How long the benchmark run may take at most, in seconds.
BENCHMARK_SECONDS = 600


def hero_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return read_topic_stream(spark, folder, "hero_feed", max_files)


def combat_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return read_topic_stream(spark, folder, "combat_feed", max_files)


def _json_output(spark: SparkSession, rows: DataFrame, job: str, run: StreamFolders | None) -> DataFrame:
    """Run rows to the output topic as JSON records and parse them back."""
    run = run or StreamFolders.new(spark, job)
    jobs.finish(jobs.output_records_to_folder(rows, run))
    return parse_output(read_output(spark, run.output), rows.schema)


def _hero_updates(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return jobs.hero_updates(hero_stream(spark, folder, max_files))


def hero_snapshots_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    run = run or StreamFolders.new(spark, "hero_snapshots")
    jobs.finish(jobs.table_to_folder(jobs.snapshots_of(_hero_updates(spark, folder, max_files)), run))
    return spark.read.parquet(run.output)


def health_gains_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    return _json_output(spark, jobs.gains_of(_hero_updates(spark, folder, max_files)), "health_gains", run)


def hero_basic_attributes_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    rows = heroes.basic_attributes(jobs.snapshots_of(_hero_updates(spark, folder, max_files)))
    return _json_output(spark, rows, "hero_basic_attributes", run)


def team_selection_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    rows = heroes.team_selection(jobs.snapshots_of(_hero_updates(spark, folder, max_files)))
    return _json_output(spark, rows, "team_selection", run)


def player_selection_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    rows = heroes.player_selection(jobs.snapshots_of(_hero_updates(spark, folder, max_files)))
    return _json_output(spark, rows, "player_selection", run)


def hero_world_position_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    rows = heroes.world_position(jobs.snapshots_of(_hero_updates(spark, folder, max_files)))
    return _json_output(spark, rows, "hero_world_position", run)


def primary_attribute_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    return _json_output(spark, jobs.attribute_records_of(_hero_updates(spark, folder, max_files)), "primary_attribute", run)


def _team_updates(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return jobs.team_updates(_hero_updates(spark, folder, max_files))


def team_total_level_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    return _json_output(spark, jobs.team_levels_of(_team_updates(spark, folder, max_files)), "team_total_level", run)


def team_positions_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    return _json_output(spark, jobs.team_positions_of(_team_updates(spark, folder, max_files)), "team_positions", run)


def team_territory_area_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    hulls = teams.team_convex_hull(jobs.team_positions_of(_team_updates(spark, folder, max_files)))
    return _json_output(spark, teams.team_territory_area(hulls), "team_territory_area", run)


def _hero_damage_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return combat.hero_damage_events(decode.decode_combat(combat_stream(spark, folder, max_files)))


def damage_events_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    rows = combat.damage_events(decode.decode_combat(combat_stream(spark, folder, max_files)))
    return _json_output(spark, rows, "damage_events", run)


def damage_sliding_window_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    hits = _hero_damage_stream(spark, folder, max_files).withWatermark("combatTime", jobs.WINDOW_WATERMARK)
    return _json_output(spark, combat.damage_sliding_window(hits), "damage_sliding_window", run)


def match_end_report_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    """One row per ended match, whose state the job then drops."""
    messages = decode.decode_hero(hero_stream(spark, folder, max_files))
    events = decode.decode_combat(combat_stream(spark, folder, max_files))
    return _json_output(spark, jobs.match_reports(messages, events), "match_end_report", run)


def damage_tumbling_window_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly totals in update mode; the latest emitted row per window and attacker counts."""
    hits = _hero_damage_stream(spark, folder, max_files).withWatermark("combatTime", jobs.WINDOW_WATERMARK)
    totals = combat.damage_tumbling_window(hits)
    run = run or StreamFolders.new(spark, "damage_tumbling_window")

    def emit(batch: DataFrame, batch_id: int) -> None:
        jobs.replace_batch(as_output_records(batch), run.output, batch_id)

    jobs.finish(jobs.per_batch(totals, run, emit, mode="update"))
    records = spark.read.parquet(run.output)
    parsed = records.select(
        F.col(jobs.BATCH_COLUMN), F.from_json("value", totals.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}).alias("r")
    ).select(jobs.BATCH_COLUMN, "r.*")
    latest = Window.partitionBy("window_start", "attacker").orderBy(F.col(jobs.BATCH_COLUMN).desc())
    return (
        parsed.withColumn("_newest", F.row_number().over(latest))
        .filter("_newest = 1")
        .select(*totals.columns)
    )


def raw_passthrough_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    """Raw hero messages copied to the output topic as they are."""
    run = run or StreamFolders.new(spark, "raw_passthrough")
    raw = hero_stream(spark, folder, max_files).select(F.col("value").cast("string").alias("value"), F.current_timestamp().alias("timestamp"))
    jobs.finish(jobs.table_to_folder(raw, run))
    return read_output(spark, run.output).select("value")


def combat_ingest_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    """Decoded combat events appended to a table, undecodable records to a quarantine table."""
    run = run or StreamFolders.new(spark, "combat_ingest")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two tables from one reading of the topic
        jobs.replace_batch(decode.decode_combat(batch), run.output, batch_id)
        jobs.replace_batch(decode.combat_rejects(batch), run.quarantine, batch_id)
        batch.unpersist()

    jobs.finish(jobs.per_batch(combat_stream(spark, folder, max_files), run, ingest))
    return spark.read.parquet(run.output).drop(jobs.BATCH_COLUMN)


def hero_ingest_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    """Hero property changes appended to a table, undecodable records to a quarantine table."""
    run = run or StreamFolders.new(spark, "hero_ingest")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two tables from one reading of the topic
        jobs.replace_batch(decode.hero_property_changes(batch), run.output, batch_id)
        jobs.replace_batch(decode.hero_rejects(batch), run.quarantine, batch_id)
        batch.unpersist()

    jobs.finish(jobs.per_batch(hero_stream(spark, folder, max_files), run, ingest))
    return spark.read.parquet(run.output).drop(jobs.BATCH_COLUMN)


def hero_current_state_upsert(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    run = run or StreamFolders.new(spark, "hero_current_state")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state_table.add_batch(batch, run.output, batch_id)

    jobs.finish(jobs.per_batch(jobs.snapshots_of(_hero_updates(spark, folder, max_files)), run, upsert))
    return state_table.current_state(spark, run.output)


def _attack_efficiency_rows(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return jobs.attack_efficiency_stream(_hero_updates(spark, folder, max_files), _hero_damage_stream(spark, folder, max_files))


def attack_efficiency_stream(
    spark: SparkSession, folder: str, run: StreamFolders | None = None, max_files: int | None = None
) -> DataFrame:
    return _json_output(spark, _attack_efficiency_rows(spark, folder, max_files), "attack_efficiency", run)


BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batches", T.LongType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("rows_per_second", T.LongType()),
    ]
)


def stream_benchmark_run(spark: SparkSession, folder: str, seconds: int = BENCHMARK_SECONDS) -> DataFrame:
    """Run the attack efficiency stream, then report its throughput and output latency.

    Throughput counts the input rows of every micro-batch (both topics)
    over the run's wall-clock time; latency compares each output record's
    write time with the event time it carries.
    """
    run = StreamFolders.new(spark, "stream_benchmark")
    rows = _attack_efficiency_rows(spark, folder)
    started = int(time.time() * 1000)
    query = jobs.output_records_to_folder(rows, run)
    # A query remembers its latest hundred reports only, so they are added up
    # every second, by batch number.
    batches, input_rows, last = 0, 0, -1
    running = True
    while running:
        running = not query.awaitTermination(1)
        if running and time.time() * 1000 > started + seconds * 1000:
            query.stop()
            running = False
        for report in query.recentProgress:
            if report["batchId"] > last:
                batches, input_rows, last = batches + 1, input_rows + int(report["numInputRows"]), report["batchId"]
    ended = int(time.time() * 1000)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    elapsed = max(ended - started, 1)
    throughput = spark.createDataFrame(
        [(str(query.runId), batches, input_rows, elapsed, input_rows * 1000 // elapsed)], BENCHMARK_SCHEMA
    )
    return throughput.crossJoin(metrics.latency_summary(read_output(spark, run.output).withColumns(
        {"partition": F.lit(0), "offset": F.lit(0).cast("long")}
    )))
