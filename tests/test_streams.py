"""Streams against their table jobs: same rows once the input is consumed, across restarts."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from matchlens.operators import decode, heroes
from matchlens.plans import batch, streams
from matchlens.sources import sinks
from matchlens.sources.feeds import read_topic_stream
from matchlens.streaming import jobs, state_table
from tests.compare import assert_same_rows
from tests.conftest import data_folder
from tests.feeds import GOLDEN_COMBAT, GOLDEN_HEROES, initialize, topic

SCALE = "sf0.001"

SAME_AS_TABLE = {
    "hero_snapshots_stream": batch.hero_snapshots,
    "health_gains_stream": batch.health_gains,
    "hero_basic_attributes_stream": batch.hero_basic_attributes,
    "team_selection_stream": batch.team_selection,
    "player_selection_stream": batch.player_selection,
    "hero_world_position_stream": batch.hero_world_position,
    "primary_attribute_stream": batch.primary_attribute,
    "team_total_level_stream": batch.team_total_level,
    "team_positions_stream": batch.team_positions,
    "team_territory_area_stream": batch.team_territory_area,
    "damage_events_stream": batch.damage_events,
    "damage_tumbling_window_stream": batch.damage_tumbling_window,
    "combat_ingest_stream": batch.combat_decode,
    "hero_ingest_stream": batch.hero_property_changes,
}


@pytest.mark.parametrize("name", sorted(SAME_AS_TABLE))
def test_stream_equals_table(spark, name):
    folder = data_folder(SCALE)
    streamed = getattr(streams, name)(spark, folder).toPandas()
    table = SAME_AS_TABLE[name](spark, folder).toPandas()
    assert list(streamed.columns) == list(table.columns)
    assert_same_rows(streamed, table, list(table.columns))


def test_current_state_is_latest_snapshot(spark):
    folder = data_folder(SCALE)
    state = streams.hero_current_state_upsert(spark, folder).toPandas()
    latest = heroes.latest_snapshots(batch.hero_snapshots(spark, folder)).toPandas()
    assert_same_rows(state, latest, list(latest.columns))


def _latest_snapshots(spark, folder):
    return heroes.latest_snapshots(batch.hero_snapshots(spark, folder))


# Streams over topics whose tables are folders of files, as Spark writes them.
OVER_FOLDERS = {
    "combat_ingest_stream": batch.combat_decode,
    "damage_tumbling_window_stream": batch.damage_tumbling_window,
    "hero_current_state_upsert": _latest_snapshots,
    "hero_ingest_stream": batch.hero_property_changes,
    "hero_snapshots_stream": batch.hero_snapshots,
}


@pytest.mark.parametrize("name", sorted(OVER_FOLDERS))
def test_stream_reads_tables_that_are_folders(spark, name):
    folder = tempfile.mkdtemp(prefix="tables-")
    for table, messages in {"hero_feed": GOLDEN_HEROES, "combat_feed": GOLDEN_COMBAT}.items():
        topic(spark, table, messages).repartition(2).write.parquet(os.path.join(folder, f"{table}.parquet"))
    streamed = getattr(streams, name)(spark, folder).toPandas()
    table = OVER_FOLDERS[name](spark, folder).toPandas()
    assert len(table) > 0
    assert_same_rows(streamed, table, list(table.columns))


def test_sliding_windows_close_behind_watermark(spark):
    folder = data_folder(SCALE)
    streamed = streams.damage_sliding_window_stream(spark, folder).toPandas()
    hits = batch.hero_damage_events(spark, folder)
    watermark = hits.agg(F.max("combatTime") - F.expr("INTERVAL 2 MINUTES")).first()[0]
    closed = batch.damage_sliding_window(spark, folder).filter(F.col("window_end") <= F.lit(watermark)).toPandas()
    assert len(closed) > 0
    assert_same_rows(streamed, closed, list(closed.columns))


def test_attack_efficiency_stream_emits_groups_behind_watermark(spark):
    folder = data_folder(SCALE)
    streamed = streams.attack_efficiency_stream(spark, folder).toPandas()
    gains = batch.health_gains(spark, folder).agg(F.max("eventTime") - F.expr("INTERVAL 2 MINUTES")).first()[0]
    hits = batch.hero_damage_events(spark, folder).agg(F.max("combatTime") - F.expr("INTERVAL 10 SECONDS")).first()[0]
    watermark = min(gains, hits)
    table = batch.attack_efficiency(spark, folder).filter(F.col("eventTime") <= F.lit(watermark)).toPandas()
    assert len(table) > 0
    assert_same_rows(streamed, table, list(table.columns))


def test_raw_passthrough_copies_every_value(spark):
    folder = data_folder(SCALE)
    copied = streams.raw_passthrough_stream(spark, folder).toPandas()
    raw = batch.hero_feed(spark, folder).select(F.col("value").cast("string").alias("value")).toPandas()
    assert_same_rows(copied, raw, ["value"])


def _split_topics(scale: str, incoming: str, piece: int, pieces: int) -> None:
    """Add one of several equal stretches of time of both topics to a folder."""
    for name in ["hero_feed", "combat_feed"]:
        records = pq.read_table(os.path.join(data_folder(scale), f"{name}.parquet"))
        records = records.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
        size = -(-records.num_rows // pieces)
        pq.write_table(records.slice(piece * size, size), os.path.join(incoming, f"{name}-{piece}.parquet"))


RESUMED = {
    "hero_snapshots_stream": batch.hero_snapshots,
    "hero_ingest_stream": batch.hero_property_changes,
    "combat_ingest_stream": batch.combat_decode,
    "damage_events_stream": batch.damage_events,
    "damage_tumbling_window_stream": batch.damage_tumbling_window,
}


@pytest.mark.parametrize("name", sorted(RESUMED))
def test_stream_resumes_after_a_stop(spark, name):
    """Half of the topics, a stop, the other half, a new start: what one run over everything gives."""
    incoming, run = tempfile.mkdtemp(prefix="topics-"), jobs.StreamFolders.new(spark, "resumed")
    counts = []
    for piece in range(2):
        _split_topics(SCALE, incoming, piece, 2)
        streamed = getattr(streams, name)(spark, incoming, run=run)
        counts.append(streamed.count())
    assert 0 < counts[0] < counts[1]
    table = RESUMED[name](spark, data_folder(SCALE)).toPandas()
    assert_same_rows(streamed.toPandas(), table, list(table.columns))


def test_flagship_stream_resumes_after_a_stop(spark):
    """Hits find gains that an earlier run read, and no row is written twice."""
    incoming, run = tempfile.mkdtemp(prefix="topics-"), jobs.StreamFolders.new(spark, "resumed")
    for piece in range(2):
        _split_topics(SCALE, incoming, piece, 2)
        resumed = streams.attack_efficiency_stream(spark, incoming, run=run)
    whole = streams.attack_efficiency_stream(spark, data_folder(SCALE)).toPandas()
    assert_same_rows(resumed.toPandas(), whole, list(whole.columns))


def _ended_matches(spark, scale: str) -> tuple[list[tuple], int]:
    """Ended matches, and how many are still open, by going through each game's events in time order."""
    folder = data_folder(scale)
    messages, events = batch.hero_decode(spark, folder).toPandas(), batch.combat_decode(spark, folder).toPandas()
    silence, delay = pd.Timedelta(minutes=5), pd.Timedelta(minutes=2)
    watermark = min(messages.eventTime.max(), events.combatTime.max()) - delay
    seen = [(m.game, m.eventTime, m.name, None) for m in messages.itertuples()]
    seen += [
        (e.game, e.combatTime, None, e.value if e.combatType == "damage" and e.attacker.startswith("npc_dota_hero") else 0.0)
        for e in events.itertuples()
    ]
    matches: list[list] = []
    for event in sorted(seen, key=lambda e: e[:2]):
        if not matches or matches[-1][-1][0] != event[0] or event[1] - matches[-1][-1][1] > silence:
            matches.append([])
        matches[-1].append(event)
    ended = [
        (m[0][0], m[0][1], m[-1][1], sum(e[2] is not None for e in m), sum(e[2] is None for e in m),
         len({e[2] for e in m} - {None}), sum(e[3] or 0.0 for e in m))
        for m in matches if m[-1][1] + silence <= watermark
    ]
    return ended, len(matches) - len(ended)


@pytest.mark.parametrize("scale,pieces", [("odd", 1), ("sf0.01", 1), ("sf0.01", 3)])
def test_match_reports(spark, scale, pieces):
    """Every ended match once, over any number of starts."""
    incoming, run = tempfile.mkdtemp(prefix="topics-"), jobs.StreamFolders.new(spark, "match_end")
    for piece in range(pieces):
        _split_topics(scale, incoming, piece, pieces)
        reports = streams.match_end_report_stream(spark, incoming, run=run)
    expected, _ = _ended_matches(spark, scale)
    assert len(expected) > 0
    assert_same_rows(reports.toPandas(), pd.DataFrame(expected, columns=reports.columns), reports.columns)


def test_state_of_ended_matches_is_dropped(spark):
    folder = data_folder("sf0.01")
    feeds = decode.decode_hero(streams.hero_stream(spark, folder)), decode.decode_combat(streams.combat_stream(spark, folder))
    query = jobs.finish(jobs.table_to_folder(jobs.match_reports(*feeds), jobs.StreamFolders.new(spark, "match_end")))
    ended, still_open = _ended_matches(spark, "sf0.01")
    state = query.lastProgress["stateOperators"][0]
    assert (state["numRowsRemoved"], state["numRowsTotal"]) == (len(ended), still_open)


def _hero_states(spark, health: dict[str, tuple[int, int]]):
    """Snapshots of made-up heroes: name to (health, seconds)."""
    texts = [(initialize(1, name, [0, 1, 0, hp, 0, 1, 1, 0, 0, 2, 4, 4, 2, 2, 2]), at) for name, (hp, at) in health.items()]
    return heroes.hero_snapshots(topic(spark, "hero", texts))


def test_state_table_survives_crashes_replays_and_late_messages(spark):
    table = jobs.StreamFolders.new(spark, "state_table").output

    def state() -> dict[str, int]:
        return {row["name"]: row.health for row in state_table.current_state(spark, table).collect()}

    batches = [{"a": (1, 10), "b": (2, 10)}, {"a": (3, 20)}, {"a": (4, 15), "c": (5, 1)}, {"b": (6, 30)}]
    for batch_id, changed in enumerate(batches):
        state_table.add_batch(_hero_states(spark, changed), table, batch_id, merge_every=2)
        if batch_id == 1:
            assert state() == {"a": 3, "b": 2}
            # A merge that a crash left unfinished: files without a commit.
            _hero_states(spark, {"z": (9, 99)}).write.parquet(f"{table}/merged/upto=2")
    assert state() == {"a": 3, "b": 6, "c": 5}
    state_table.add_batch(_hero_states(spark, batches[3]), table, 3, merge_every=2)
    state_table.add_batch(_hero_states(spark, {"d": (7, 1)}), table, 4, merge_every=2)
    assert state() == {"a": 3, "b": 6, "c": 5, "d": 7}


def test_kafka_sink(spark):
    """Records go to the topic as values; without the connector the job says so when it starts."""
    assert sinks.kafka_sink_options("b:9092", "out", **{"kafka.acks": "all"}) == {
        "kafka.bootstrap.servers": "b:9092", "topic": "out", "kafka.acks": "all"
    }
    rows, run = streams.hero_stream(spark, data_folder(SCALE)), jobs.StreamFolders.new(spark, "kafka")
    with pytest.raises(AnalysisException, match="kafka"):
        jobs.output_records_to_kafka(rows, run, "b:9092", "out")


def write_in_order(table: pa.Table, folder: str, index: int) -> None:
    """One file a second apart from the next, since a stream takes files by their time."""
    path = os.path.join(folder, f"part-{index}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _damage_files(folder: str, hits: list[tuple[int, int]]) -> None:
    """One parquet file per micro-batch of made-up hero damage: (value, seconds)."""
    from datetime import datetime, timedelta, timezone

    start = datetime(2026, 5, 2, 0, 0, tzinfo=timezone.utc)
    for index, (value, seconds) in enumerate(hits):
        table = pa.table(
            {
                "key": pa.array([None], pa.binary()),
                "value": pa.array([f"1/damage/npc_dota_hero_axe/x/{value}".encode()], pa.binary()),
                "topic": ["combatlog"],
                "partition": pa.array([0], pa.int32()),
                "offset": pa.array([index], pa.int64()),
                "timestamp": pa.array([start + timedelta(seconds=seconds)], pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0], pa.int32()),
            }
        )
        write_in_order(table, folder, index)


@pytest.mark.parametrize("hits,first_hour", [([(1, 0), (2, 9000), (4, 9001), (8, 5)], 1.0), ([(1, 0), (2, 9000), (8, 5)], 9.0)])
def test_late_rows_behind_the_watermark(spark, hits, first_hour):
    """A late row in the batch right after the watermark jumps still counts; one batch later it is dropped."""
    from matchlens.operators import combat, decode

    incoming = tempfile.mkdtemp(prefix="late-")
    _damage_files(incoming, hits)
    feed = read_topic_stream(spark, incoming, max_files_per_trigger=1)
    hits_stream = combat.hero_damage_events(decode.decode_combat(feed)).withWatermark("combatTime", "2 minutes")
    totals = combat.damage_tumbling_window(hits_stream)
    run = jobs.StreamFolders.new(spark, "late_rows_test")
    jobs.finish(jobs.table_to_folder(totals, run))
    rows = spark.read.parquet(run.output).orderBy("window_start").collect()
    assert rows[0]["damageTotal"] == first_hour


def test_console_sink_prints_batches(spark):
    run = jobs.StreamFolders.new(spark, "console_test")
    incoming = tempfile.mkdtemp(prefix="console-")
    _damage_files(incoming, [(1, 0)])
    jobs.finish(jobs.to_console(read_topic_stream(spark, incoming), run))


def test_team_stream_over_many_micro_batches(spark):
    """The topic replayed in time order, one file per micro-batch, gives the table's team totals."""
    source = os.path.join(data_folder(SCALE), "hero_feed.parquet")
    incoming = tempfile.mkdtemp(prefix="hero-batches-")
    records = pq.read_table(source).sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    pieces = 6
    size = -(-records.num_rows // pieces)
    for index in range(pieces):
        write_in_order(records.slice(index * size, size), incoming, index)
    updates = jobs.hero_updates(read_topic_stream(spark, incoming, max_files_per_trigger=1))
    run = jobs.StreamFolders.new(spark, "many_batches_test")
    query = jobs.finish(jobs.table_to_folder(jobs.team_levels_of(jobs.team_updates(updates)), run))
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == pieces
    streamed = spark.read.parquet(run.output).toPandas()
    table = batch.team_total_level(spark, data_folder(SCALE)).toPandas()
    assert_same_rows(streamed, table, list(table.columns))
