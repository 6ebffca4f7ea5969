"""Jobs without expected-result SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlens.operators import heroes
from matchlens.operators.documents import language_state
from matchlens.operators.scan import RANGE
from matchlens.plans import batch, streams
from tests.compare import assert_same_rows
from tests.conftest import data_folder
from tests.feeds import AXE, initialize, topic, update

SCALE = "sf0.001"


def test_late_combat_rows(spark):
    """Every row is offered to each of its windows, which close once the watermark reaches their end."""
    folder = data_folder("sf0.01")
    hits = batch.hero_damage_events(spark, folder).toPandas()
    minute, hour = pd.Timedelta(minutes=1), pd.Timedelta(hours=1)
    expected = []
    for _, rows in hits.sort_values(["partition", "offset"]).groupby("partition"):
        watermark = pd.Timestamp.min
        for row in rows.itertuples(index=False):
            sliding = [row.combatTime.floor("min") - k * minute for k in range(5)]
            lost = sorted(start for start in sliding if start + 5 * minute <= watermark)
            of_hour = row.combatTime.floor("h")
            if lost or of_hour + hour <= watermark:
                expected.append((row.partition, row.offset, tuple(lost), of_hour if of_hour + hour <= watermark else None))
            watermark = max(watermark, row.combatTime - 2 * minute)
    rows = batch.late_combat_rows(spark, folder).select("partition", "offset", "lost_windows", "lost_hour").collect()
    assert len(expected) > 0
    assert sorted((r[0], r[1], tuple(r[2]), r[3]) for r in rows) == sorted(expected, key=lambda r: r[:2])


def _positions_by_simulation(snapshots: pd.DataFrame) -> list[tuple]:
    out = []
    ordered = snapshots.sort_values(["eventTime", "partition", "offset"], kind="stable")
    for (game, team), rows in ordered.groupby(["game", "teamNumber"], sort=False):
        latest: dict[str, tuple[float, float]] = {}
        for row in rows.itertuples(index=False):
            latest[row.name] = (float(row.worldX), float(row.worldY))
            if len(latest) == 5:
                out.append((game, team, tuple(latest.values()), row.eventTime, row.partition, row.offset))
    return out


def test_team_positions(spark):
    folder = data_folder(SCALE)
    snapshots = batch.snapshots(spark, folder)
    placed = snapshots.select(
        "game", "name", "teamNumber", "eventTime", "partition", "offset",
        heroes.world_x(F.col("cellX"), F.col("vecX")).alias("worldX"),
        heroes.world_y(F.col("cellY"), F.col("vecY")).alias("worldY"),
    ).toPandas()
    expected = pd.DataFrame(
        _positions_by_simulation(placed), columns=["game", "teamNumber", "positions", "eventTime", "partition", "offset"]
    )
    got = batch.team_positions(spark, folder).toPandas()
    assert len(expected) > 0
    assert_same_rows(got, expected, list(expected.columns))


def test_language_audit_wiring(spark):
    folder = data_folder(SCALE)
    docs = spark.read.parquet(f"{folder}/xml_docs.parquet").toPandas()
    expected = sorted(
        doc.doc_id for doc in docs.itertuples(index=False) if language_state(doc.xml) == (True, True)
    )
    got = sorted(r["doc_id"] for r in batch.xml_language_audit(spark, folder).collect())
    assert got == expected


def test_benchmark_run_counts_every_input_row(spark):
    folder = data_folder(SCALE)
    report = streams.stream_benchmark_run(spark, folder).first()
    records = batch.hero_feed(spark, folder).count() + batch.combat_feed(spark, folder).count()
    assert report["input_rows"] == records
    assert report["num_records"] == streams.attack_efficiency_stream(spark, folder).count()


def test_a_busy_minute_is_spread_over_ranges(spark):
    """One hero with thousands of made-up messages in one second: tasks share them and the state is right."""
    start = initialize(1, AXE, [0, 1, 0, 500, 0, 100, 100, 0.5, 0.5, 2, 40, 44, 20, 20, 20])
    feed = topic(spark, "hero", [(start, 0), *[(update(1, AXE, "m_iHealth", n), 1) for n in range(4000)]])
    rows = heroes.hero_snapshots(feed, ranges=8, keep_range=True)
    sizes = [r["count"] for r in rows.groupBy(RANGE).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500
    assert rows.filter("eventTime > (SELECT timestamp'2026-05-02 06:00:00')").filter("health <> offset - 1").count() == 0
