"""Each table job against the SQL of its expected result, on the small and the odd tables."""

from __future__ import annotations

import pytest

from matchlens.plans import batch
from matchlens.plans import expected_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import data_folder

CASES = {
    "combat_decode": (batch.combat_decode, sql.COMBAT_DECODE),
    "damage_events": (batch.damage_events, sql.DAMAGE_EVENTS),
    "hero_damage_events": (batch.hero_damage_events, sql.HERO_DAMAGE_EVENTS),
    "damage_sliding_window": (batch.damage_sliding_window, sql.DAMAGE_SLIDING_WINDOW),
    "damage_tumbling_window": (batch.damage_tumbling_window, sql.DAMAGE_TUMBLING_WINDOW),
    "hero_decode": (batch.hero_decode, sql.HERO_DECODE),
    "hero_property_changes": (batch.hero_property_changes, sql.HERO_PROPERTY_CHANGES),
    "hero_snapshots": (batch.hero_snapshots, sql.HERO_SNAPSHOTS),
    "health_gains": (batch.health_gains, sql.HEALTH_GAINS),
    "hero_basic_attributes": (batch.hero_basic_attributes, sql.HERO_BASIC_ATTRIBUTES),
    "team_selection": (batch.team_selection, sql.TEAM_SELECTION),
    "player_selection": (batch.player_selection, sql.PLAYER_SELECTION),
    "hero_world_position": (batch.hero_world_position, sql.HERO_WORLD_POSITION),
    "team_total_level": (batch.team_total_level, sql.TEAM_TOTAL_LEVEL),
    "primary_attribute": (batch.primary_attribute, sql.PRIMARY_ATTRIBUTE),
    "hero_name_normalize": (batch.hero_name_normalize, sql.HERO_NAME_NORMALIZE),
    "damage_gain_interval_join": (batch.damage_gain_interval_join, sql.DAMAGE_GAIN_INTERVAL_JOIN),
    "attack_efficiency": (batch.attack_efficiency, sql.ATTACK_EFFICIENCY),
    "result_roundtrip": (batch.result_roundtrip, sql.RESULT_ROUNDTRIP),
    "match_hero_summary": (batch.match_hero_summary, sql.MATCH_HERO_SUMMARY),
    "feed_quality_report": (batch.feed_quality_report, sql.FEED_QUALITY_REPORT),
    "output_record_latency": (batch.output_record_latency, sql.OUTPUT_RECORD_LATENCY),
    "latency_summary": (batch.latency_summary, sql.LATENCY_SUMMARY),
    "batch_input_series": (batch.batch_input_series, sql.BATCH_INPUT_SERIES),
    "throughput_summary": (batch.throughput_summary, sql.THROUGHPUT_SUMMARY),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, duck, name, scale):
    job, statement = CASES[name]
    folder = data_folder(scale)
    actual = job(spark, folder).toPandas()
    expected = duck(folder).sql(statement).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, list(actual.columns))
