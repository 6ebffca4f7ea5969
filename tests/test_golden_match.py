"""A 16-line match with known answers for every hero, team and combat job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlens.operators import attributes, combat, decode, heroes
from tests.feeds import ANTI_MAGE, AXE, GOLDEN_COMBAT, GOLDEN_HEROES, LINA, at, topic


@pytest.fixture(scope="module")
def feeds(spark):
    return topic(spark, "hero", GOLDEN_HEROES), topic(spark, "combatlog", GOLDEN_COMBAT)


@pytest.fixture(scope="module")
def snapshots(feeds):
    return heroes.hero_snapshots(feeds[0]).cache()


def test_one_snapshot_per_message(snapshots):
    assert snapshots.count() == 8


def test_world_positions(snapshots):
    first = {
        r["name"]: (r["worldX"], r["worldY"])
        for r in heroes.world_position(snapshots).filter(F.col("eventTime") <= at(20)).collect()
    }
    assert first == {AXE: (12810.5, 19947.75), ANTI_MAGE: (14080.0, 21248.0), LINA: (19201.0, 13567.0)}


def test_health_gains(snapshots):
    gains = {(r["name"], r["hpChange"], r["eventTime"]) for r in heroes.health_gains(snapshots).collect()}
    assert gains == {
        (AXE, 601, at(0)),
        (AXE, 100, at(120)),
        (ANTI_MAGE, 501, at(10)),
        (ANTI_MAGE, 40, at(240)),
        (LINA, 401, at(20)),
    }


def test_primary_attribute(snapshots):
    records = {(r["name"], r["attribute"], r["value"]) for r in attributes.primary_attribute(snapshots).collect()}
    assert records == {
        (AXE, "strength", 20.0),
        (AXE, "agility", 25.0),
        (AXE, "intellect", 30.0),
        (ANTI_MAGE, "strength", 22.0),
        (LINA, "strength", 18.0),
    }


def test_primary_attribute_with_short_ranges(snapshots):
    records = attributes.primary_attribute(snapshots, ranges=5).collect()
    assert sorted((r["name"], r["attribute"], r["eventTime"]) for r in records) == sorted(
        [
            (AXE, "strength", at(0)),
            (AXE, "agility", at(60)),
            (AXE, "intellect", at(120)),
            (ANTI_MAGE, "strength", at(10)),
            (LINA, "strength", at(20)),
        ]
    )


def test_attack_efficiency(feeds, snapshots):
    hits = combat.hero_damage_events(decode.decode_combat(feeds[1]))
    rows = combat.attack_efficiency(hits, heroes.health_gains(snapshots)).collect()
    got = {(r["attackerName"], r["eventTime"]): r["attackEfficiency"] for r in rows}
    assert got == pytest.approx(
        {
            ("DOTA_HERO_AXE", at(120)): 70 / 701,
            ("DOTA_HERO_AXE", at(300)): 30 / 701,
            ("DOTA_HERO_AXE", at(301)): 50 / 200,
            ("DOTA_HERO_ANTIMAGE", at(250)): 20 / 541,
        }
    )


def test_sliding_windows(feeds):
    hits = combat.hero_damage_events(decode.decode_combat(feeds[1]))
    windows = combat.damage_sliding_window(hits).collect()
    assert len(windows) == 15
    axe = [r["damageTotal"] for r in sorted(windows, key=lambda r: r["window_start"]) if r["attacker"].endswith("axe")]
    assert axe == [70, 70, 70, 200, 200, 140, 140, 140, 10, 10]
    assert sum(r["damageTotal"] for r in windows) == 5 * sum(r["value"] for r in hits.collect())


def test_hourly_windows_across_games(feeds):
    totals = {r["attacker"]: r["damageTotal"] for r in combat.damage_tumbling_window(
        combat.hero_damage_events(decode.decode_combat(feeds[1]))
    ).collect()}
    assert totals == {"npc_dota_hero_axe": 210.0, "npc_dota_hero_anti_mage": 20.0}
