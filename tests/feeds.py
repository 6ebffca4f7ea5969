"""Small topic tables built in tests; every message here is made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from matchlens.schemas import RECORD_SCHEMA

HOUR = datetime(2026, 5, 2, 6, 0, 0, tzinfo=timezone.utc)

PROPERTIES = [
    "m_iPlayerID",
    "m_iCurrentLevel",
    "m_iCurrentXP",
    "m_iHealth",
    "m_lifeState",
    "CBodyComponent.m_cellX",
    "CBodyComponent.m_cellY",
    "CBodyComponent.m_vecX",
    "CBodyComponent.m_vecY",
    "m_iTeamNum",
    "m_iDamageMin",
    "m_iDamageMax",
    "m_flStrength",
    "m_flAgility",
    "m_flIntellect",
]


def at(seconds: float) -> datetime:
    """A time in the test match, as collected from Spark in a UTC process (naive)."""
    return (HOUR + timedelta(seconds=seconds)).replace(tzinfo=None)


def initialize(game: int | str, hero: str, values: list) -> str:
    pairs = "/".join(f"{p}/{v}" for p, v in zip(PROPERTIES, values))
    return f"initialize/{game}/{hero}/{pairs}"


def update(game: int | str, hero: str, prop: str, value) -> str:
    return f"update/{game}/{hero}/{prop}/{value}"


def topic(spark: SparkSession, name: str, messages: list[tuple], partition: int = 0) -> DataFrame:
    """Records from (text or None, seconds) pairs, or (text, seconds, partition, offset) tuples."""
    rows = []
    for index, message in enumerate(messages):
        text, seconds = message[0], message[1]
        part = message[2] if len(message) > 2 else partition
        offset = message[3] if len(message) > 3 else index
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append((None, value, name, part, offset, HOUR + timedelta(seconds=seconds), 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


AXE = "CDOTA_Unit_Hero_Axe"
ANTI_MAGE = "CDOTA_Unit_Hero_AntiMage"
LINA = "CDOTA_Unit_Hero_Lina"

GOLDEN_HEROES = [
    (initialize(1, AXE, [0, 1, 0, 600, 0, 100, 100, 10.5, 20.25, 2, 50, 54, 20, 25, 30]), 0),
    (initialize(1, ANTI_MAGE, [1, 1, 0, 500, 0, 110, 90, 0, 0, 2, 40, 44, 22, 21, 12]), 10),
    (initialize(1, LINA, [5, 1, 0, 400, 0, 150, 150, 1, 1, 3, 30, 34, 18, 18, 27]), 20),
    (update(1, AXE, "m_iHealth", 450), 60),
    (update(1, AXE, "m_iHealth", 550), 120),
    (update(1, AXE, "m_iCurrentLevel", 2), 180),
    (update(1, AXE, "m_iCurrentLevel", 2), 200),
    (update(1, ANTI_MAGE, "m_iHealth", 540), 240),
]

GOLDEN_COMBAT = [
    ("1/damage/npc_dota_hero_axe/x/70", 120),
    ("1/damage/npc_dota_hero_anti_mage/x/20", 250),
    ("1/heal/npc_dota_hero_axe/x/15", 260),
    ("1/damage/npc_dota_creep_lane/x/5", 270),
    ("1/damage/npc_dota_hero_axe/x/30", 300),
    ("1/damage/npc_dota_hero_axe/x/50", 301),
    ("1/damage/npc_dota_hero_axe/x/50", 301),
    ("1/damage/npc_dota_hero_axe/x/10", 421),
]
