"""Record layouts shared by the operators.

Message topics arrive with Kafka's record columns.  Hero snapshots are the
typed state of one hero after one change-log message.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one message-topic record, as Kafka's source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The hero properties a snapshot tracks, in snapshot column order, with the
# snapshot column each one fills and its type.
TRACKED_PROPERTIES: list[tuple[str, str, str]] = [
    ("m_iPlayerID", "id", "int"),
    ("m_iCurrentLevel", "level", "int"),
    ("m_iCurrentXP", "xp", "int"),
    ("m_iHealth", "health", "int"),
    ("m_lifeState", "lifeState", "int"),
    ("CBodyComponent.m_cellX", "cellX", "int"),
    ("CBodyComponent.m_cellY", "cellY", "int"),
    ("CBodyComponent.m_vecX", "vecX", "float"),
    ("CBodyComponent.m_vecY", "vecY", "float"),
    ("m_iTeamNum", "teamNumber", "int"),
    ("m_iDamageMin", "damageMin", "int"),
    ("m_iDamageMax", "damageMax", "int"),
    ("m_flStrength", "strength", "float"),
    ("m_flAgility", "agility", "float"),
    ("m_flIntellect", "intellect", "float"),
]

STATE_COLUMNS = [column for _, column, _ in TRACKED_PROPERTIES]

# Order in which one entity's messages apply: event time, then arrival.
MESSAGE_ORDER = ["eventTime", "partition", "offset"]

SNAPSHOT_COLUMNS = ["game", "name", *STATE_COLUMNS, "eventTime", "partition", "offset"]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("game", T.IntegerType()),
        T.StructField("name", T.StringType()),
        *[
            T.StructField(column, T.IntegerType() if kind == "int" else T.FloatType())
            for _, column, kind in TRACKED_PROPERTIES
        ],
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

COMBAT_COLUMNS = ["game", "combatType", "attacker", "target", "value", "combatTime", "partition", "offset"]

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(POINT)

ATTACK_EFFICIENCY_SCHEMA = T.StructType(
    [
        T.StructField("game", T.IntegerType()),
        T.StructField("attackerName", T.StringType()),
        T.StructField("attackEfficiency", T.DoubleType()),
        T.StructField("eventTime", T.TimestampType()),
    ]
)
