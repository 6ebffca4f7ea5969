"""Small cases: geometry, names, metrics, XML languages and the decoding rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from matchlens.functions.names import unify_name
from matchlens.operators import attributes, combat, decode, documents, heroes, metrics
from matchlens.schemas import POINTS
from tests.feeds import AXE, at, initialize, topic, update

BASE = [0, 1, 0, 500, 0, 100, 100, 0.5, 0.5, 2, 40, 44, 20, 20, 20]


def _points(spark, sets):
    rows = [(i, [{"x": float(x), "y": float(y)} for x, y in points]) for i, points in enumerate(sets)]
    return spark.createDataFrame(rows, f"id int, positions {POINTS.simpleString()}")


HULLS = [
    ([(0, 0), (4, 0), (4, 4), (0, 4), (2, 2)], [(0, 0), (4, 0), (4, 4), (0, 4)], 16.0),
    ([(0, 0), (4, 0), (5, 3), (2, 5), (-1, 3)], [(-1, 3), (0, 0), (4, 0), (5, 3), (2, 5)], 21.0),
    ([(0, 0), (2, 0), (4, 0), (0, 3), (1, 1)], [(0, 0), (4, 0), (0, 3)], 6.0),
    ([(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)], [(0, 0), (4, 4)], 0.0),
    ([(1, 1)] * 5, [(1, 1)], 0.0),
]


def test_unified_names(spark):
    names = ["npc_dota_hero_anti_mage", "CDOTA_Unit_Hero_AntiMage", "x", "npc_dota_hero"]
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    got = [r[0] for r in df.select(unify_name(F.col("raw"))).collect()]
    assert got == ["DOTA_HERO_ANTIMAGE", "DOTA_HERO_ANTIMAGE", "DOTA_HERO_", "DOTA_HERO_"]


def test_latency_summary(spark):
    sent = datetime(2026, 5, 2, 7, 0, 0)
    rows = [
        (0, i, f'{{"eventTime":"{sent.isoformat()}.000Z"}}', sent + timedelta(milliseconds=i)) for i in range(1, 101)
    ]
    rows.append((0, 200, "update/1/x/m_iHealth/5", sent))
    rows.append((0, 201, None, sent))
    records = spark.createDataFrame(rows, "partition int, offset bigint, value string, timestamp timestamp")
    summary = metrics.latency_summary(records).first()
    assert tuple(summary) == (1, 50.5, 95, 99, 100, 100)


def test_latency_summary_without_records(spark):
    records = spark.createDataFrame([], "partition int, offset bigint, value string, timestamp timestamp")
    assert tuple(metrics.latency_summary(records).first()) == (None, None, None, None, None, 0)


def test_throughput(spark):
    start = datetime(2026, 5, 2, 7, 0, 0)
    events = [
        ("q", "r", "job", "started", start, None, None),
        ("q", "r", "job", "progress", start + timedelta(seconds=1), 0, 100),
        ("q", "r", "job", "progress", start + timedelta(seconds=1), 0, 100),
        ("q", "r", "job", "progress", start + timedelta(seconds=2), 1, 250),
        ("q", "r", "job", "progress", start + timedelta(seconds=3), 2, 0),
        ("q", "r", "job", "terminated", start + timedelta(seconds=3), None, None),
        ("q", "s", "job", "started", start, None, None),
    ]
    df = spark.createDataFrame(
        events, "query_id string, run_id string, query_name string, event string, event_time timestamp, "
        "batch_id bigint, num_input_rows bigint"
    )
    runs = {r["run_id"]: r for r in metrics.throughput_summary(df).collect()}
    assert (runs["r"]["batches"], runs["r"]["input_rows"], runs["r"]["rows_per_second"]) == (3, 350, 116)
    assert (runs["s"]["batches"], runs["s"]["input_rows"], runs["s"]["rows_per_second"]) == (0, 0, None)
    assert metrics.batch_input_series(df).count() == 3


# Catalogue documents made up for the test.
XML_CASES = [
    ('<r><Product language="en"/><F name="Language">fr</F></r>', False),
    ('<r><Product name="Language" language="es">de</Product></r>', False),
    ('<r><Product language=""/></r>', False),
    ('<r><Product language="en"/><F name="Language"/></r>', True),
    ("<r/>", True),
    ('<r><F name="Language"><b>x</b></F></r>', True),
]


@pytest.mark.parametrize("xml,missing", XML_CASES)
def test_language_state(xml, missing):
    assert documents.language_state(xml) == (True, missing)


def test_language_audit_sets_malformed_documents_apart(spark):
    docs = spark.createDataFrame(
        [(1, "a.xml", "<r/>"), (2, "b.xml", "<r><Product language='x'/></r>"), (3, "c.xml", "<r><unclosed></r>")],
        "doc_id bigint, path string, xml string",
    )
    assert [r["doc_id"] for r in documents.documents_without_language(docs).collect()] == [1]
    assert [r["doc_id"] for r in documents.malformed_documents(docs).collect()] == [3]


def test_hero_key_keeps_game_and_name_apart(spark):
    feed = topic(spark, "hero", [(initialize(1, "1x", BASE), 0), (initialize(11, "x", BASE), 1)])
    assert {(r["game"], r["name"]) for r in heroes.hero_snapshots(feed).collect()} == {(1, "1x"), (11, "x")}


def test_state_waits_until_every_property_parses(spark):
    partial = "initialize/1/" + AXE + "/m_iPlayerID/0/m_iHealth/500"
    rest = initialize(1, AXE, BASE).split("/", 3)[3]
    feed = topic(
        spark,
        "hero",
        [
            (update(1, AXE, "m_iHealth", 450), 0),
            (partial, 1),
            ("initialize/1/" + AXE + "/" + rest, 2),
            (update(1, AXE, "CBodyComponent.m_vecY", "NaN"), 3),
            (update(1, AXE, "m_iGold", 99), 4),
            (update(1, AXE, "CBodyComponent.m_vecY", "2.5"), 5),
            (update(1, AXE, "m_iHealth", 300) + "/extra/tokens", 6),
        ],
    )
    rows = heroes.hero_snapshots(feed).orderBy("eventTime").collect()
    assert [r["eventTime"] for r in rows] == [at(2), at(5), at(6)]
    assert [r["health"] for r in rows] == [500, 500, 300]
    assert rows[1]["vecY"] == 2.5


def test_initialize_pairs_last_value_wins_and_unpaired_token_is_ignored(spark):
    text = initialize(1, AXE, BASE) + "/m_iHealth/700/m_iCurrentLevel"
    changes = decode.hero_property_changes(topic(spark, "hero", [(text, 0)]))
    assert changes.count() == 16
    assert heroes.hero_snapshots(topic(spark, "hero", [(text, 0)])).first()["health"] == 700


def test_equal_times_follow_partition_and_offset(spark):
    feed = topic(
        spark,
        "hero",
        [
            (initialize(1, AXE, BASE), 0, 0, 1),
            (update(1, AXE, "m_iHealth", 100), 5, 0, 9),
            (update(1, AXE, "m_iHealth", 200), 5, 0, 3),
        ],
    )
    ordered = [r["health"] for r in heroes.hero_snapshots(feed).orderBy("eventTime", "offset").collect()]
    assert ordered == [500, 200, 100]


def test_bad_records_are_set_aside(spark):
    combat = topic(
        spark,
        "combatlog",
        [
            (None, 0),
            ("", 1),
            ("1/damage/x", 2),
            ("1/damage/a/b/NaN", 3),
            ("g1/damage/a/b/5", 4),
            ("1/damage/a/b/1e3", 5),
            ("1/damage/a/b/7.5/extra/", 6),
            ("99999999999/damage/a/b/1", 7),
        ],
    )
    assert [r["value"] for r in decode.decode_combat(combat).collect()] == [7.5]
    assert decode.combat_rejects(combat).count() == 7


def test_same_hero_in_two_games_is_two_records(spark):
    feed = topic(spark, "hero", [(initialize(1, AXE, BASE), 0), (initialize(2, AXE, BASE), 1)])
    records = attributes.primary_attribute(heroes.hero_snapshots(feed)).collect()
    assert sorted(r["game"] for r in records) == [1, 2]


def _brute_force(triples):
    record, out = 0.0, []
    for i, values in enumerate(triples):
        for name, value in zip(attributes.ATTRIBUTES, values):
            if value > record:
                record = value
                out.append((i, name, value))
                break
    return out


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 12).map(float)] * 3), min_size=1, max_size=30),
    st.lists(st.integers(1, 29), max_size=6),
)
def test_range_functions_compose_to_the_sequential_rule(triples, cuts):
    """Splitting a hero's snapshots anywhere and chaining the pieces gives the same records."""
    bounds = sorted({0, len(triples), *[c for c in cuts if c < len(triples)]})
    value, out = attributes.START_VALUE, []
    for start, end in zip(bounds, bounds[1:]):
        t, o = [], []
        for values in triples[start:end]:
            t, o = attributes._then(t, o, values)
        entering = value
        for i in range(start, end):
            entering, index = attributes._step(entering, triples[i])
            if index >= 0:
                out.append((i, attributes.ATTRIBUTES[index], entering))
        value = attributes._apply(t, o, value)
        assert value == entering
    assert out == _brute_force(triples)


def test_event_times_must_be_full_timestamps(spark):
    from matchlens.operators import metrics

    values = ['{"eventTime":"2026-05-02T07:09:19.041Z"}', '{"eventTime":1777}', '{"eventTime":"12:30"}', '{"eventTime":"2026-05-02T07:09:19Z"} x']
    # Made-up records that begin and end like one object but are not.
    whole = '{"eventTime":"2026-05-02T07:09:19Z"}'
    values += [f"{whole} {{}}", f'{whole}{{"a":1}}', f'{whole},{{"a":1}}', f'{whole},1,{{"a":2}}', f'{whole}],[{{}}', f'{whole},"b":{{"c":2}}', f" {whole}\n"]
    found = metrics.output_record_latency(topic(spark, "output", [(v, 0) for v in values])).orderBy("offset").collect()
    assert [row.eventTime is not None for row in found] == [True, *[False] * 9, True]


def test_declared_encoding_of_decoded_xml_is_ignored():
    from matchlens.operators.documents import language_state

    for name in ("UTF-16", "us-ascii"):
        assert language_state(f'<?xml version="1.0" encoding="{name}"?><Product language="é"/>') == (True, False)
    assert language_state('<a><b name="Language">en</b><b name="Language"><c>x</c></b></a>') == (True, True)
    assert language_state("<a>") == (False, False)


def test_gains_count_from_their_moment_to_the_end_of_their_reach(spark):
    gains = spark.sql(
        """SELECT 1 AS game, 'CDOTA_Unit_Hero_Axe' AS name, hp AS hpChange, timestamp_seconds(t) AS eventTime
        FROM VALUES (10, 1000), (5, 1100), (7, 1300) AS g(hp, t)"""
    )
    hits = spark.sql(
        """SELECT 1 AS game, 'npc_dota_hero_axe' AS attacker, v AS value, timestamp_seconds(t) AS combatTime
        FROM VALUES (30, 999), (30, 1000), (30, 1300), (30, 1300), (44, 1300), (30, 1301), (30, 1400), (30, 1401), (30, 1601) AS h(v, t)"""
    )
    rows = combat.attack_efficiency(hits, gains).selectExpr("unix_seconds(eventTime)", "attackEfficiency").collect()
    assert sorted(map(tuple, rows)) == [
        (1000, 30 / 10),
        (1300, 30 / 44),
        (1300, 44 / 22),
        (1301, 30 / 12),
        (1400, 30 / 12),
        (1401, 30 / 7),
    ]
    plan = combat.attack_efficiency(hits, gains)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
