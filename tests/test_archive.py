"""The archive of the output topic: every record lands once, in the table of its query, typed."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from matchlens.operators import archive
from matchlens.plans import batch
from matchlens.session import run_folder
from tests.conftest import data_folder
from tests.feeds import at, topic

FIRST_FIELDS = {field: query for field, query, _ in archive.RESULTS}


def _query(text: str | None) -> str | None:
    try:
        fields = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(fields, dict):
        return None
    return next((query for field, query in FIRST_FIELDS.items() if fields.get(field) is not None), None)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_record_lands_once(spark, scale):
    feed = batch.result_feed(spark, data_folder(scale))
    folder = run_folder(spark, "archive_test")
    index = archive.archive_results(feed, folder)
    rows = [(r.partition, r.offset, None if r.value is None else bytes(r.value).decode()) for r in feed.collect()]
    expected = {(partition, offset, _query(text)) for partition, offset, text in rows}
    assert {(r.partition, r.offset, r.query) for r in index.collect()} == {e for e in expected if e[2]}
    kept = Counter({query: spark.read.parquet(f"{folder}/tables/{query}").count() for query in FIRST_FIELDS.values()})
    kept["unknown"] = spark.read.parquet(f"{folder}/sorted/query=unknown").count()
    assert kept == Counter(query or "unknown" for _, _, query in expected)
    assert kept.total() == len(rows)


def test_fields_are_typed(spark):
    """Made-up records: game as text or number, nulls that name no query, junk, and a window."""
    texts = [
        '{"window":{"start":"2026-05-02T06:00:00.000Z","end":"2026-05-02T06:05:00.000Z"},"attacker":"a","game":"7","damageTotal":3}',
        '{"game":7,"name":"n","level":2,"health":5,"xp":9,"eventTime":"2026-05-02T06:00:01.000Z"}',
        '{"game":7.5,"damageTotal":null,"area":2.5}',
        '{"game":7,"Area":2.5}',
        '{"area":1}{"area":2}',
        '[{"area":1}]',
        None,
    ]
    folder = run_folder(spark, "archive_test")
    index = archive.archive_results(topic(spark, "output", [(t, 0) for t in texts]), folder)
    assert [(r.offset, r.query, r.game, r.eventTime) for r in index.orderBy("offset").collect()] == [
        (0, "damage_sliding_window", 7, None), (1, "hero_basic_attributes", 7, at(1)), (2, "team_territory_area", None, None)
    ]
    window = spark.read.parquet(f"{folder}/tables/damage_sliding_window").first()
    assert (window.record.offset, window.window.end, window.game, window.damageTotal) == (0, at(300), 7, 3.0)
    assert spark.read.parquet(f"{folder}/tables/team_territory_area").first().area == 2.5


def test_audit_of_published_windows(spark):
    """Made-up totals of 70, 100 and 30: one published twice, one wrong, one missing, one for no window, and unusable ones."""
    starts = [f"2026-05-02T06:0{m}:00.000Z" for m in range(5)]

    def result(start: int, total: object, **other: object) -> str:
        window = {"start": starts[start], "end": "2026-05-02T07:00:00.000Z"}
        return json.dumps({"window": window, "attacker": "a", "game": "1", "damageTotal": total} | other)

    texts = [result(0, 50), result(0, 70.004), result(1, 90), result(3, 5), result(2, "lots"), result(2, 30, game=None), result(2, 30, window={"start": 5})]
    records = topic(spark, "output", [(t, i) for i, t in enumerate(texts)])
    windows = spark.createDataFrame([(at(60 * i), "a", 1, total) for i, total in enumerate([70.0, 100.0, 30.0])], "window_start timestamp, attacker string, game int, damageTotal double")
    compared = archive.compare_windows(windows, records)
    assert [tuple(r) for r in archive.audit_counts(compared).collect()] == [(1, 3, 3, 1, 1, 1, 1)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_audit_adds_up(spark, scale):
    folder = data_folder(scale)
    rows = batch.damage_result_audit(spark, folder).collect()
    assert sum(r.expected for r in rows) == batch.damage_sliding_window(spark, folder).count()
    for r in rows:
        assert r.expected == r.equal + r.different + r.missing
        assert r.published == r.equal + r.different + r.stray
