"""Match reports against plain Python over the same rows, and on small made-up matches."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlens.operators import combat, decode, heroes, matches
from matchlens.plans import batch
from tests.compare import assert_same_rows
from tests.conftest import data_folder
from tests.feeds import ANTI_MAGE, AXE, LINA, at, initialize, topic, update

ORDER = ["eventTime", "partition", "offset"]


def unified(name: str) -> str:
    return "DOTA_HERO_" + "".join(name.split("_")[3:]).upper()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(spark, request):
    """The jobs' inputs as pandas frames, snapshots in message order."""
    folder = data_folder(request.param)
    placed = batch.hero_snapshots(spark, folder).withColumns(
        {
            "x": heroes.world_x(F.col("cellX"), F.col("vecX")).cast("double"),
            "y": heroes.world_y(F.col("cellY"), F.col("vecY")).cast("double"),
        }
    )
    snapshots = placed.toPandas().sort_values(ORDER, kind="stable")
    return folder, snapshots, batch.combat_decode(spark, folder).toPandas()


def _is_hero(unit: str) -> bool:
    return unit.startswith("npc_dota_hero")


def _hero_damage(events: pd.DataFrame) -> pd.DataFrame:
    return events[(events.combatType == "damage") & events.attacker.map(_is_hero)]


def test_combat_context(spark, tables):
    folder, snapshots, events = tables
    states = defaultdict(list)
    for row in snapshots.itertuples(index=False):
        states[row.game, unified(row.name)].append(row)

    def state(game, unit, time):
        known = [s for s in states[game, unified(unit)] if s.eventTime <= time] if _is_hero(unit) else []
        return known[-1] if known else None

    expected = []
    for hit in _hero_damage(events).itertuples(index=False):
        by, on = state(hit.game, hit.attacker, hit.combatTime), state(hit.game, hit.target, hit.combatTime)
        expected.append(
            (hit.partition, hit.offset, hit.game, hit.attacker, hit.target, hit.value, hit.combatTime,
             by and by.level, by and by.health, on and on.level, on and on.health,
             math.dist((by.x, by.y), (on.x, on.y)) if by and on else None)
        )
    got = batch.combat_context(spark, folder)
    want = pd.DataFrame(expected, columns=got.columns, dtype="object")
    assert any(row[-1] for row in expected)
    assert_same_rows(got.toPandas(), want, got.columns)


def test_hero_kda(spark, tables):
    folder, _, events = tables
    deaths = _unit_deaths(events)
    hits = [e for e in events.itertuples() if e.combatType == "damage" and _is_hero(e.attacker)]
    points = defaultdict(lambda: [0, 0, 0])
    for game, killer, victim, time in deaths:
        points[game, victim][1] += 1
        if _is_hero(killer) and killer != victim:
            points[game, killer][0] += 1
        earlier = [t for g, _, v, t in deaths if (g, v) == (game, victim) and t < time]
        since = max(earlier, default=pd.Timestamp.min)
        helpers = {h.attacker for h in hits if (h.game, h.target) == (game, victim) and since < h.combatTime <= time}
        for helper in helpers - {killer, victim}:
            points[game, helper][2] += 1
    expected = [(*key, k, d, a, (k + a) / max(d, 1)) for key, (k, d, a) in points.items()]
    got = batch.hero_kda(spark, folder)
    assert len(expected) > 0
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns), got.columns)


def test_match_timeline(spark, tables):
    folder, snapshots, events = tables
    damage = _hero_damage(events)
    expected = []
    for game, rows in snapshots.groupby("game"):
        hits = [(h.combatTime.floor("min"), unified(h.attacker), h.value) for h in damage[damage.game == game].itertuples()]
        for minute in pd.date_range(rows.eventTime.min().floor("min"), rows.eventTime.max().floor("min"), freq="min"):
            state = {s.name: s for s in rows[rows.eventTime < minute + pd.Timedelta(minutes=1)].itertuples()}
            for team in rows.teamNumber.unique():
                members = [s for s in state.values() if s.teamNumber == team]
                names = {unified(s.name) for s in members}
                dealt = sum(value for time, hero, value in hits if time == minute and hero in names)
                expected.append((game, team, minute, len(members), sum(s.level for s in members), sum(s.xp for s in members), float(dealt)))
    got = batch.match_timeline(spark, folder)
    assert len(expected) > 0
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns), got.columns)


def test_map_presence(spark, tables):
    folder, snapshots, _ = tables
    seconds, visitors = defaultdict(float), defaultdict(set)
    for hero, rows in snapshots.groupby(["game", "name"]):
        for row, until in zip(rows.itertuples(), [*rows.eventTime[1:], rows.eventTime.iloc[-1]]):
            cell = row.teamNumber, row.cellX, row.cellY
            seconds[cell] += (until - row.eventTime).total_seconds()
            visitors[cell].add(hero)
    expected = [(*cell, seconds[cell], len(visitors[cell])) for cell in seconds]
    got = batch.map_presence(spark, folder)
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns), got.columns)
    lifetimes = snapshots.groupby(["game", "name"]).eventTime.agg(lambda t: (t.max() - t.min()).total_seconds())
    assert got.agg(F.sum("seconds")).first()[0] == pytest.approx(lifetimes.sum())


def _unit_deaths(events: pd.DataFrame) -> set[tuple]:
    return {(e.game, e.attacker, e.target, e.combatTime) for e in events.itertuples() if e.combatType == "death" and _is_hero(e.target)}


def test_team_fights(spark, tables):
    folder, snapshots, events = tables
    team = {(s.game, unified(s.name)): s.teamNumber for s in snapshots.itertuples()}

    def side(game, unit):
        return team.get((game, unified(unit))) if _is_hero(unit) else None

    fights: list[list] = []
    for hit in _hero_damage(events).sort_values(["game", "combatTime"]).itertuples():
        by, on = side(hit.game, hit.attacker), side(hit.game, hit.target)
        if by is None or on is None or by == on:
            continue
        if not fights or fights[-1][-1].game != hit.game or hit.combatTime - fights[-1][-1].combatTime > pd.Timedelta(seconds=10):
            fights.append([])
        fights[-1].append(hit)
    expected, fallen = [], _unit_deaths(events)
    for fight in fights:
        game, start, end = fight[0].game, fight[0].combatTime, fight[-1].combatTime
        units = {unified(u) for hit in fight for u in (hit.attacker, hit.target)}
        for number in {team[game, u] for u in units}:
            deaths = sum(g == game and side(g, v) == number and start <= t <= end for g, _, v, t in fallen)
            dealt = sum(hit.value for hit in fight if side(game, hit.attacker) == number)
            expected.append((game, start, end, number, sum(team[game, u] == number for u in units), float(dealt), deaths))
    got = batch.team_fights(spark, folder)
    assert len(expected) > 0
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns), got.columns)


def test_hero_performance_rank(spark, tables):
    folder, snapshots, _ = tables
    minutes = snapshots.groupby(["game", "name"]).eventTime.agg(lambda t: (t.max() - t.min()).total_seconds() / 60)
    rows = []
    for r in batch.match_hero_summary(spark, folder).toPandas().itertuples():
        length = minutes[r.game, r.name]
        rows.append((r.game, r.name, r.unified_name, length, r.final_xp / length if length else None, r.damage_total / length if length else None))
    expected = []
    for row in rows:
        peers = [r for r in rows if r[2] == row[2] and r[3]]
        ranks = [sum(p[i] <= row[i] for p in peers) / len(peers) if row[3] else None for i in (4, 5)]
        expected.append((*row, *ranks, len(peers)))
    got = batch.hero_performance_rank(spark, folder)
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns, dtype="object"), got.columns)


def test_hero_property_history(spark, tables):
    folder, _, _ = tables
    changes = batch.hero_property_changes(spark, folder).toPandas().sort_values([*ORDER, "pair_index"], kind="stable")
    expected = []
    for key, rows in changes.groupby(["game", "name", "property"]):
        periods: list[list] = []
        for time, value in dict(zip(rows.eventTime, rows.value)).items():
            if not periods or periods[-1][0] != value:
                periods.append([value, time])
        for (value, start), following in zip(periods, [*periods[1:], None]):
            expected.append((*key, value, start, following and following[1]))
    got = batch.hero_property_history(spark, folder)
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=got.columns, dtype="object"), got.columns)


def _start(game: int, hero: str, team: int, level: int = 1) -> str:
    return initialize(game, hero, [0, level, 100, 500, 0, 70, 70, 0, 0, team, 40, 44, 20, 20, 20])


@pytest.mark.parametrize("ranges", [None, 7])
def test_state_at_a_hit(spark, ranges):
    """The example of two snapshots five seconds apart, a self hit and a unit never seen."""
    feed = topic(spark, "hero", [(_start(1, AXE, 2), 0), (update(1, AXE, "m_iHealth", 450), 5), (update(1, AXE, "m_iHealth", 440), 5)])
    hits = topic(
        spark, "combatlog",
        [(f"1/damage/npc_dota_hero_axe/{target}/7", seconds) for target, seconds in
         [("npc_dota_hero_axe", 5), ("npc_dota_hero_lina", 4.999), ("tower", 9000), ("tower", -1)]],
    )
    damage = combat.hero_damage_events(decode.decode_combat(hits))
    rows = matches.combat_context(damage, heroes.hero_snapshots(feed), ranges).orderBy("offset").collect()
    assert [(r.attackerHealth, r.targetHealth, r.distance) for r in rows] == [(440, 440, 0.0), (500, None, None), (440, None, None), (None, None, None)]


def test_assists_end_with_the_life(spark):
    """Made-up fights: a hit at the moment of death counts for it, one before an earlier death does not."""
    a, b, c, v = (f"npc_dota_hero_{n}" for n in "abcv")
    log = [
        (f"1/damage/{c}/{v}/5", 1), (f"1/death/tower/{v}/0", 2), (f"1/damage/{a}/{v}/5", 3), (f"1/damage/{b}/{v}/5", 9),
        (f"1/death/{b}/{v}/0", 9), (f"1/death/{b}/{v}/0", 9), (f"1/death/{a}/{v}/0", 9), (f"1/death/{v}/{v}/0", 20),
    ]
    rows = matches.hero_kda(decode.decode_combat(topic(spark, "combatlog", log))).collect()
    assert {(r.hero[-1], r.kills, r.deaths, r.assists, r.kda) for r in rows} == {
        ("a", 1, 0, 1, 2.0), ("b", 1, 0, 1, 2.0), ("c", 0, 0, 1, 1.0), ("v", 0, 4, 0, 0.0)
    }


def test_timeline_fills_quiet_minutes_and_follows_team_changes(spark):
    feed = topic(
        spark, "hero",
        [(_start(1, AXE, 2), 0), (_start(1, LINA, 3, 4), 10), (_start(1, ANTI_MAGE, 3), 20), (update(1, LINA, "m_iTeamNum", 2), 190)],
    )
    hits = topic(spark, "combatlog", [("1/damage/npc_dota_hero_lina/x/7", 70), ("1/damage/npc_dota_hero_lina/x/8", 181)])
    damage = combat.hero_damage_events(decode.decode_combat(hits))
    rows = matches.match_timeline(heroes.hero_snapshots(feed), damage).orderBy("teamNumber", "minute").collect()
    assert [(r.teamNumber, r.minute, r.heroes, r.totalLevel, r.damage) for r in rows] == [
        (2, at(0), 1, 1, 0.0), (2, at(60), 1, 1, 0.0), (2, at(120), 1, 1, 0.0), (2, at(180), 2, 5, 8.0),
        (3, at(0), 2, 5, 0.0), (3, at(60), 2, 5, 7.0), (3, at(120), 2, 5, 0.0), (3, at(180), 1, 1, 0.0),
    ]


def test_reports_of_empty_topics(spark):
    feed, log = topic(spark, "hero", []), decode.decode_combat(topic(spark, "combatlog", []))
    snapshots, damage = heroes.hero_snapshots(feed), combat.hero_damage_events(log)
    for report in [
        matches.combat_context(damage, snapshots), matches.hero_kda(log), matches.match_timeline(snapshots, damage), matches.map_presence(snapshots)
    ]:
        assert report.collect() == []


def test_no_hit_is_paired_with_snapshots(spark):
    """Snapshots enter the plan of the hits as one sequence with them; joins only add what a range carries in."""
    folder = data_folder("sf0.001")
    plan = batch.combat_context(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "_range" in joins[0]
