"""Reports on matches: what surrounded a hit, who scored, how teams progressed, where they were and when they fought.

A unit of the combat log and a hero entity of the change log are the same
hero when their unified names agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import is_hero_unit, unify_name
from matchlens.operators.combat import DAMAGE
from matchlens.operators.heroes import HERO_KEY, world_x, world_y
from matchlens.operators.scan import Running, latest_at, running, same_ranges
from matchlens.schemas import MESSAGE_ORDER
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

DEATH = "death"

HIT_COLUMNS = ["partition", "offset", "game", "attacker", "target", "value", "combatTime"]


def combat_context(hero_damage: DataFrame, snapshots: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every hero damage hit with the level and health of both units at that moment, and their distance.

    A unit's state is its latest snapshot at or before the hit, however old;
    units that are no heroes, and heroes without a snapshot yet, have none,
    and the columns that need it are null.  (partition, offset) identifies a
    hit.  A hit looks its two units up in one scan per hero, then its two
    halves meet again; nothing is compared with a whole match.
    """
    states = snapshots.select(
        "game",
        unify_name(F.col("name")).alias("hero"),
        *MESSAGE_ORDER,
        "level",
        "health",
        world_x(F.col("cellX"), F.col("vecX")).cast("double").alias("x"),
        world_y(F.col("cellY"), F.col("vecY")).cast("double").alias("y"),
    )
    both = F.array(
        F.struct(F.lit(True).alias("_attacks"), unify_name(F.col("attacker")).alias("hero")),
        F.when(is_hero_unit(F.col("target")), F.struct(F.lit(False).alias("_attacks"), unify_name(F.col("target")).alias("hero"))),
    )
    units = hero_damage.select(*HIT_COLUMNS, F.inline(F.array_compact(both)))
    placed = latest_at(units, states, ["game", "hero"], "combatTime", MESSAGE_ORDER, "_state", ranges)
    hits = placed.groupBy("partition", "offset", "game").agg(
        *[F.max(column).alias(column) for column in HIT_COLUMNS[3:]],
        F.max(F.when(F.col("_attacks"), F.col("_state"))).alias("_by"),
        F.max(F.when(~F.col("_attacks"), F.col("_state"))).alias("_on"),
    )
    return hits.select(
        *HIT_COLUMNS,
        F.col("_by.level").alias("attackerLevel"),
        F.col("_by.health").alias("attackerHealth"),
        F.col("_on.level").alias("targetLevel"),
        F.col("_on.health").alias("targetHealth"),
        F.hypot(F.col("_by.x") - F.col("_on.x"), F.col("_by.y") - F.col("_on.y")).alias("distance"),
    )


def hero_deaths(combat: DataFrame) -> DataFrame:
    """Deaths of hero units; a death reported twice by the same killer and at the same time is one."""
    deaths = combat.filter((F.col("combatType") == DEATH) & is_hero_unit(F.col("target")))
    return deaths.select("game", "attacker", "target", "combatTime").distinct()


def hero_kda(combat: DataFrame, ranges: int | None = None) -> DataFrame:
    """Kills, deaths and assists of every hero in every game.

    A hero assists in a death when it damaged the victim after the victim's
    previous death and no later than this one, without being the killer.
    Deaths cut each victim's time into lives, numbered by the deaths before
    them; a hit and a death meet in the life they share, so hits are first
    reduced to who hit whom in which life.
    """
    deaths = hero_deaths(combat)
    hits = combat.filter(
        (F.col("combatType") == DAMAGE)
        & is_hero_unit(F.col("target"))
        & is_hero_unit(F.col("attacker"))
        & (F.col("attacker") != F.col("target"))
    ).select("game", "attacker", "target", "combatTime")
    # Several killers may report the same death; the life ends once.
    first_of_moment = F.row_number().over(Window.partitionBy("game", "target", "combatTime").orderBy("attacker")) == 1
    events = hits.distinct().withColumns({"_is_death": F.lit(False), "_ends": F.lit(0)}).unionByName(
        deaths.withColumns({"_is_death": F.lit(True), "_ends": first_of_moment.cast("int")})
    )
    # At one moment hits come first, then the deaths; the one that ends the life is the last of them.
    lives = running(
        events,
        keys=["game", "target"],
        order=["combatTime", "_is_death", "_ends", "attacker"],
        specs=[Running("_life", "sum", F.col("_ends"), include_current=False)],
        ranges=ranges,
    )
    life = ["game", "target", "_life"]
    hitters = lives.filter("NOT _is_death").select(*life, F.col("attacker").alias("helper")).distinct()
    ended = lives.filter("_is_death").select(*life, "attacker")
    assists = ended.join(hitters, on=life).filter("helper <> attacker")

    def scored(rows: DataFrame, hero: str, column: str) -> DataFrame:
        points = [F.lit(int(column == c)).alias(c) for c in ("kills", "deaths", "assists")]
        return rows.select("game", F.col(hero).alias("hero"), *points)

    kills = deaths.filter(is_hero_unit(F.col("attacker")) & (F.col("attacker") != F.col("target")))
    points = (
        scored(kills, "attacker", "kills")
        .union(scored(deaths, "target", "deaths"))
        .union(scored(assists, "helper", "assists"))
    )
    totals = points.groupBy("game", "hero").agg(*[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")])
    return totals.withColumn("kda", (F.col("kills") + F.col("assists")) / F.greatest(F.col("deaths"), F.lit(1)))


def _minute(time: str) -> Column:
    return F.date_trunc("minute", F.col(time))


def match_timeline(snapshots: DataFrame, hero_damage: DataFrame) -> DataFrame:
    """Each team's heroes, level, experience and hero damage for every minute of every match.

    Both inputs are first reduced to one row per hero and minute, before any
    shuffle of whole rows, so what follows grows with minutes played and not
    with messages.  A hero that moves to another team takes its level along.
    Damage counts for a team when one of its heroes of that minute has the
    attacker's unified name, once however many have.  Read twice, so pass a
    written table of ``snapshots``.
    """
    state = F.struct("teamNumber", "level", "xp")
    last = snapshots.groupBy(*HERO_KEY, _minute("eventTime").alias("minute")).agg(
        F.max_by(state, F.struct(*MESSAGE_ORDER)).alias("now")
    )
    before = F.lag("now").over(Window.partitionBy(*HERO_KEY).orderBy("minute"))
    # What each hero's minute changes: it leaves the team it was in and joins the one it is in.
    steps = last.withColumn("before", before).selectExpr(
        "game",
        "name",
        "minute",
        "inline(filter(array(struct(1 AS sign, now AS was), struct(-1 AS sign, before AS was)), s -> s.was IS NOT NULL))",
    )
    steps = steps.select("game", "name", "minute", "sign", "was.*")

    team = ["game", "teamNumber"]
    changes = steps.groupBy(*team, "minute").agg(
        F.sum("sign").alias("heroes"),
        F.sum(F.col("sign") * F.col("level").cast("long")).alias("totalLevel"),
        F.sum(F.col("sign") * F.col("xp").cast("long")).alias("totalXp"),
    )
    # A game's minutes span the snapshots of both teams; a team may appear in
    # a snapshot only to leave before its minute ends.
    span = snapshots.groupBy("game").agg(F.min("eventTime").alias("first"), F.max("eventTime").alias("last"))
    minutes = span.select("game", F.explode(F.sequence(_minute("first"), _minute("last"), F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    grid = snapshots.select(*team).distinct().join(minutes, on="game")

    so_far = Window.partitionBy(*team).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(changes, on=[*team, "minute"], how="left").select(
        *team, "minute", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("heroes", "totalLevel", "totalXp")]
    )
    dealt = _team_damage(steps, hero_damage)
    joined = totals.join(dealt, on=[*team, "minute"], how="left")
    return joined.withColumn("damage", F.coalesce(F.col("damage"), F.lit(0.0)))


def _team_damage(steps: DataFrame, hero_damage: DataFrame) -> DataFrame:
    """Hero damage per team and minute, from who joins and leaves each team when."""
    unit = ["game", "hero"]
    per_minute = (
        hero_damage.groupBy("game", "attacker", _minute("combatTime").alias("minute"))
        .agg(F.sum("value").alias("damage"))
        .groupBy("game", unify_name(F.col("attacker")).alias("hero"), "minute")
        .agg(F.sum("damage").alias("damage"))
    )
    members = steps.groupBy("game", "teamNumber", unify_name(F.col("name")).alias("hero"), "minute").agg(F.sum("sign").alias("joins"))
    # A name belongs to a team or two, so each minute's damage is offered to those alone.
    offered = per_minute.join(members.select(*unit, "teamNumber").distinct(), on=unit)
    events = members.withColumn("_is_hit", F.lit(False)).unionByName(offered.withColumn("_is_hit", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*unit, "teamNumber").orderBy("minute", "_is_hit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = events.withColumn("_members", F.sum("joins").over(so_far)).filter("_is_hit AND _members > 0")
    return present.groupBy("game", "teamNumber", "minute").agg(F.sum("damage").alias("damage"))


def map_presence(snapshots: DataFrame, ranges: int | None = None, written: bool = False) -> DataFrame:
    """Seconds that heroes of each team spent in each map cell, over all games.

    A snapshot lasts until the hero's next one; the last lasts no time.  Team
    and cell are those of the snapshot itself.
    """
    lasting = running(
        snapshots.select(*HERO_KEY, *MESSAGE_ORDER, "teamNumber", "cellX", "cellY", *same_ranges(snapshots)),
        keys=HERO_KEY,
        order=MESSAGE_ORDER,
        specs=[Running("_until", "next", F.col("eventTime"))],
        ranges=ranges,
        written=written,
    )
    micros = F.unix_micros(F.col("_until")) - F.unix_micros(F.col("eventTime"))
    cell = ["teamNumber", "cellX", "cellY"]
    # Per hero first, so that a much visited cell never gathers the names of all games.
    per_hero = lasting.groupBy(*cell, *HERO_KEY).agg(F.sum(F.coalesce(micros, F.lit(0))).alias("_micros"))
    return per_hero.groupBy(*cell).agg((F.sum("_micros") / 1_000_000).alias("seconds"), F.count("*").alias("heroes"))


# A longer silence between two clashes of a game ends a fight.
FIGHT_SILENCE_SECONDS = 10


def unit_teams(snapshots: DataFrame) -> DataFrame:
    """The last known team of every hero, by game and unified name."""
    return snapshots.groupBy("game", unify_name(F.col("name")).alias("hero")).agg(
        F.max_by("teamNumber", F.struct(*MESSAGE_ORDER)).alias("teamNumber")
    )


def _with_team(rows: DataFrame, teams: DataFrame, unit: str) -> DataFrame:
    """Add the unified name and team of a unit column; rows whose unit has no team are left out."""
    named = teams.select("game", F.col("hero").alias(f"{unit}Hero"), F.col("teamNumber").alias(f"{unit}Team"))
    heroes = rows.filter(is_hero_unit(F.col(unit))).withColumn(f"{unit}Hero", unify_name(F.col(unit)))
    return heroes.join(named, on=["game", f"{unit}Hero"])


def team_fights(hero_damage: DataFrame, deaths: DataFrame, snapshots: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every fight of every match, one row per team in it: its heroes, the damage they dealt and their deaths.

    A clash is a hit between heroes of different teams.  A fight lasts as
    long as a game's clashes follow each other within ten seconds.  Moments
    of clashes are told apart into fights first; the clashes and the deaths
    then find their fight by time.
    """
    spark = hero_damage.sparkSession
    teams = write_table(unit_teams(snapshots), run_folder(spark, "tables", "unit_teams"))
    hits = hero_damage.select("game", "attacker", "target", "value", F.col("combatTime").alias("time"))
    clashes = _with_team(_with_team(hits, teams, "attacker"), teams, "target").filter("attackerTeam <> targetTeam")
    clashes = write_table(clashes, run_folder(spark, "tables", "clashes"))

    moments = running(
        clashes.select("game", "time").distinct(), ["game"], ["time"], [Running("_before", "last", F.col("time"), include_current=False)], ranges=ranges
    )
    begins = F.col("_before").isNull() | (F.col("time") > F.col("_before") + F.expr(f"INTERVAL {FIGHT_SILENCE_SECONDS} SECONDS"))
    begun = Running("start_time", "last", F.when(begins, F.col("time")))
    moments = write_table(
        running(moments, ["game"], ["time"], [begun]).select("game", "time", "start_time"), run_folder(spark, "tables", "fight_moments")
    )
    fights = moments.groupBy("game", "start_time").agg(F.max("time").alias("end_time"))

    sides = F.array(
        F.struct(F.col("attackerTeam").alias("teamNumber"), F.col("attackerHero").alias("hero"), F.col("value").alias("damage")),
        F.struct(F.col("targetTeam").alias("teamNumber"), F.col("targetHero").alias("hero"), F.lit(0.0).alias("damage")),
    )
    fight_team = ["game", "start_time", "teamNumber"]
    in_fight = (
        clashes.select("game", "time", F.inline(sides))
        .groupBy("game", "time", "teamNumber", "hero")
        .agg(F.sum("damage").alias("damage"))
        .join(moments, on=["game", "time"])
        .groupBy(*fight_team, "hero")
        .agg(F.sum("damage").alias("damage"))
        .groupBy(*fight_team)
        .agg(F.count("*").alias("heroes"), F.sum("damage").alias("damage"))
    )
    fallen = _with_team(deaths, teams, "target").select("game", "combatTime", F.col("targetTeam").alias("teamNumber"))
    of_fight = latest_at(fallen, fights.withColumn("_start", F.col("start_time")), ["game"], "combatTime", ["_start"], "_fight", ranges)
    lost = (
        of_fight.filter("combatTime <= _fight.end_time")
        .groupBy("game", F.col("_fight.start_time").alias("start_time"), "teamNumber")
        .agg(F.count("*").alias("deaths"))
    )
    return (
        in_fight.join(fights, on=["game", "start_time"])
        .join(lost, on=fight_team, how="left")
        .select("game", "start_time", "end_time", "teamNumber", "heroes", "damage", F.coalesce(F.col("deaths"), F.lit(0)).cast("long").alias("deaths"))
    )


def hero_performance_rank(summary: DataFrame, snapshots: DataFrame, ranges: int | None = None) -> DataFrame:
    """Experience and damage per minute of every hero in a match, ranked among all matches of that hero.

    A rank is the share of performances that are no better.  Performances
    without any length are not ranked.  A popular hero has one in most
    matches, so equal figures are counted first, and the running count over
    the figures is taken in ranges.  ``summary`` is read twice; pass a
    written table.
    """
    spans = snapshots.groupBy(*HERO_KEY).agg(
        ((F.unix_micros(F.max("eventTime")) - F.unix_micros(F.min("eventTime"))) / 60_000_000).alias("minutes")
    )
    rated = summary.join(spans, on=HERO_KEY).select(
        *HERO_KEY,
        "unified_name",
        "minutes",
        F.try_divide("final_xp", "minutes").alias("xpPerMinute"),
        F.try_divide("damage_total", "minutes").alias("damagePerMinute"),
    )
    figures = {"xpPerMinute": "xpRank", "damagePerMinute": "damageRank"}
    each = F.inline(F.array(*[F.struct(F.lit(rank).alias("rank"), F.col(figure).alias("figure")) for figure, rank in figures.items()]))
    counted = rated.filter("minutes > 0").select("unified_name", each).groupBy("rank", "unified_name", "figure").agg(F.count("*").alias("times"))
    so_far = running(counted, ["rank", "unified_name"], ["figure"], [Running("no_better", "sum", F.col("times"))], ranges=ranges)
    performances = rated.groupBy("unified_name").agg(F.count_if(F.col("minutes") > 0).alias("performances"))
    ranked = rated.join(performances, on="unified_name")
    for figure, rank in figures.items():
        places = so_far.filter(F.col("rank") == rank).select("unified_name", F.col("figure").alias(figure), F.col("no_better").alias(f"_{rank}"))
        ranked = ranked.join(places, on=["unified_name", figure], how="left")
    return ranked.select(
        *HERO_KEY,
        "unified_name",
        "minutes",
        *figures,
        *[(F.col(f"_{rank}") / F.col("performances")).alias(rank) for rank in figures.values()],
        "performances",
    )
