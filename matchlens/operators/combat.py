"""Combat-log selections, windowed damage totals and attack efficiency.

Attack efficiency relates each hero damage hit to the health its attacker
gained in the five minutes before it, as a running total.  Where the single
gains of a hit are wanted, the match is a range join; it is bucketed on time
so that pairs are only compared within neighbouring five-minute buckets of
one hero in one game, never across a hero's whole match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import is_hero_unit, unify_name
from matchlens.operators.scan import Running, running

DAMAGE = "damage"

SLIDING_WINDOW = "5 minutes"
SLIDING_STEP = "1 minute"
HOURLY_WINDOW = "1 hour"

# How long a health gain keeps counting toward later hits, in seconds.
GAIN_REACH_SECONDS = 300

EVENT_COLUMNS = ["game", "combatType", "attacker", "target", "value", "combatTime"]


def damage_events(combat: DataFrame) -> DataFrame:
    """Every damage event, whatever the attacker."""
    return combat.filter(F.col("combatType") == DAMAGE).select(*EVENT_COLUMNS)


def hero_damage_events(combat: DataFrame) -> DataFrame:
    """Damage dealt by units whose name starts with the hero unit prefix."""
    return combat.filter((F.col("combatType") == DAMAGE) & is_hero_unit(F.col("attacker")))


def _flat_window() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def damage_sliding_window(
    hero_damage: DataFrame, size: str = SLIDING_WINDOW, step: str = SLIDING_STEP
) -> DataFrame:
    """Damage per attacker and game in windows of ``size`` starting every ``step``.

    Each event is counted in every window that holds it; totals are
    combined map-side before the shuffle on (window, attacker, game).
    """
    totals = hero_damage.groupBy(F.window("combatTime", size, step), "attacker", "game").agg(
        F.sum("value").alias("damageTotal"), F.max("combatTime").alias("eventTime")
    )
    return totals.select(*_flat_window(), "attacker", "game", "damageTotal", "eventTime")


def damage_tumbling_window(hero_damage: DataFrame, size: str = HOURLY_WINDOW) -> DataFrame:
    """Damage per attacker per whole clock window, summed across all games."""
    totals = hero_damage.groupBy(F.window("combatTime", size), "attacker").agg(F.sum("value").alias("damageTotal"))
    return totals.select(*_flat_window(), "attacker", "damageTotal")


def hero_names(hero_messages: DataFrame, hero_damage: DataFrame) -> DataFrame:
    """Each distinct hero entity name and hero attacker name with its unified name."""
    names = hero_messages.select(F.col("name").alias("raw_name")).union(
        hero_damage.select(F.col("attacker").alias("raw_name"))
    )
    return names.distinct().select("raw_name", unify_name(F.col("raw_name")).alias("unified_name"))


def _gain_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(GAIN_REACH_SECONDS * 1_000_000)).cast("long")


def damage_gain_pairs(hero_damage: DataFrame, gains: DataFrame) -> DataFrame:
    """Each hit paired with every gain of the same hero and game up to five minutes before it.

    Bounds are inclusive.  Gains are keyed by the time bucket of their
    reach; a hit looks up its own bucket and the one before, which between
    them hold every gain in range.  The equi-join on (game, hero, bucket)
    keeps each comparison local to one hero's ten minutes.
    """
    hits = hero_damage.select(
        "game",
        unify_name(F.col("attacker")).alias("attackerName"),
        "attacker",
        "combatTime",
        "value",
        F.col("partition").alias("hit_partition"),
        F.col("offset").alias("hit_offset"),
        F.explode(F.array(_gain_bucket(F.col("combatTime")), _gain_bucket(F.col("combatTime")) - 1)).alias("_reach"),
    )
    reach = gains.select(
        "game",
        unify_name(F.col("name")).alias("attackerName"),
        "hpChange",
        F.col("eventTime").alias("updateTime"),
        F.col("partition").alias("gain_partition"),
        F.col("offset").alias("gain_offset"),
        _gain_bucket(F.col("eventTime")).alias("_reach"),
    )
    in_range = (F.col("updateTime") <= F.col("combatTime")) & (
        F.col("combatTime") <= F.col("updateTime") + F.expr(f"INTERVAL {GAIN_REACH_SECONDS} SECONDS")
    )
    return hits.join(reach, on=["game", "attackerName", "_reach"], how="inner").filter(in_range).select(
        "game",
        "attackerName",
        "attacker",
        "combatTime",
        "value",
        "hpChange",
        "updateTime",
        "hit_partition",
        "hit_offset",
        "gain_partition",
        "gain_offset",
    )


def attack_efficiency(hero_damage: DataFrame, gains: DataFrame) -> DataFrame:
    """Hit value over the health gained before it, per (attacker, game, time, value).

    Identical hits fall into one group, so n of them multiply the
    denominator by n; hits without a gain in range give no row.

    No hit is paired with a gain.  A gain adds to a running total when it
    happens and leaves it right after its reach; hits read the total.  The
    total starts anew in every time bucket of a hero, so a gain enters its own
    bucket and the next one, where its reach ends.
    """
    hits = (
        hero_damage.select("game", unify_name(F.col("attacker")).alias("attackerName"), "combatTime", "value")
        .dropna(subset=["game", "attackerName", "combatTime"])
        .groupBy("game", "attackerName", "combatTime", "value")
        .agg(F.count("*").alias("_hits"))
        .withColumns({"_bucket": _gain_bucket(F.col("combatTime")), "_time": F.col("combatTime"), "_order": F.lit(1)})
        .withColumns({"_change": F.lit(0).cast("bigint"), "_count": F.lit(0)})
    )
    moment = "struct({} AS _bucket, {} AS _time, {} AS _order, {} AS _change, {} AS _count)".format
    steps = [
        moment("_own", "eventTime", 0, "hpChange", 1),
        moment("_own + 1", "eventTime", 0, "hpChange", 1),
        moment("_own + 1", f"eventTime + INTERVAL {GAIN_REACH_SECONDS} SECONDS", 2, "-hpChange", -1),
    ]
    changes = (
        gains.select("game", unify_name(F.col("name")).alias("attackerName"), "eventTime", F.col("hpChange").cast("bigint"))
        .dropna()
        .withColumn("_own", _gain_bucket(F.col("eventTime")))
        .selectExpr("game", "attackerName", f"inline(array({', '.join(steps)}))")
    )
    so_far = Window.partitionBy("game", "attackerName", "_bucket").orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, 0)
    totals = hits.unionByName(changes, allowMissingColumns=True).withColumns(
        {"_gained": F.sum("_change").over(so_far), "_gains": F.sum("_count").over(so_far)}
    )
    return totals.filter("_hits IS NOT NULL AND _gains > 0").select(
        "game",
        "attackerName",
        F.try_divide(F.col("value"), F.col("_gained") * F.col("_hits")).alias("attackEfficiency"),
        F.col("combatTime").alias("eventTime"),
    )


def match_hero_summary(snapshots: DataFrame, gains: DataFrame, hero_damage: DataFrame) -> DataFrame:
    """Per game and hero: final level and XP, number of health gains, hero damage dealt.

    Damage is matched on the unified name, so combat units and hero
    entities meet; damage by units with no snapshot is left out.
    """
    order = F.struct("eventTime", "partition", "offset")
    final = snapshots.groupBy("game", "name").agg(
        F.max_by(F.struct("level", "xp"), order).alias("_last")
    )
    gain_counts = gains.groupBy("game", "name").agg(F.count(F.lit(1)).alias("gains"))
    damage = (
        hero_damage.groupBy("game", "attacker")
        .agg(F.sum("value").alias("_dealt"))
        .groupBy("game", unify_name(F.col("attacker")).alias("unified_name"))
        .agg(F.sum("_dealt").alias("damage_total"))
    )
    heroes = final.select(
        "game",
        "name",
        unify_name(F.col("name")).alias("unified_name"),
        F.col("_last.level").alias("final_level"),
        F.col("_last.xp").alias("final_xp"),
    )
    return (
        heroes.join(gain_counts, on=["game", "name"], how="left")
        .join(damage, on=["game", "unified_name"], how="left")
        .select(
            "game",
            "name",
            "unified_name",
            "final_level",
            "final_xp",
            F.coalesce(F.col("gains"), F.lit(0)).cast("long").alias("gains"),
            F.coalesce(F.col("damage_total"), F.lit(0.0)).alias("damage_total"),
        )
    )


# The event-time watermark delay of the windowed damage aggregates.
WATERMARK_DELAY_SECONDS = 120


def late_damage_rows(hero_damage: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, ranges: int | None = None) -> DataFrame:
    """Hero damage that arrives too late for some of its windowed totals, and which totals those are.

    Arrival order is offset order within a topic partition.  The watermark a
    row meets is the highest event time among earlier rows of its partition
    minus the delay.  A windowed streaming total takes a row until the
    watermark reaches the end of its window, so a row behind the watermark
    may still count in some windows: listed are only rows that miss one.
    ``lost_windows`` holds the starts of the sliding windows it misses,
    ``lost_hour`` the start of the hour whose total it misses, else null.
    """
    seen = running(
        hero_damage,
        keys=["partition"],
        order=["offset"],
        specs=[Running("_latest", "max", F.col("combatTime"), include_current=False)],
        ranges=ranges,
    )
    # Only rows behind the watermark can have missed a window.
    behind = seen.withColumn("watermark", F.col("_latest") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).filter(
        F.col("combatTime") < F.col("watermark")
    )
    newest = F.date_trunc("minute", F.col("combatTime"))
    starts = F.sequence(newest - F.expr("INTERVAL 4 MINUTES"), newest, F.expr(f"INTERVAL {SLIDING_STEP}"))
    over = F.filter(starts, lambda start: start + F.expr(f"INTERVAL {SLIDING_WINDOW}") <= F.col("watermark"))
    hour = F.date_trunc("hour", F.col("combatTime"))
    missed = behind.withColumns(
        {
            "lost_windows": over,
            "lost_hour": F.when(hour + F.expr(f"INTERVAL {HOURLY_WINDOW}") <= F.col("watermark"), hour),
        }
    )
    return missed.filter("size(lost_windows) > 0 OR lost_hour IS NOT NULL").select(
        "partition",
        "offset",
        "game",
        "attacker",
        "value",
        "combatTime",
        "watermark",
        (F.unix_millis(F.col("watermark")) - F.unix_millis(F.col("combatTime"))).alias("behind_ms"),
        "lost_windows",
        "lost_hour",
    )
