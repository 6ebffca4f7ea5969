"""Table jobs: each reads the tables in a folder and returns its result.

Every job takes a session and the folder holding the parquet tables
(``hero_feed``, ``combat_feed``, ``result_feed``, ``query_events``,
``xml_docs``).  Jobs that keep something aside (undecodable records,
malformed documents) or hand a table on (hero snapshots, results) write it
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import archive, attributes, combat, decode, documents, heroes, matches, metrics, quality, teams
from matchlens.operators.scan import bounded_tasks
from matchlens.schemas import ATTACK_EFFICIENCY_SCHEMA, SNAPSHOT_COLUMNS
from matchlens.session import allow_tasks, prepare, run_folder
from matchlens.sources.feeds import read_table, read_topic, table_path
from matchlens.sources.sinks import parse_output, read_output, write_output, write_table


def _topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic's records; the joins and groupings that follow get tasks for as many rows."""
    prepare(spark)
    records = read_topic(spark, table_path(folder, name))
    allow_tasks(spark, bounded_tasks(records) or 1)
    return records


def hero_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _topic(spark, folder, "hero_feed")


def combat_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _topic(spark, folder, "combat_feed")


def combat_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_combat(combat_feed(spark, folder))


def hero_damage(spark: SparkSession, folder: str) -> DataFrame:
    return combat.hero_damage_events(combat_events(spark, folder))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Hero snapshots as a plan, in the ranges of rows they were computed in."""
    return heroes.hero_snapshots(hero_feed(spark, folder), keep_range=True)


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hero snapshots written once as a table, for jobs that read them in several branches."""
    return write_table(snapshots(spark, folder), run_folder(spark, "tables", "hero_snapshots"))


def hero_decode(spark: SparkSession, folder: str) -> DataFrame:
    feed = hero_feed(spark, folder)
    decode.hero_rejects(feed).write.parquet(run_folder(spark, "quarantine", "hero"))
    return decode.decode_hero(feed)


def combat_decode(spark: SparkSession, folder: str) -> DataFrame:
    feed = combat_feed(spark, folder)
    decode.combat_rejects(feed).write.parquet(run_folder(spark, "quarantine", "combatlog"))
    return decode.decode_combat(feed)


def hero_property_changes(spark: SparkSession, folder: str) -> DataFrame:
    return decode.hero_property_changes(hero_feed(spark, folder))


def hero_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Hero snapshots, written as a table and read back."""
    rows = snapshots(spark, folder).select(*SNAPSHOT_COLUMNS)
    return write_table(rows, run_folder(spark, "tables", "hero_snapshots"))


def health_gains(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.health_gains(snapshots(spark, folder))


def hero_basic_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.basic_attributes(snapshots(spark, folder))


def team_selection(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.team_selection(snapshots(spark, folder))


def player_selection(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.player_selection(snapshots(spark, folder))


def hero_world_position(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.world_position(snapshots(spark, folder))


def team_total_level(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_total_level(snapshots(spark, folder))


def primary_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return attributes.primary_attribute(snapshots(spark, folder))


def team_positions(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_positions(snapshot_table(spark, folder))


def team_polar_order(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_polar_order(team_positions(spark, folder))


def team_convex_hull(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_convex_hull(team_positions(spark, folder))


def team_territory_area(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_territory_area(team_convex_hull(spark, folder))


def damage_events(spark: SparkSession, folder: str) -> DataFrame:
    return combat.damage_events(combat_events(spark, folder))


def hero_damage_events(spark: SparkSession, folder: str) -> DataFrame:
    return hero_damage(spark, folder)


def damage_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    return combat.damage_sliding_window(hero_damage(spark, folder))


def damage_tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    return combat.damage_tumbling_window(hero_damage(spark, folder))


def late_combat_rows(spark: SparkSession, folder: str) -> DataFrame:
    return combat.late_damage_rows(hero_damage(spark, folder))


def hero_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return combat.hero_names(decode.decode_hero(hero_feed(spark, folder)), hero_damage(spark, folder))


def damage_gain_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    gains = heroes.health_gains(snapshots(spark, folder))
    return combat.damage_gain_pairs(hero_damage(spark, folder), gains)


def attack_efficiency_rows(spark: SparkSession, folder: str) -> DataFrame:
    gains = heroes.health_gains(snapshots(spark, folder))
    return combat.attack_efficiency(hero_damage(spark, folder), gains)


def attack_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Attack efficiency, written as the result table and read back."""
    return write_table(attack_efficiency_rows(spark, folder), run_folder(spark, "tables", "attack_efficiency"))


def match_hero_summary(spark: SparkSession, folder: str) -> DataFrame:
    table = snapshot_table(spark, folder)
    gains = heroes.health_gains(table, written=True)
    return combat.match_hero_summary(table, gains, hero_damage(spark, folder))


def combat_context(spark: SparkSession, folder: str) -> DataFrame:
    return matches.combat_context(hero_damage(spark, folder), snapshots(spark, folder))


def hero_kda(spark: SparkSession, folder: str) -> DataFrame:
    return matches.hero_kda(combat_events(spark, folder))


def match_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return matches.match_timeline(snapshot_table(spark, folder), hero_damage(spark, folder))


def map_presence(spark: SparkSession, folder: str) -> DataFrame:
    return matches.map_presence(snapshots(spark, folder))


def team_fights(spark: SparkSession, folder: str) -> DataFrame:
    events = combat_events(spark, folder)
    return matches.team_fights(combat.hero_damage_events(events), matches.hero_deaths(events), snapshots(spark, folder))


def hero_performance_rank(spark: SparkSession, folder: str) -> DataFrame:
    table = snapshot_table(spark, folder)
    summary = combat.match_hero_summary(table, heroes.health_gains(table, written=True), hero_damage(spark, folder))
    return matches.hero_performance_rank(write_table(summary, run_folder(spark, "tables", "match_hero_summary")), table)


def hero_property_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every hero property, written as a table and read back."""
    history = heroes.property_history(hero_property_changes(spark, folder))
    return write_table(history, run_folder(spark, "tables", "hero_property_history"))


def result_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Attack efficiency written as JSON output records, read back and parsed."""
    output = run_folder(spark, "output", "attack_efficiency")
    write_output(attack_efficiency_rows(spark, folder), output)
    return parse_output(read_output(spark, output), ATTACK_EFFICIENCY_SCHEMA)


def result_feed(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(folder, "result_feed"))


def output_record_latency(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.output_record_latency(result_feed(spark, folder))


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latency_summary(result_feed(spark, folder))


def output_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The index of an archive that holds one typed table per query, written on the way."""
    return archive.archive_results(result_feed(spark, folder), run_folder(spark, "archive"))


def damage_result_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per game; every window that is not as it should be is written to a table with both totals."""
    compared = archive.compare_windows(damage_sliding_window(spark, folder), result_feed(spark, folder))
    compared = write_table(compared, run_folder(spark, "tables", "damage_windows"))
    compared.filter("verdict <> 'equal'").write.parquet(run_folder(spark, "audit", "damage_windows"))
    return archive.audit_counts(compared)


def throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return metrics.throughput_summary(read_table(spark, folder, "query_events"))


def batch_input_series(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return metrics.batch_input_series(read_table(spark, folder, "query_events"))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_quality(hero_feed(spark, folder), combat_feed(spark, folder))


def xml_language_audit(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    docs = read_table(spark, folder, "xml_docs")
    documents.malformed_documents(docs).write.parquet(run_folder(spark, "quarantine", "xml_docs"))
    return documents.documents_without_language(docs)
