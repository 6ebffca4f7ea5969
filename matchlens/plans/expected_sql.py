"""SQL (DuckDB dialect) stating the expected result of each table job.

Each constant is a complete query over the tables registered as views
under their own names (``hero_feed``, ``combat_feed``, ``result_feed``,
``query_events``, ``xml_docs``).  They state results plainly, row by row
and with whole-key windows, and serve as the tests' second opinion; the
Spark jobs compute the same results with bucketed scans and joins.
"""

from __future__ import annotations

_COMBAT_EVENTS = r"""
combat_lines AS (
    SELECT partition, "offset", timestamp, decode(value) AS text, rtrim(decode(value), '/') AS line
    FROM combat_feed
),
combat_tokens AS (
    SELECT *, string_split(line, '/') AS parts FROM combat_lines WHERE text IS NOT NULL
),
combat_events AS (
    SELECT TRY_CAST(parts[1] AS INTEGER) AS game, parts[2] AS combatType, parts[3] AS attacker,
           parts[4] AS target, TRY_CAST(parts[5] AS DOUBLE) AS value, timestamp AS combatTime,
           partition, "offset"
    FROM combat_tokens
    WHERE len(parts) >= 5
      AND regexp_full_match(parts[1], '-?[0-9]+') AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(parts[5], '-?[0-9]+(\.[0-9]+)?')
),
hero_damage AS (
    SELECT * FROM combat_events WHERE combatType = 'damage' AND starts_with(attacker, 'npc_dota_hero')
)"""

_HERO_MESSAGES = r"""
hero_lines AS (
    SELECT partition, "offset", timestamp, decode(value) AS text, rtrim(decode(value), '/') AS line
    FROM hero_feed
),
hero_tokens AS (
    SELECT *, string_split(line, '/') AS parts FROM hero_lines WHERE text IS NOT NULL
),
hero_messages AS (
    SELECT parts[1] AS action, TRY_CAST(parts[2] AS INTEGER) AS game, parts[3] AS name,
           timestamp AS eventTime, partition, "offset", parts
    FROM hero_tokens
    WHERE len(parts) >= 3
      AND regexp_full_match(parts[2], '-?[0-9]+') AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
      AND (parts[1] = 'initialize' OR len(parts) >= 5)
),
hero_pairs AS (
    SELECT partition, "offset", (i - 1) AS pair_index, game, name, action,
           parts[2 * i + 2] AS property, parts[2 * i + 3] AS value, eventTime
    FROM hero_messages,
         range(1, CASE WHEN action = 'initialize' THEN (len(parts) - 3) // 2 ELSE 1 END + 1) AS r(i)
)"""

_INT = r"CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
_FLOAT = r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({0} AS FLOAT) END"

# (property, column, parser) in snapshot column order.
_PROPERTIES = [
    ("m_iPlayerID", "id", _INT),
    ("m_iCurrentLevel", "level", _INT),
    ("m_iCurrentXP", "xp", _INT),
    ("m_iHealth", "health", _INT),
    ("m_lifeState", "lifeState", _INT),
    ("CBodyComponent.m_cellX", "cellX", _INT),
    ("CBodyComponent.m_cellY", "cellY", _INT),
    ("CBodyComponent.m_vecX", "vecX", _FLOAT),
    ("CBodyComponent.m_vecY", "vecY", _FLOAT),
    ("m_iTeamNum", "teamNumber", _INT),
    ("m_iDamageMin", "damageMin", _INT),
    ("m_iDamageMax", "damageMax", _INT),
    ("m_flStrength", "strength", _FLOAT),
    ("m_flAgility", "agility", _FLOAT),
    ("m_flIntellect", "intellect", _FLOAT),
]

_SET_BY_MESSAGE = ",\n".join(
    f"        max_by(p.value, p.pair_index) FILTER (WHERE p.property = '{prop}') AS {column}"
    for prop, column, _ in _PROPERTIES
)
_FILLED = ",\n".join(
    f"        last_value({column} IGNORE NULLS) OVER hero_order AS {column}" for _, column, _ in _PROPERTIES
)
_TYPED = ",\n".join(f"        {parse.format(column)} AS {column}" for _, column, parse in _PROPERTIES)
_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for _, column, _ in _PROPERTIES)

_SNAPSHOTS = f"""
{_HERO_MESSAGES},
message_sets AS (
    SELECT m.game, m.name, m.eventTime, m.partition, m."offset",
{_SET_BY_MESSAGE}
    FROM hero_messages m LEFT JOIN hero_pairs p ON p.partition = m.partition AND p."offset" = m."offset"
    GROUP BY m.game, m.name, m.eventTime, m.partition, m."offset"
),
filled AS (
    SELECT game, name, eventTime, partition, "offset",
{_FILLED}
    FROM message_sets
    WINDOW hero_order AS (PARTITION BY game, name ORDER BY eventTime, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
typed AS (
    SELECT game, name,
{_TYPED},
        eventTime, partition, "offset"
    FROM filled
),
snapshots AS (
    SELECT * FROM typed WHERE {_COMPLETE}
),
gains AS (
    SELECT game, name,
           health - coalesce(lag(health) OVER (PARTITION BY game, name ORDER BY eventTime, partition, "offset"), -1)
               AS hpChange,
           eventTime, partition, "offset"
    FROM snapshots
    QUALIFY hpChange > 0
)"""

_UNIFY = "'DOTA_HERO_' || upper(array_to_string(list_slice(string_split({0}, '_'), 4, len(string_split({0}, '_'))), ''))"

COMBAT_DECODE = f"""WITH {_COMBAT_EVENTS}
SELECT game, combatType, attacker, target, value, combatTime, partition, "offset" FROM combat_events"""

DAMAGE_EVENTS = f"""WITH {_COMBAT_EVENTS}
SELECT game, combatType, attacker, target, value, combatTime FROM combat_events WHERE combatType = 'damage'"""

HERO_DAMAGE_EVENTS = f"""WITH {_COMBAT_EVENTS}
SELECT game, combatType, attacker, target, value, combatTime, partition, "offset" FROM hero_damage"""

DAMAGE_SLIDING_WINDOW = f"""WITH {_COMBAT_EVENTS},
placed AS (
    SELECT date_trunc('minute', combatTime) - to_minutes(k) AS window_start, attacker, game, value, combatTime
    FROM hero_damage, range(0, 5) AS r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, attacker, game,
       sum(value) AS damageTotal, max(combatTime) AS eventTime
FROM placed
GROUP BY window_start, attacker, game"""

DAMAGE_TUMBLING_WINDOW = f"""WITH {_COMBAT_EVENTS}
SELECT date_trunc('hour', combatTime) AS window_start, date_trunc('hour', combatTime) + INTERVAL 1 HOUR AS window_end,
       attacker, sum(value) AS damageTotal
FROM hero_damage
GROUP BY 1, 2, attacker"""

HERO_DECODE = f"""WITH {_HERO_MESSAGES}
SELECT action, game, name, eventTime, partition, "offset" FROM hero_messages"""

HERO_PROPERTY_CHANGES = f"""WITH {_HERO_MESSAGES}
SELECT partition, "offset", pair_index, game, name, action, property, value, eventTime FROM hero_pairs"""

HERO_SNAPSHOTS = f"""WITH {_SNAPSHOTS}
SELECT * FROM snapshots"""

HEALTH_GAINS = f"""WITH {_SNAPSHOTS}
SELECT * FROM gains"""

HERO_BASIC_ATTRIBUTES = f"""WITH {_SNAPSHOTS}
SELECT game, name, level, health, xp, eventTime FROM snapshots"""

TEAM_SELECTION = f"""WITH {_SNAPSHOTS}
SELECT game, name, strength, agility, intellect, eventTime FROM snapshots WHERE teamNumber = 2"""

PLAYER_SELECTION = f"""WITH {_SNAPSHOTS}
SELECT game, name, id, level, xp, health, lifeState, cellX, cellY, vecX, vecY, teamNumber, damageMin, damageMax,
       strength, agility, intellect, eventTime
FROM snapshots WHERE id = 0"""

HERO_WORLD_POSITION = f"""WITH {_SNAPSHOTS}
SELECT game, name,
       CAST(CAST(CAST(cellX AS DOUBLE) * 128 AS FLOAT) + vecX AS FLOAT) AS worldX,
       CAST(CAST(CAST(CAST(cellY AS DOUBLE) * -128 AS FLOAT) - vecY AS FLOAT) + CAST(32768 AS FLOAT) AS FLOAT) AS worldY,
       eventTime
FROM snapshots"""

TEAM_TOTAL_LEVEL = f"""WITH {_SNAPSHOTS},
member_levels AS (
    SELECT game, teamNumber, name, level, eventTime, partition, "offset",
           lag(level) OVER (PARTITION BY game, teamNumber, name ORDER BY eventTime, partition, "offset") AS previous
    FROM snapshots
),
team_sums AS (
    SELECT *, sum(level - coalesce(previous, 0)) OVER (
               PARTITION BY game, teamNumber ORDER BY eventTime, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM member_levels
)
SELECT game, teamNumber, CAST(total AS INTEGER) AS totalLevel, eventTime, partition, "offset"
FROM team_sums
WHERE previous IS NULL OR level <> previous"""

PRIMARY_ATTRIBUTE = f"""WITH RECURSIVE {_SNAPSHOTS},
ordered AS (
    SELECT game, name, strength, agility, intellect, eventTime, partition, "offset",
           row_number() OVER (PARTITION BY game, name ORDER BY eventTime, partition, "offset") AS rn
    FROM snapshots
),
fold(game, name, rn, record, attribute) AS (
    SELECT DISTINCT game, name, 0::BIGINT, 0.0::DOUBLE, NULL::VARCHAR FROM ordered
    UNION ALL
    SELECT o.game, o.name, o.rn,
           CASE WHEN o.strength > f.record THEN o.strength WHEN o.agility > f.record THEN o.agility
                WHEN o.intellect > f.record THEN o.intellect ELSE f.record END,
           CASE WHEN o.strength > f.record THEN 'strength' WHEN o.agility > f.record THEN 'agility'
                WHEN o.intellect > f.record THEN 'intellect' END
    FROM fold f JOIN ordered o ON o.game = f.game AND o.name = f.name AND o.rn = f.rn + 1
)
SELECT o.game, o.name, f.attribute, CAST(f.record AS FLOAT) AS value, o.eventTime, o.partition, o."offset"
FROM fold f JOIN ordered o ON o.game = f.game AND o.name = f.name AND o.rn = f.rn
WHERE f.attribute IS NOT NULL"""

HERO_NAME_NORMALIZE = f"""WITH {_HERO_MESSAGES}, {_COMBAT_EVENTS.strip()},
names AS (SELECT name AS raw_name FROM hero_messages UNION SELECT attacker FROM hero_damage)
SELECT raw_name, {_UNIFY.format("raw_name")} AS unified_name FROM names"""

_PAIRS = f"""
pairs AS (
    SELECT h.game, {_UNIFY.format("h.attacker")} AS attackerName, h.attacker, h.combatTime, h.value, g.hpChange,
           g.eventTime AS updateTime, h.partition AS hit_partition, h."offset" AS hit_offset,
           g.partition AS gain_partition, g."offset" AS gain_offset
    FROM hero_damage h JOIN gains g
      ON g.game = h.game AND {_UNIFY.format("g.name")} = {_UNIFY.format("h.attacker")}
     AND g.eventTime <= h.combatTime AND h.combatTime <= g.eventTime + INTERVAL 5 MINUTE
)"""

DAMAGE_GAIN_INTERVAL_JOIN = f"""WITH {_SNAPSHOTS}, {_COMBAT_EVENTS.strip()}, {_PAIRS.strip()}
SELECT * FROM pairs"""

ATTACK_EFFICIENCY = f"""WITH {_SNAPSHOTS}, {_COMBAT_EVENTS.strip()}, {_PAIRS.strip()}
SELECT game, attackerName, value / sum(hpChange) AS attackEfficiency, combatTime AS eventTime
FROM pairs
GROUP BY attackerName, game, combatTime, value"""

RESULT_ROUNDTRIP = ATTACK_EFFICIENCY

MATCH_HERO_SUMMARY = f"""WITH {_SNAPSHOTS}, {_COMBAT_EVENTS.strip()},
final AS (
    SELECT game, name, arg_max(level, (eventTime, partition, "offset")) AS final_level,
           arg_max(xp, (eventTime, partition, "offset")) AS final_xp
    FROM snapshots GROUP BY game, name
),
gain_counts AS (SELECT game, name, count(*) AS gains FROM gains GROUP BY game, name),
dealt AS (
    SELECT game, {_UNIFY.format("attacker")} AS unified_name, sum(value) AS damage_total
    FROM hero_damage GROUP BY 1, 2
)
SELECT f.game, f.name, {_UNIFY.format("f.name")} AS unified_name, f.final_level, f.final_xp,
       coalesce(c.gains, 0) AS gains, coalesce(d.damage_total, 0.0) AS damage_total
FROM final f
LEFT JOIN gain_counts c ON c.game = f.game AND c.name = f.name
LEFT JOIN dealt d ON d.game = f.game AND d.unified_name = {_UNIFY.format("f.name")}"""

FEED_QUALITY_REPORT = f"""WITH {_HERO_MESSAGES}, {_COMBAT_EVENTS.strip()},
flagged AS (
    SELECT f.topic, f.value IS NULL AS is_null, m."offset" IS NULL AS invalid
    FROM hero_feed f LEFT JOIN hero_messages m ON m.partition = f.partition AND m."offset" = f."offset"
    UNION ALL
    SELECT f.topic, f.value IS NULL, c."offset" IS NULL
    FROM combat_feed f LEFT JOIN combat_events c ON c.partition = f.partition AND c."offset" = f."offset"
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE is_null) AS null_values,
       count(*) FILTER (WHERE invalid) AS invalid, count(*) FILTER (WHERE NOT invalid) AS valid
FROM flagged GROUP BY topic"""

_RECORD_LATENCY = """
record_latency AS (
    SELECT partition, "offset", timestamp AS writeTime,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(decode(value), '$.eventTime') AS TIMESTAMPTZ) END AS eventTime
    FROM result_feed
)"""

OUTPUT_RECORD_LATENCY = f"""WITH {_RECORD_LATENCY.strip()}
SELECT partition, "offset", writeTime, eventTime, epoch_ms(writeTime) - epoch_ms(eventTime) AS diff
FROM record_latency"""

LATENCY_SUMMARY = f"""WITH {_RECORD_LATENCY.strip()},
diffs AS (SELECT epoch_ms(writeTime) - epoch_ms(eventTime) AS diff FROM record_latency WHERE eventTime IS NOT NULL)
SELECT min(diff) AS latency_min, avg(diff) AS latency_avg, quantile_disc(diff, 0.95) AS latency_95,
       quantile_disc(diff, 0.99) AS latency_99, max(diff) AS latency_max, count(diff) AS num_records
FROM diffs"""

BATCH_INPUT_SERIES = """WITH progress AS (SELECT DISTINCT * FROM query_events WHERE event = 'progress')
SELECT run_id, query_id, batch_id, event_time, num_input_rows FROM progress"""

THROUGHPUT_SUMMARY = """WITH started AS (
    SELECT run_id, arg_min(query_id, event_time) AS query_id, arg_min(query_name, event_time) AS query_name,
           min(event_time) AS start_time
    FROM query_events WHERE event = 'started' GROUP BY run_id
),
ended AS (SELECT run_id, max(event_time) AS end_time FROM query_events WHERE event = 'terminated' GROUP BY run_id),
progress AS (SELECT DISTINCT * FROM query_events WHERE event = 'progress'),
batches AS (SELECT run_id, count(*) AS batches, sum(num_input_rows) AS input_rows FROM progress GROUP BY run_id),
runs AS (
    SELECT s.query_id, s.run_id, s.query_name, s.start_time, e.end_time,
           coalesce(b.batches, 0) AS batches, coalesce(b.input_rows, 0)::BIGINT AS input_rows,
           epoch_ms(e.end_time) - epoch_ms(s.start_time) AS elapsed
    FROM started s LEFT JOIN ended e USING (run_id) LEFT JOIN batches b USING (run_id)
)
SELECT query_id, run_id, query_name, start_time, end_time, batches, input_rows,
       CASE WHEN elapsed > 0 THEN (input_rows * 1000) // elapsed END AS rows_per_second
FROM runs"""
