"""Decoding of the hero change log and the combat log.

Every field and check is a native column expression on the record text;
only full property lists are split into an array.  Records that cannot be decoded
never stop a job: they are set aside with their partition, offset, time
and raw text, and the rest flows on.

Hero record: ``initialize/<game>/<entity>/<prop>/<value>/<prop>/<value>...``
(the full list at spawn) or ``<action>/<game>/<entity>/<prop>/<value>``
(one change).  Combat record: ``<game>/<type>/<attacker>/<target>/<value>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import (
    is_plain_decimal,
    is_plain_int,
    message_text,
    token_at,
    token_count,
    without_trailing_separators,
)
from matchlens.schemas import TRACKED_PROPERTIES

INITIALIZE = "initialize"


def _lines(feed: DataFrame) -> DataFrame:
    """Record text, the line without trailing slashes and its token count.

    They are produced by a one-row ``inline`` so that each is computed once
    per record: a filter on them cannot be pushed below the generator,
    where it would repeat the text conversion in every condition.
    """
    text = message_text(F.col("value"))
    line = without_trailing_separators(text)
    fields = F.struct(text.alias("text"), line.alias("line"), token_count(line).alias("n_tokens"))
    return feed.select("topic", "partition", "offset", "timestamp", F.inline(F.array(fields)))


def _token(index: int) -> Column:
    return token_at(F.col("line"), F.col("n_tokens"), index)


def _hero_valid() -> Column:
    n = F.col("n_tokens")
    return F.coalesce(
        F.col("text").isNotNull()
        & (n >= 3)
        & is_plain_int(_token(1))
        & ((_token(0) == INITIALIZE) | (n >= 5)),
        F.lit(False),
    )


def hero_messages(feed: DataFrame) -> DataFrame:
    """Valid hero records with their line kept for property extraction."""
    return (
        _lines(feed)
        .filter(_hero_valid())
        .select(
            _token(0).alias("action"),
            _token(1).try_cast("int").alias("game"),
            _token(2).alias("name"),
            F.col("timestamp").alias("eventTime"),
            "partition",
            "offset",
            "line",
            "n_tokens",
        )
    )


def decode_hero(feed: DataFrame) -> DataFrame:
    """Valid hero records: action, game, name, eventTime, partition, offset."""
    return hero_messages(feed).select("action", "game", "name", "eventTime", "partition", "offset")


def hero_rejects(feed: DataFrame) -> DataFrame:
    """Hero records that cannot be decoded, with their raw text."""
    return _lines(feed).filter(~_hero_valid()).select("partition", "offset", "timestamp", F.col("text").alias("value"))


# One property/value pair of a full list; consecutive matches stay aligned
# on pairs, and an unpaired last token never matches.
PAIR_PATTERN = r"([^/]*)/([^/]*)(?:/|$)"


def _pair_text() -> Column:
    """The line after its first three tokens."""
    return F.expr("substring(line, length(substring_index(line, '/', 3)) + 2)")


def _listed_pairs(messages: DataFrame) -> DataFrame:
    """Adds the property names and values of full lists (null for single changes)."""
    initialize = F.col("action") == INITIALIZE
    text = _pair_text()
    return messages.select(
        "*",
        F.when(initialize, F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 1)).alias("_keys"),
        F.when(initialize, F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 2)).alias("_values"),
    )


def hero_property_changes(feed: DataFrame) -> DataFrame:
    """One row per property/value pair of each valid hero message, verbatim."""
    listed = _listed_pairs(hero_messages(feed))
    pairs = F.when(
        F.col("action") == INITIALIZE, F.arrays_zip(F.col("_keys").alias("property"), F.col("_values").alias("value"))
    ).otherwise(F.array(F.struct(_token(3).alias("property"), _token(4).alias("value"))))
    return listed.select(
        "partition", "offset", "game", "name", "action", "eventTime", F.posexplode(pairs).alias("pair_index", "pair")
    ).select(
        "partition",
        "offset",
        "pair_index",
        "game",
        "name",
        "action",
        F.col("pair.property").alias("property"),
        F.col("pair.value").alias("value"),
        "eventTime",
    )


def _property_value(prop: str) -> str:
    """SQL for the text a message sets a property to, or null.

    Full lists are searched from the end of their reversed name array, so
    the last pair naming the property wins.
    """
    from_end = f"array_position(_rkeys, '{prop}')"
    return (
        f"CASE WHEN action = '{INITIALIZE}' "
        f"THEN CASE WHEN {from_end} > 0 THEN get(_values, size(_values) - {from_end}) END "
        f"ELSE CASE WHEN _t3 = '{prop}' THEN _t4 END END"
    )


def state_changes(messages: DataFrame, *kept: str) -> DataFrame:
    """Per valid message, the text each tracked property is set to, else null.

    A property set twice in one message takes its last value.  Single
    changes read tokens 3 and 4 directly; full lists are matched pair by
    pair with native regular expressions, without exploding the message.
    ``kept`` names further columns of the messages to keep.
    """
    listed = _listed_pairs(messages).select(
        "*", F.reverse("_keys").alias("_rkeys"), _token(3).alias("_t3"), _token(4).alias("_t4")
    )
    columns = [F.expr(_property_value(prop)).alias(column) for prop, column, _ in TRACKED_PROPERTIES]
    return listed.select("game", "name", "eventTime", "partition", "offset", *kept, *columns)


def hero_state_changes(feed: DataFrame) -> DataFrame:
    """The property texts set by each valid record of the hero topic."""
    return state_changes(hero_messages(feed))


def _combat_valid() -> Column:
    return F.coalesce(
        F.col("text").isNotNull()
        & (F.col("n_tokens") >= 5)
        & is_plain_int(_token(0))
        & is_plain_decimal(_token(4)),
        F.lit(False),
    )


def decode_combat(feed: DataFrame) -> DataFrame:
    """Valid combat records as typed events; tokens after the fifth are ignored."""
    return (
        _lines(feed)
        .filter(_combat_valid())
        .select(
            _token(0).try_cast("int").alias("game"),
            _token(1).alias("combatType"),
            _token(2).alias("attacker"),
            _token(3).alias("target"),
            _token(4).try_cast("double").alias("value"),
            F.col("timestamp").alias("combatTime"),
            "partition",
            "offset",
        )
    )


def combat_rejects(feed: DataFrame) -> DataFrame:
    """Combat records that cannot be decoded, with their raw text."""
    return _lines(feed).filter(~_combat_valid()).select("partition", "offset", "timestamp", F.col("text").alias("value"))


def hero_record_valid(feed: DataFrame) -> DataFrame:
    """Every hero record with a ``valid`` flag, for quality counts."""
    return _lines(feed).select("topic", "text", _hero_valid().alias("valid"))


def combat_record_valid(feed: DataFrame) -> DataFrame:
    """Every combat record with a ``valid`` flag, for quality counts."""
    return _lines(feed).select("topic", "text", _combat_valid().alias("valid"))
