"""Column expressions for slash-separated message text.

Every check here is a native Spark expression, so decoding stays inside
whole-stage code generation.  Single tokens are cut with
``substring_index`` rather than by splitting the line into an array, which
keeps per-record work small on long lines.  Patterns are anchored with
``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INT = r"^-?[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

SEPARATOR = "/"


def message_text(value: Column) -> Column:
    """Record bytes read as UTF-8 text; null stays null."""
    return value.cast("string")


def without_trailing_separators(text: Column) -> Column:
    return F.rtrim(text, F.lit(SEPARATOR))


def token_count(line: Column) -> Column:
    """Number of '/'-separated tokens of a line, empty tokens included."""
    return F.length(line) - F.length(F.replace(line, F.lit(SEPARATOR), F.lit(""))) + 1


def token_at(line: Column, count: Column, index: int) -> Column:
    """Zero-based token of a line with ``count`` tokens, or null past the end."""
    return F.when(count > index, F.substring_index(F.substring_index(line, SEPARATOR, index + 1), SEPARATOR, -1))


def is_plain_int(text: Column) -> Column:
    """True when text is an optional '-' and digits that fit a 32-bit int."""
    return F.coalesce(text.rlike(PLAIN_INT) & text.try_cast("int").isNotNull(), F.lit(False))


def is_plain_decimal(text: Column) -> Column:
    """True when text is an optional '-', digits and an optional fraction."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def plain_int(text: Column) -> Column:
    """The 32-bit integer a plain decimal text states, else null."""
    return F.when(is_plain_int(text), text.try_cast("int"))


def plain_float(text: Column) -> Column:
    """A plain decimal text rounded to the nearest 32-bit float, else null."""
    return F.when(is_plain_decimal(text), text.try_cast("float"))


def plain_double(text: Column) -> Column:
    """A plain decimal text as a double, else null."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def _sql_pattern(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def plain_int_sql(column: str) -> str:
    """SQL form of ``plain_int`` for a named column."""
    return (
        f"CASE WHEN `{column}` RLIKE {_sql_pattern(PLAIN_INT)} AND try_cast(`{column}` AS INT) IS NOT NULL "
        f"THEN try_cast(`{column}` AS INT) END"
    )


def plain_float_sql(column: str) -> str:
    """SQL form of ``plain_float`` for a named column."""
    return f"CASE WHEN `{column}` RLIKE {_sql_pattern(PLAIN_DECIMAL)} THEN try_cast(`{column}` AS FLOAT) END"


def f32(value: Column) -> Column:
    """Round to the nearest 32-bit float, as float arithmetic does after each step."""
    return value.cast("float")


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, with nothing but white space around it.

    The text is read once as the only element of a list and once as a
    member of an object: text that leaves its place in the one breaks the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"text":'), text, F.lit(',"end":1}')), "$.end") == "1"
    return F.coalesce(text.rlike(r"(?s)^\s*\{.*\}\s*$") & alone & closed, F.lit(False))
