"""Column expressions: message text, hero names and point-set geometry."""
from matchlens.functions.names import is_hero_unit, unify_name
from matchlens.functions.text import (
    is_json_object,
    is_plain_decimal,
    is_plain_int,
    plain_double,
    plain_float,
    plain_int,
)

__all__ = [
    "is_hero_unit",
    "is_json_object",
    "is_plain_decimal",
    "is_plain_int",
    "plain_double",
    "plain_float",
    "plain_int",
    "unify_name",
]
