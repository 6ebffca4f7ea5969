"""Hero name unification.

Hero entities are named like ``CDOTA_Unit_Hero_AntiMage`` in the change log
and units like ``npc_dota_hero_anti_mage`` in the combat log.  Both map to
``DOTA_HERO_ANTIMAGE``: drop the first three '_' tokens, join the rest and
upper-case it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIFIED_PREFIX = "DOTA_HERO_"

# Combat units whose names begin with this are counted as heroes.
HERO_UNIT_PREFIX = "npc_dota_hero"


def unify_name(raw: Column) -> Column:
    """Unified hero name of a raw entity or unit name."""
    parts = F.split(raw, "_", -1)
    rest = F.slice(parts, 4, F.greatest(F.size(parts), F.lit(1)))
    return F.concat(F.lit(UNIFIED_PREFIX), F.upper(F.array_join(rest, "")))


def is_hero_unit(unit: Column) -> Column:
    """Case-sensitive prefix test; no '_' is required after the prefix."""
    return F.coalesce(unit.startswith(HERO_UNIT_PREFIX), F.lit(False))
