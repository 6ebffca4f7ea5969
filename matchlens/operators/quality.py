"""Record counts per input topic: all, null values, undecodable, decodable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.decode import combat_record_valid, hero_record_valid


def feed_quality(hero_feed: DataFrame, combat_feed: DataFrame) -> DataFrame:
    """One row per topic; each feed is checked by its own decoding rule."""
    flagged = hero_record_valid(hero_feed).unionByName(combat_record_valid(combat_feed))
    counts = flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("text").isNull()).alias("null_values"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )
    return counts.select("topic", "records", "null_values", "invalid", (F.col("records") - F.col("invalid")).alias("valid"))
