"""Stream measurements: end-to-end latency of output records and run throughput.

Latency is read from output records: each holds a JSON value with the
``eventTime`` of the result it carries, and the record timestamp is when
it was written.  Throughput is read from stored streaming query events
(started, progress, terminated), one run at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import is_json_object, message_text

# Rank error of the approximate percentiles, as a fraction of the count.
PERCENTILE_ACCURACY = 10_000

STARTED = "started"
PROGRESS = "progress"
TERMINATED = "terminated"


# A date and a time, with an optional fraction and zone; nothing shorter counts.
FULL_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?$"


def full_time(stated: Column) -> Column:
    """The timestamp that a text states in full, else null."""
    return F.when(stated.rlike(FULL_TIME), stated.try_cast("timestamp"))


def stated_event_time(value: Column) -> Column:
    """The ``eventTime`` string of a JSON object value, parsed; null when absent or not a full timestamp."""
    text = message_text(value)
    return F.when(is_json_object(text), full_time(F.get_json_object(text, "$.eventTime")))


def output_record_latency(records: DataFrame) -> DataFrame:
    """Per output record: write time, event time and their difference in whole milliseconds."""
    event_time = stated_event_time(F.col("value"))
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("writeTime"),
        event_time.alias("eventTime"),
        (F.unix_millis(F.col("timestamp")) - F.unix_millis(event_time)).alias("diff"),
    )


def latency_summary(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row of latency statistics over the records with a known event time.

    Min, max and mean are exact; the 95th and 99th percentiles come from a
    mergeable sketch, so the summary needs no global sort.
    """
    diffs = output_record_latency(records).filter(F.col("diff").isNotNull())
    return diffs.agg(
        F.min("diff").alias("latency_min"),
        F.avg("diff").alias("latency_avg"),
        F.percentile_approx("diff", 0.95, accuracy).alias("latency_95"),
        F.percentile_approx("diff", 0.99, accuracy).alias("latency_99"),
        F.max("diff").alias("latency_max"),
        F.count("diff").alias("num_records"),
    )


def batch_input_series(events: DataFrame) -> DataFrame:
    """Rows read by every micro-batch of every run; repeated identical events count once."""
    return (
        events.filter(F.col("event") == PROGRESS)
        .distinct()
        .select("run_id", "query_id", "batch_id", "event_time", "num_input_rows")
    )


def throughput_summary(events: DataFrame) -> DataFrame:
    """Per run: start and end, batches, input rows and rows per second.

    Rows per second is input rows * 1000 over elapsed epoch milliseconds,
    in integer division; it is null for a run with no end or no elapsed time.
    """
    started = (
        events.filter(F.col("event") == STARTED)
        .groupBy("run_id")
        .agg(
            F.min_by("query_id", "event_time").alias("query_id"),
            F.min_by("query_name", "event_time").alias("query_name"),
            F.min("event_time").alias("start_time"),
        )
    )
    ended = events.filter(F.col("event") == TERMINATED).groupBy("run_id").agg(F.max("event_time").alias("end_time"))
    batches = (
        events.filter(F.col("event") == PROGRESS)
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("num_input_rows").alias("input_rows"))
    )
    runs = started.join(ended, on="run_id", how="left").join(batches, on="run_id", how="left")
    totals = runs.select(
        "query_id",
        "run_id",
        "query_name",
        "start_time",
        "end_time",
        F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches"),
        F.coalesce(F.col("input_rows"), F.lit(0)).cast("long").alias("input_rows"),
        (F.unix_millis(F.col("end_time")) - F.unix_millis(F.col("start_time"))).alias("_elapsed"),
    )
    return totals.select(
        *totals.columns[:-1],
        F.when(F.col("_elapsed") > 0, F.expr("input_rows * 1000 div _elapsed")).alias("rows_per_second"),
    )
