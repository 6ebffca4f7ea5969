"""A table of each hero's latest snapshot, kept by a stream.

A micro-batch only ever adds: it writes the heroes it changed to a folder of
its own, ``changes/batch=<id>``, which a replay of the batch replaces.  Now
and then the changes so far are merged into ``merged/upto=<id>``, which
counts only once a row in ``commits`` names it.  So a crash at any point
leaves every earlier write whole, and readers always see one consistent
state: the newest committed merge and the changes after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchlens.operators.heroes import latest_snapshots
from matchlens.schemas import SNAPSHOT_COLUMNS
from matchlens.streaming.jobs import BATCH_COLUMN, replace_batch

# Micro-batches between two merges.
MERGE_EVERY = 100


def _read(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _merged_up_to(spark: SparkSession, table: str) -> int:
    """The last micro-batch that a committed merge holds, or -1."""
    commits = _read(spark, f"{table}/commits")
    last = commits.agg({"upto": "max"}).first()[0] if commits is not None else None
    return -1 if last is None else last


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per hero: its latest snapshot in message order, whichever batch brought it."""
    merged = _merged_up_to(spark, table)
    changes = spark.read.parquet(f"{table}/changes").filter(f"{BATCH_COLUMN} > {merged}").select(*SNAPSHOT_COLUMNS)
    if merged >= 0:
        changes = changes.unionByName(spark.read.parquet(f"{table}/merged/upto={merged}"))
    return latest_snapshots(changes)


def add_batch(snapshots: DataFrame, table: str, batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Add one micro-batch of snapshots; adding a batch again changes nothing."""
    spark = snapshots.sparkSession
    replace_batch(latest_snapshots(snapshots), f"{table}/changes", batch_id)
    if (batch_id + 1) % merge_every == 0 and _merged_up_to(spark, table) < batch_id:
        current_state(spark, table).write.mode("overwrite").parquet(f"{table}/merged/upto={batch_id}")
        spark.range(1).selectExpr(f"{batch_id} AS upto").coalesce(1).write.mode("append").parquet(f"{table}/commits")
