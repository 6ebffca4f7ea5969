"""Session settings and the shared folder for tables, outputs and checkpoints.

Jobs write intermediate tables, stream checkpoints and output topics under
the folder the cluster names in ``spark.checkpoint.dir``.  It is read from
the running session.  Only a local session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because
a machine-local folder is not shared between executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session needs for these jobs: UTC event times, adaptive
# execution for skew and partition sizing, RocksDB for streaming state, and
# no per-call Python call-site capture while building large plans.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A match's events are summed up in each task before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Those that jobs apply to a session they are given.
JOB_SETTINGS = [
    "spark.sql.session.timeZone",
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
]

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app: str = "matchlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for name in JOB_SETTINGS:
        spark.conf.set(name, RECOMMENDED_CONF[name])


def allow_tasks(spark: SparkSession, tasks: int) -> None:
    """Let shuffles of tables start with at least so many partitions.

    Adaptive execution joins small partitions again, so only large shuffles
    get more tasks.  The number is never lowered, as a job's result may be
    computed long after the call.  Streams keep their own number.
    """
    now = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if tasks > int(now):
        spark.conf.set(INITIAL_PARTITIONS, tasks)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="matchlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return "/".join([shared_root(spark), "matchlens", *parts, uuid.uuid4().hex])
