"""Message topics as tables and as streams.

A topic is read either from Kafka or from files holding Kafka's record
columns (``key, value, topic, partition, offset, timestamp,
timestampType``).  Both give the same DataFrame shape, so every operator
runs unchanged on a bounded table or on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.schemas import RECORD_SCHEMA

HERO_TOPIC = "hero"
COMBAT_TOPIC = "combatlog"
OUTPUT_TOPIC = "output"


def table_path(folder: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic exported to parquet files, read with the record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of topic records in a folder, read as a stream, oldest files first.

    With ``name`` only the topic's own tables in a folder of tables are read,
    those called ``<name>*.parquet``, each a single file or a folder of files.
    Without a file limit every file present goes into the first micro-batch;
    files added later arrive in later ones.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(folder)  # fails at once if there is no such folder
    return reader.parquet(table_path(folder, f"{name}*")) if name else records


def kafka_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options to subscribe to a topic from its earliest offsets.

    ``failOnDataLoss`` is off so that a topic whose old segments were
    deleted keeps streaming from what remains.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        **extra,
    }


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **extra: str) -> DataFrame:
    """A Kafka topic as a stream; needs the Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **extra)).load()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **extra: str) -> DataFrame:
    """All records of a Kafka topic as a bounded table."""
    options = kafka_options(bootstrap_servers, topic, **extra)
    options["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**options).load()
