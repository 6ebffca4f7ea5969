"""Output topics and written tables.

Results leave a job as output records: one JSON object per row in
``value``, with the write time in ``timestamp``, as on a Kafka topic.  The
same records go to Kafka or to a folder of parquet files with those
columns; reading them back and parsing the JSON recovers the typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 with milliseconds and zone, e.g. 2026-05-02T07:09:19.041Z.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def as_output_records(rows: DataFrame) -> DataFrame:
    """Each row as one JSON value, stamped with its write time."""
    return rows.select(
        F.to_json(F.struct(*[F.col(c) for c in rows.columns]), JSON_OPTIONS).alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def write_output(rows: DataFrame, folder: str) -> None:
    """Append rows as output records to a folder."""
    as_output_records(rows).write.mode("append").parquet(folder)


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options to write records to one topic; ``extra`` holds further producer options."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **extra}


def write_output_kafka(rows: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Append rows as output records to a Kafka topic; needs the Kafka connector."""
    options = kafka_sink_options(bootstrap_servers, topic, **extra)
    as_output_records(rows).select("value").write.format("kafka").options(**options).save()


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("value string, timestamp timestamp").parquet(folder)


def parse_output(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The typed rows carried by output records; unparseable values give no row."""
    parsed = records.select(F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS).alias("_row"))
    return parsed.filter(F.col("_row").isNotNull()).select(*[F.col(f"_row.{f.name}").alias(f.name) for f in schema])


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as a parquet table and read it back, cutting the lineage there."""
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
