"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, folder) and works on all that the stage
before it kept.  Its result is written as a table and read again, so a lost
executor costs one stage at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier
from matchlens.llm.jobs import quality_weights, table
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out what the quality classifier rejects."""
    judged = quality_classifier.with_quality(docs, quality_weights(spark, docs, folder))
    return judged.filter("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: of the smallest id, and of a fixed choice among rows of that id.

    Rows are told apart by all their columns, so ids may repeat: of equal
    rows one stays, and a different text is not dropped for sharing its id
    with a copy.  Rows without any word are nobody's duplicates; all stay.
    """
    named = docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))
    groups = near_duplicates.near_duplicate_groups(named, "_row")
    listed = groups.filter("n_shingles > 0").groupBy("_row").agg(F.count("*").alias("times"), F.first("component_id").alias("first"))
    # Few rows are copies, and fewer are equal to another in every column.
    copies = listed.filter("times > 1 OR _row <> first").selectExpr("_row", "_row = first AS stays").checkpoint()
    single = named.join(copies, "_row", "left_anti").select(docs.columns)
    repeated = copies.filter("stays")
    if repeated.isEmpty():
        return single
    return single.union(named.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a passage of a benchmark item."""
    found = decontamination.with_benchmark_overlap(docs, table(spark, folder, "benchmark"))
    return found.filter(F.size("overlap.spans") == 0).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts; every document stays."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_folder(spark, "corpus"))
    return docs
