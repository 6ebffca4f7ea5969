"""Corpus jobs of (spark, folder): each applies one operator to a whole table.

The folder holds ``documents``, ``benchmark``, ``labels`` and
``conversations`` as parquet.  A job returns compact rows (counts and
digests) that can be compared between runs; the operators themselves return
the texts, spans and pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import (
    chat,
    conversation_repair,
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_text,
    tokens,
    warc,
    whitening,
)
from matchlens.session import run_folder

# Labelled documents that a classifier learns from, at most.
LABELLED_ROWS = 20_000

TRUSTED = "coalesce(quality = 1 AND toxic = 0, false)"
BAD = ["toxic = 1", "quality = 0"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.expr("crc32(cast(doc_id AS string)) % 4 = 2")
    prototypes = language.language_prototypes(docs.filter(~held_out))
    return language.with_language(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each token length, and what any context limit keeps."""
    return tokens.length_histogram(tokens.with_token_counts(table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_weights(spark: SparkSession, docs: DataFrame, folder: str) -> list[quality_classifier.Weights]:
    """A quality classifier learned from a bounded sample of the labelled documents."""
    sample = quality_classifier.labelled_sample(docs, table(spark, folder, "labels"), "doc_id", LABELLED_ROWS)
    return quality_classifier.learn_weights(sample, *map(F.expr, BAD))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality verdict, from its own text and its site's record."""
    docs = table(spark, folder, "documents")
    judged = quality_classifier.with_quality(docs, quality_weights(spark, docs, folder))
    return judged.select("doc_id", "source", "lang", "evidence", "site_shift", "bad_odds", "kept")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether rules and trusted texts let it stay."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels")
    chosen = labels.filter(TRUSTED).dropna(subset=["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    flagged = docs.join(F.broadcast(chosen.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left")
    ratios = quality_rules.log_ratios(flagged, F.col("trusted"))
    judged = quality_rules.with_log_ratio(quality_rules.with_text_statistics(docs), ratios)
    failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    return judged.select("doc_id", "statistics.*", "log_ratio").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{failed} AS base_failed",
        f"NOT ({failed}) AND log_ratio >= {quality_rules.THRESHOLD} AS kept",
        "log_ratio",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = decontamination.with_benchmark_overlap(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "overlap.n_words",
        decontamination.words_hit().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in every document."""
    found = personal_data.with_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]
    of_kinds = F.filter("personal_data", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(personal_data, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in base],
        F.sha2(personal_data.spans_text(of_kinds), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("personal_data")).alias("spans"),
    )


def conversation_report(messages: DataFrame) -> DataFrame:
    """Formatted conversations, as digests of what can be read back from them."""
    return chat.conversation_digests(chat.format_conversations(messages))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings that occur more than once are cut out."""
    found = repeated_text.without_repeated_text(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.octet_length("cut.kept").cast("long")
    removed = F.expr("aggregate(cut.removed, 0L, (n, r) -> n + r.end - r.start)")
    return found.select(
        "doc_id",
        (kept + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("cut.removed").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def conversation_repair_report(messages: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it."""
    return conversation_repair.repair_report(conversation_repair.repair_conversations(messages))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest components of every embedding, one row per component."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors)
    rows = whitening.with_whitened(vectors, fitted).select("vec_id", "whitening.*")
    error = F.lit(fitted.identity_error if fitted else None).cast("double")
    return rows.select("vec_id", "n", "deviation", F.inline("components")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", error.alias("identity_error")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a web archive, written and read back."""
    archives = run_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
