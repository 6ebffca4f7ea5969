"""Quality rules: exact text statistics and an n-gram likelihood ratio against trusted texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.texts import NOT_SPACE, Words, blocks, mix, small_batches, text_udf, windows

BUCKETS = 1 << 16
NGRAM_BYTES = 4

# Mean log ratio per n-gram below which a text is unlike the trusted texts.
THRESHOLD = -0.25

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BLANK = " \t\n\r\v\f"

STATISTICS = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
)


def repeated_window_words(words: Words, size: int = 5) -> np.ndarray:
    """Per text, the words that lie in a run of ``size`` words found twice or more in that text."""
    owner = words.text_of_word()
    codes = windows(words.codes, size)
    inside = owner[: len(codes)] == owner[size - 1 :] if len(codes) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    own = mix(codes[at] + mix(owner[at].astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + size, -1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=len(words.first) - 1)


def text_statistics(block: list[bytes]) -> list[dict]:
    words = Words(block, NOT_SPACE)
    in_words = np.concatenate([[0], np.cumsum(NOT_SPACE[words.data] & ((words.data & 0xC0) != 0x80))])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": np.diff(in_words[words.offsets]),
        "n_symbols": np.diff(symbols[words.offsets]),
        "n_repeat_words": repeated_window_words(words),
    }
    rows = [dict(zip(counts, values)) for values in zip(*[c.tolist() for c in counts.values()])]
    for row, text in zip(rows, block):
        lines = [line for line in text.split(b"\n") if line.strip()]
        row["n_dup_lines"] = len(lines) - len(set(lines))
    return rows


def with_text_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Each row with a struct of exact counts over its whole text; null counts as empty."""
    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_udf(lambda: text_statistics, STATISTICS)(F.col(text)))


def _ngrams(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of a block's bytes, and where each text's begin and end."""
    data = np.frombuffer(b"".join(block) + b"\0" * NGRAM_BYTES, np.uint8).astype(np.uint32)
    grams = sum(data[k : len(data) - NGRAM_BYTES + k] << np.uint32(8 * k) for k in range(NGRAM_BYTES))
    ends = np.cumsum([len(t) for t in block])
    starts = np.concatenate([[0], ends[:-1]])
    return (grams * np.uint32(2654435761)) >> np.uint32(16), starts, np.maximum(starts, ends - NGRAM_BYTES + 1)


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text") -> np.ndarray:
    """Per hashed n-gram, its log frequency in trusted texts less that in all texts.

    Both are smoothed multinomials over ``BUCKETS`` hashes, counted over
    every row.  What reaches the driver is two counts per bucket.  A ratio
    is 0 throughout when there are no trusted texts.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, chosen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            flags, row = batch.column(1).to_numpy(zero_copy_only=False), 0
            for block in blocks(batch.column(0)):
                grams, starts, ends = _ngrams(block)
                every += np.bincount(grams, minlength=BUCKETS)
                for start, end, flag in zip(starts, ends, flags[row : row + len(block)]):
                    if flag:
                        chosen += np.bincount(grams[start:end], minlength=BUCKETS)
                row += len(block)
        yield pa.record_batch({"bucket": np.arange(BUCKETS, dtype=np.int32), "every": every, "chosen": chosen})

    rows = (
        docs.select(F.col(text).cast("string"), F.coalesce(trusted, F.lit(False)))
        .mapInArrow(count, "bucket int, every long, chosen long")
        .groupBy("bucket")
        .agg(F.sum("every").alias("every"), F.sum("chosen").alias("chosen"))
        .toPandas()
    )
    every, chosen = np.zeros(BUCKETS), np.zeros(BUCKETS)
    every[rows.bucket], chosen[rows.bucket] = rows.every, rows.chosen
    if not chosen.any():
        return np.zeros(BUCKETS, np.float32)
    general = (every + 1) / (every.sum() + BUCKETS)
    # Smoothed towards the whole corpus, so that rare n-grams say little.
    target = (chosen + 100_000 * general) / (chosen.sum() + 100_000)
    return np.log(target / general).astype(np.float32)


def with_log_ratio(docs: DataFrame, ratios: np.ndarray, text: str = "text", name: str = "log_ratio") -> DataFrame:
    """Each row with the mean log ratio of its n-grams; 0 for a text without any."""

    def score(block: list[bytes]) -> list[float]:
        grams, starts, ends = _ngrams(block)
        sums = np.concatenate([[0], np.cumsum(ratios[grams], dtype=np.float64)])
        return ((sums[ends] - sums[starts]) / np.maximum(1, ends - starts)).tolist()

    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_udf(lambda: score, T.DoubleType())(F.col(text)))
