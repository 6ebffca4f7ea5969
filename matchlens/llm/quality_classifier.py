"""A document quality classifier that shares evidence within sites and their sections.

Each document gets its own evidence (log-odds of being bad).  Kinds of bad
documents, such as toxic and careless ones, are learned apart, and a
document is bad if it is of any kind.  Sites and sections of sites get
posterior rates of bad documents, each shrunk towards the level above by its
number of documents.  A document's verdict is its own evidence shifted by
how its section differs from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.texts import LETTER_OR_DIGIT, Words, blocks, small_batches, text_udf, without
from matchlens.session import shared_root

BINS = 16

# Byte classes whose share of a text is a feature of its own, in BINS steps.
SHARES = {
    "upper case": np.array([0x41 <= b <= 0x5A for b in range(256)]),
    "symbols": np.isin(np.arange(256), list(b"#*$%&|<>")),
    "exclamation": np.isin(np.arange(256), list(b"!?")),
    "digits": np.array([0x30 <= b <= 0x39 for b in range(256)]),
    "white space": np.isin(np.arange(256), list(b" \t\r\n")),
}
# Added to every length, so that one letter of a short text is no large share.
SHORT_BYTES = 64

# Words count as repeated within passages of this many, since any long text
# comes back to its words.
PASSAGE_WORDS = 200

# A telling word multiplies the odds of a document by TELLING_ODDS; before any
# label is seen, one word in 10,000 is taken to be one.
TELLING_ODDS = 50.0
TELLING_WORDS = 1e-4

# Documents added to every step of a share, at the rate of bad ones in the steps
# around it.  A step that is one further away counts half as much.
PRIOR_DOCUMENTS = 2.0
AROUND = np.kron(np.eye(len(SHARES) + 1), 0.5 ** np.abs(np.subtract.outer(np.arange(BINS), np.arange(BINS))))

# Documents of a site, or of a section, that weigh as much as the level above.
SITE_STRENGTH = 200.0
SECTION_STRENGTH = 100.0

# Sections whose shifts are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


@dataclass
class Weights:
    """What tells one kind of bad documents from all others.

    ``odds`` are the log-odds of any document, ``steps`` those that each step
    of each share adds.  ``words`` are the sorted codes of telling words, and
    the two rates say how many of them a word of a bad or other text is.
    """

    odds: float
    steps: np.ndarray
    words: np.ndarray
    bad_rate: float
    good_rate: float

    def of_words(self, told: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Log-odds of texts with ``told`` telling words among ``n_words``.

        Texts differ in their rates, so numbers of telling words follow a
        geometric distribution around their mean.  What counts is thus how
        dense they are: a few in a very long text are what chance brings.
        """
        if not len(self.words):
            return np.zeros(len(told))
        spread = np.log1p(n_words * self.good_rate) - np.log1p(n_words * self.bad_rate)
        return (told + 1) * spread + told * np.log(self.bad_rate / self.good_rate)


def share_steps(block: list[bytes], words: Words) -> np.ndarray:
    """Per text, the step of each share: repeated words, then byte classes."""
    raw = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
    size = np.diff(words.offsets) + SHORT_BYTES
    n_words = np.diff(words.first)
    passages = -(-n_words // PASSAGE_WORDS)
    first_passage = np.cumsum(passages) - passages
    owner = words.text_of_word()
    passage = first_passage[owner] + (np.arange(len(owner)) - (words.first[:-1] - words.first[0])[owner]) // PASSAGE_WORDS
    different = np.unique((passage.astype(np.uint64) << np.uint64(32)) | (words.codes >> np.uint64(32))) >> np.uint64(32)
    text_of_passage = np.repeat(np.arange(len(block)), passages)
    n_different = np.bincount(text_of_passage[different.astype(np.int64)], minlength=len(block))
    shares = [(n_words - n_different) / (n_words + SHORT_BYTES / 6)]
    for member in SHARES.values():
        total = np.concatenate([[0], np.cumsum(member[raw])])
        shares.append((total[words.offsets[1:] - 1] - total[words.offsets[:-1]]) / size)
    bins = np.minimum(BINS - 1, np.sqrt(np.maximum(0, shares)) * BINS).astype(np.int64)
    return (bins + np.arange(len(shares))[:, None] * BINS).T


def count_features(block: list[bytes], groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per group of texts, how many have each word and each step of a share, and how many words that makes.

    For a word these are its own occurrences, for a step all words of its texts.
    """
    words = Words(block, LETTER_OR_DIGIT, lower=True)
    steps = share_steps(block, words)
    own = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
    for group in np.unique(groups):
        chosen = np.flatnonzero(groups == group)
        of_steps = steps[chosen].ravel(), np.repeat(np.diff(words.first)[chosen], steps.shape[1])
        of_words = np.concatenate([own[k][0] for k in chosen]), np.concatenate([own[k][1] for k in chosen])
        for is_word, (features, n) in ((False, of_steps), (True, of_words)):
            found, place, texts = np.unique(features, return_inverse=True, return_counts=True)
            yield pa.record_batch(
                {
                    "is_word": pa.array([is_word] * len(found), pa.bool_()),
                    "feature": found.astype(np.int64),
                    "label": np.full(len(found), group, np.int32),
                    "texts": texts.astype(np.int64),
                    "n": np.bincount(place, n, len(found)).astype(np.int64),
                }
            )


def learn_weights(labelled: DataFrame, *bad: Column, text: str = "text") -> list[Weights]:
    """One set of weights for each kind of bad documents, which each of the columns ``bad`` flags.

    A document whose flag is null teaches nothing about that kind.  A word
    counts if labels leave little doubt that it tells, which takes about five
    bad documents and no other if one document in eight is bad, however many
    labels there are.  Only telling words reach the driver.
    """
    small_batches(labelled.sparkSession)
    shared_root(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, row = batch.column(1).to_numpy(), 0
            for block in blocks(batch.column(0)):
                yield from count_features(block, groups[row : row + len(block)])
                row += len(block)

    # One digit for each kind: 0 unknown, 1 no, 2 yes.
    label = sum((F.coalesce(flag.cast("int") + 1, F.lit(0)) * 3**k for k, flag in enumerate(bad)), F.lit(0))
    sums = []
    for k in range(len(bad)):
        for name, digit in (("good", 1), ("bad", 2)):
            chosen = F.expr(f"label div {3**k} % 3 = {digit}")
            sums += [F.sum(F.when(chosen, F.col(c)).otherwise(0)).alias(f"{name}_{c}{k}") for c in ("texts", "n")]
    counts = (
        labelled.select(F.col(text).cast("string").alias("text"), label.cast("int").alias("label"))
        .dropna()
        .mapInArrow(count, "is_word boolean, feature long, label int, texts long, n long")
        .groupBy("is_word", "feature")
        .agg(*sums)
        .checkpoint()
    )
    steps = counts.filter("NOT is_word").toPandas()
    return [_weights(counts.filter("is_word"), steps, k) for k in range(len(bad))]


def _weights(words: DataFrame, steps, k: int) -> Weights:
    good, bad = np.zeros((2, (len(SHARES) + 1) * BINS))
    good[steps.feature], bad[steps.feature] = steps[f"good_texts{k}"], steps[f"bad_texts{k}"]
    n_good, n_bad = good[:BINS].sum() + 0.5, bad[:BINS].sum() + 0.5
    rate = n_bad / (n_good + n_bad)
    odds = float(np.log(n_bad / n_good))
    around = (AROUND @ bad + PRIOR_DOCUMENTS * rate) / (AROUND @ (good + bad) + PRIOR_DOCUMENTS)
    step_odds = np.log((bad + PRIOR_DOCUMENTS * around) / (good + PRIOR_DOCUMENTS * (1 - around))) - odds
    either = float(np.log1p(rate * (TELLING_ODDS - 1)))
    tells = f"bad_texts{k} * {np.log(TELLING_ODDS)} - (bad_texts{k} + good_texts{k}) * {either} > {-np.log(TELLING_WORDS)}"
    telling = words.filter(tells).select("feature", f"good_n{k}", f"bad_n{k}").toPandas()
    # Each telling word may turn up in other texts though it has not yet.
    first = steps.feature < BINS
    good_rate = (telling[f"good_n{k}"].sum() + 0.5 * len(telling)) / max(1, steps[f"good_n{k}"][first].sum())
    bad_rate = telling[f"bad_n{k}"].sum() / max(1, steps[f"bad_n{k}"][first].sum())
    codes = np.sort(telling.feature.to_numpy(np.int64).view(np.uint64))
    return Weights(odds, step_odds, codes, float(bad_rate), float(good_rate))


def evidence_of(block: list[bytes], weights: list[Weights]) -> np.ndarray:
    """Log-odds of each text of being bad in any way."""
    words = Words(block, LETTER_OR_DIGIT, lower=True)
    steps, owner, n_words = share_steps(block, words), words.text_of_word(), np.diff(words.first)
    total = np.zeros(len(block))
    for kind in weights:
        told = np.bincount(owner[np.isin(words.codes, kind.words)], minlength=len(block))
        odds = kind.odds + kind.steps[steps].sum(axis=1) + kind.of_words(told, n_words)
        # Minus the logarithm of the chance of not being of this kind.
        total += np.logaddexp(0, np.clip(odds, -30, 30))
    return np.log(np.expm1(total))


def with_evidence(docs: DataFrame, weights: list[Weights], text: str = "text", name: str = "evidence") -> DataFrame:
    """Each row with its own log-odds of being bad, before any site is considered."""
    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_udf(lambda: lambda block: evidence_of(block, weights).tolist(), T.DoubleType())(F.col(text)))


def site_posteriors(scored: DataFrame, site: str, section: str, evidence: str = "evidence") -> DataFrame:
    """Per site and section, the log-odds by which its rate of bad documents differs from the corpus.

    Rates are means of the documents' own probabilities.  Section rates are
    summed first, with map-side partial sums, and sites from sections, so a
    site with most of the documents costs no more than any other.
    """
    by_section = scored.groupBy(site, section).agg(
        F.count("*").alias("n"), F.sum(F.expr(f"1 / (1 + exp(-`{evidence}`))")).alias("bad")
    )
    by_site = by_section.groupBy(site).agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    corpus = by_site.agg((F.sum("site_bad") / F.sum("site_n")).alias("rate"))
    rates = (
        by_section.join(by_site.withColumnRenamed(site, "_site"), F.col(site).eqNullSafe(F.col("_site")))
        .join(F.broadcast(corpus))
        .withColumn("site_rate", F.expr(f"(site_bad + {SITE_STRENGTH} * rate) / (site_n + {SITE_STRENGTH})"))
        .withColumn("section_rate", F.expr(f"(bad + {SECTION_STRENGTH} * site_rate) / (n + {SECTION_STRENGTH})"))
    )
    return rates.select(
        site, section, F.expr("ln(section_rate / (1 - section_rate)) - ln(rate / (1 - rate))").alias("site_shift")
    )


def with_quality(
    docs: DataFrame, weights: list[Weights], site: str = "source", section: str = "lang", text: str = "text", limit: float = 0.5
) -> DataFrame:
    """Each row with ``evidence``, ``site_shift``, their sum ``bad_odds`` and ``kept`` (log-odds up to ``limit``).

    Null sites and sections form groups of their own; null texts are judged
    as empty ones.  Rows stay as they are, repeated ones included, and
    columns of those four names are replaced.
    """
    scored = with_evidence(without(docs, "evidence", "site_shift", "bad_odds", "kept"), weights, text)
    shared_root(docs.sparkSession)
    shifts = site_posteriors(scored, site, section).toDF("_site", "_section", "site_shift").checkpoint()
    if shifts.count() <= BROADCAST_GROUPS:
        shifts = F.broadcast(shifts)
    same = F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section"))
    judged = scored.join(shifts, same, "left").drop("_site", "_section")
    return judged.withColumn("bad_odds", F.expr("evidence + site_shift")).withColumn("kept", F.col("bad_odds") <= limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, rows: int, text: str = "text") -> DataFrame:
    """Different texts with a label, for at most ``rows`` labels drawn by a hash of their key."""
    drawn = labels.dropna(subset=[key]).orderBy(F.xxhash64(key), key).limit(rows)
    columns = [c for c in labels.columns if c != key]
    return without(docs, *columns).join(F.broadcast(drawn), key).dropDuplicates([text])
