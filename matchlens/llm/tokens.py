"""Token ids of whole texts from a word-based tokenizer file."""

from __future__ import annotations

import os
import string
import sys
from array import array
from types import ModuleType
from unicodedata import is_normalized

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlens.llm.texts import small_batches, text_udf
from matchlens.session import shared_root

WORD_TOKENIZER = "word_bpe_49k.json"
SIGNS = string.punctuation


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizers(path: str) -> tuple[Tokenizer, Tokenizer]:
    """The tokenizer of a file, and one for lower-case letters, which need no normalising and no splitting.

    Loaded once for each Python process.  Tasks get this code by value, anew
    each time, so what should outlast a task hangs on a module of the process.
    """
    kept = vars(sys.modules.setdefault("matchlens_tokenizers", ModuleType("matchlens_tokenizers")))
    if path not in kept:
        letters = Tokenizer.from_file(path)
        letters.normalizer = None
        letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        kept[path] = Tokenizer.from_file(path), letters
    return kept[path]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and letter case and never joins letters to signs.

    Words are the pieces between spaces.  Letters followed by signs are
    encoded apart, in lower case, so that few distinct strings reach the
    tokenizer, and each only once while it is remembered.  The ids of a text
    are those of its words in order.  Special tokens written in a text count
    as such, as the tokenizer itself does.
    """

    REMEMBERED = 800_000

    def __init__(self, path: str):
        # Spark runs one task per core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.letters = tokenizers(path)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > self.REMEMBERED:
                self.words, self.parts = {}, {"": b""}
            self.learn(list(set(words).difference(self.words)))
            return b"".join(map(self.words.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        plain, mixed, split = set(), set(), []
        known = self.parts
        for word in words:
            letters = word.rstrip(SIGNS)
            if letters.isalpha() and (letters.isascii() or self.is_plain(letters)):
                letters = letters.lower()
                signs = word[len(letters) :]
                if letters not in known:
                    plain.add(letters)
            else:
                letters, signs = word, ""
                mixed.add(word)
            if signs not in known:
                mixed.add(signs)
            split.append((letters, signs))
        for encoder, new in ((self.letters, list(plain)), (self.tokenizer, list(mixed))):
            for part, found in zip(new, encoder.encode_batch_fast(new, add_special_tokens=False)):
                known[part] = array("I", found.ids).tobytes()
        for word, (letters, signs) in zip(words, split):
            self.words[word] = known[letters] + known[signs]

    @staticmethod
    def is_plain(letters: str) -> bool:
        """Whether lower case and composition leave as many letters, each by itself."""
        low = letters.lower()
        return "\u03a3" not in letters and len(low) == len(letters) and low.isalpha() and is_normalized("NFC", letters)


def with_token_counts(docs: DataFrame, text: str = "text", name: str = "n_tokens", tokenizer: str | None = None) -> DataFrame:
    """Each row with the token count of its whole text; a null or empty text has 0."""
    path = tokenizer or tokenizer_file()

    def make():
        encode = WordEncoder(path)
        return lambda block: [len(encode(t.decode())) // 4 for t in block]

    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_udf(make, T.LongType())(F.col(text)))


def length_histogram(docs: DataFrame, length: str = "n_tokens", step: int = 1024) -> DataFrame:
    """Documents by exact length, with the totals for a context limit of that length.

    One row per distinct length: ``documents`` and ``tokens`` of that length;
    ``documents_longer`` and ``tokens_longer`` beyond it; ``tokens_truncated``,
    what remains when every document is cut to that length; ``share``, the
    share of documents that fit.  Together they answer totals, quantiles and
    truncated totals for any limit.  Null lengths are left out.

    The suffix sums run in two levels, over blocks of ``step`` lengths and
    within each block, so that no task holds all lengths.
    """
    shared_root(docs.sparkSession)
    by_length = (
        docs.select(F.col(length).cast("long").alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("documents"))
        .checkpoint()  # used twice below, and lengths may be costly to find
        .filter("length IS NOT NULL")
        .selectExpr("length", f"length DIV {step} AS block", "documents", "length * documents AS tokens")
    )
    by_block = by_length.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    by_block = by_block.selectExpr(
        "block",
        "coalesce(sum(d) OVER (ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later_d",
        "coalesce(sum(t) OVER (ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later_t",
        "sum(d) OVER () AS all_d",
        "sum(t) OVER () AS all_t",
    )
    within = "OVER (PARTITION BY block ORDER BY length DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        by_length.selectExpr(
            "*", f"coalesce(sum(documents) {within}, 0) AS d", f"coalesce(sum(tokens) {within}, 0) AS t"
        )
        .join(by_block, "block")
        .withColumn("documents_longer", F.expr("d + later_d"))
        .withColumn("tokens_longer", F.expr("t + later_t"))
        .withColumn("tokens_truncated", F.expr("all_t - tokens_longer + length * documents_longer"))
        .withColumn("share", F.expr("1 - documents_longer / all_d"))
        .select("length", "documents", "tokens", "documents_longer", "tokens_longer", "tokens_truncated", "share")
    )
