"""Whole texts inside tasks: bounded blocks, words as 64-bit codes, shingles.

Operators ship only the text column to Python, as Arrow arrays, and work on
blocks of a quarter of a megabyte at a time, so memory follows the longest text and
not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 1 << 18
ROWS_PER_BATCH = "1000"

# Word characters, as tables over the bytes of UTF-8 text.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def small_batches(spark: SparkSession) -> None:
    """Hand Python a thousand rows at a time, since a row may hold a very long text."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def without(docs: DataFrame, *names: str) -> DataFrame:
    """Drop columns that a result is about to add under the same names, in any case."""
    taken = {n.lower() for n in names}
    return docs.drop(*[c for c in docs.columns if c.lower() in taken])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8 bytes (null: empty), about ``limit`` bytes a block."""
    block, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        block.append(text or b"")
        size += len(block[-1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def text_udf(make: Callable[[], Callable[[list[bytes]], list]], returns: T.DataType) -> Callable[[Column], Column]:
    """A column function over whole texts.

    ``make`` runs once a task and returns the function from a block of texts
    to one value (a plain value, or a dict for a struct) per text.
    """
    kind = to_arrow_type(returns)

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for texts in batches:
            yield pa.array([value for block in blocks(texts) for value in work(block)], kind)

    return run


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which ``(sums[b] - sums[a]) * factors[a]`` is one number per content of bytes a to b."""
    up, down = _power_tables(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[: len(data)])]), down


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of each code over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


class Words:
    """The words of a block of texts: byte ranges, 64-bit codes, and each text's first word.

    Equal words have equal codes; two different words share a code with a
    probability of about 2**-64.
    """

    def __init__(self, block: list[bytes], is_word: np.ndarray, lower: bool = False):
        joined = b"\n".join(block) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        inside = is_word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges]) if inside[0] else edges
        self.starts, self.ends = edges[::2], edges[1::2]
        sums, down = prefix_sums(self.data)
        codes = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        self.codes = mix(codes + (self.ends - self.starts).astype(np.uint64))
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in block])])
        self.first = np.searchsorted(self.starts, self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for each run of ``size`` consecutive codes."""
    total = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        total = mix(total + codes[k : k + len(total)] + np.uint64(k + 1))
    return total
