"""Packing whole documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchlens.llm.texts import small_batches
from matchlens.llm.tokens import WordEncoder, tokenizer_file

BUFFER_TOKENS = 1 << 20

# Attention cost of a piece of n tokens: n * (1 + n / QUADRATIC_TOKENS).
QUADRATIC_TOKENS = 2048

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def sequence_rooms(tokens: int, capacity: int) -> np.ndarray:
    """Sequence lengths that hold exactly ``tokens`` ids.

    All are full but for the rest, which is cut into powers of two: those
    batch together at their own length and so need no padding either.
    """
    full, rest = divmod(tokens, capacity)
    return np.array([capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], np.int64)


def place(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Where each document goes, as (document, start, length, sequence, offset).

    Longest first, each document goes to the sequence of lowest cost so far
    that has room for all of it.  Where none has, the cheapest sequence with
    any room takes as much as it can and the rest is placed the same way.
    """
    size = sequence_rooms(sum(lengths), capacity)
    room, cost = size.copy(), np.zeros(len(size))
    for doc in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        start = 0
        while start < lengths[doc]:
            rest = lengths[doc] - start
            fits = room >= min(rest, capacity)
            best = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            piece = int(min(rest, room[best]))
            yield doc, start, piece, best, int(size[best] - room[best])
            room[best] -= piece
            cost[best] += piece * (1 + piece / QUADRATIC_TOKENS)
            start += piece


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A document is the ids of its whole text followed by ``end_id``; a null
    or empty text is ``end_id`` alone.  One row per piece: ``key``, ``start``
    and ``length`` in its document, ``doc_tokens``, ``sequence_id``,
    ``offset`` in that sequence and ``ids`` (little-endian unsigned 32-bit).
    Rows that share a key are packed as documents of their own; an empty
    table gives no pieces.

    Each task packs its own documents, a buffer of about a million tokens at
    a time, so nothing is shuffled and memory is bounded by the buffer and
    the longest document.
    """
    path = tokenizer or tokenizer_file()
    small_batches(docs.sparkSession)
    docs = docs.select(key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordEncoder(path), int(end_id).to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 36
        keys: list = []
        ids: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            lengths = [len(x) // 4 for x in ids]
            rows = list(place(lengths, capacity))
            columns = [np.array(c, np.int64) for c in zip(*rows)]
            doc, start, length, sequence, offset = columns
            first, next_id = next_id, next_id + int(sequence.max()) + 1
            return pa.record_batch(
                {
                    key: pa.array([keys[d] for d in doc], kind),
                    "start": start,
                    "length": length,
                    "doc_tokens": np.array(lengths, np.int64)[doc],
                    "sequence_id": sequence + first,
                    "offset": offset,
                    "ids": pa.array([ids[d][4 * a : 4 * (a + n)] for d, a, n, _, _ in rows], pa.binary()),
                }
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(name)
                ids.append(encode(value or "") + end)
                held += len(ids[-1]) // 4
                if held >= BUFFER_TOKENS:
                    yield packed()
                    keys, ids, held = [], [], 0
        if ids:
            yield packed()

    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}")
