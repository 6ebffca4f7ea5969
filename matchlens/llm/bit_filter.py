"""A bit table of fixed size that tells tasks which 64-bit codes may belong to a large set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
CHUNK = 1 << 16


def bit_filter(codes: DataFrame) -> Broadcast:
    """The broadcast table of a one-column DataFrame of longs.

    It takes 8 MB, here and on the way, for any number of codes: the more there are, the more
    others pass as well, but none of the codes is ever missed.
    """

    def bits(key: tuple, slots: pa.Table) -> pa.Table:
        marked = np.zeros(CHUNK, bool)
        marked[slots["slot"].to_numpy() % CHUNK] = True
        return pa.table({"chunk": [key[0]], "bits": pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())})

    slots = codes.toDF("code").select(F.expr(f"pmod(code, {BITS})").alias("slot")).distinct()
    chunks = slots.groupBy(F.expr(f"slot DIV {CHUNK}").alias("chunk")).applyInArrow(bits, "chunk long, bits binary")
    table = np.zeros((BITS // CHUNK, CHUNK // 8), np.uint8)
    for chunk in chunks.collect():
        table[chunk.chunk] = np.frombuffer(chunk.bits, np.uint8)
    table = table.ravel()
    return codes.sparkSession.sparkContext.broadcast(table)


def may_contain(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slots = codes.astype(np.uint64) % np.uint64(BITS)
    return (table[slots // np.uint64(8)] >> (slots % np.uint64(8)).astype(np.uint8)) & 1 == 1
