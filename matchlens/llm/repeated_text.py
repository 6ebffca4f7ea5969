"""Removing every long string that occurs more than once in a corpus.

Whether a string of LENGTH bytes occurs twice is decided with suffix arrays.
To spread them over tasks, texts are cut into pieces so that two equal
strings always lie in pieces of the same name: a string is named after the
k-gram with the smallest hash inside it, and neighbouring strings of one name
share a piece.  Pieces whose name occurs once cannot hold a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from matchlens.llm.bit_filter import bit_filter, may_contain
from matchlens.llm.suffix_array import repeated_prefixes
from matchlens.llm.texts import blocks, mix, prefix_sums, small_batches
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

LENGTH = 200
GRAM = 32

# A text is cut into stretches of this size, which overlap by LENGTH - 1.
STRETCH = 1 << 22
PLACE = np.uint64((1 << 24) - 1)

# Bytes of pieces that one suffix array covers, and that one task receives.
ARRAY_BYTES = 1 << 20
TASK_BYTES = 16 << 20
BUFFER_BYTES = 32 << 20


class Pieces(NamedTuple):
    """The pieces of a text, as arrays: the strings that start from first to last have one name."""

    name: np.ndarray
    code: np.ndarray  # equal for equal pieces only
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray  # where the k-gram lies that gave the name


def pieces(text: bytes) -> Iterator[Pieces]:
    span = LENGTH - GRAM + 1
    for begin in range(0, len(text) - LENGTH + 1, STRETCH):
        data = np.frombuffer(text, np.uint8)[begin : begin + STRETCH + LENGTH - 1]
        strings = len(data) - LENGTH + 1
        sums, down = prefix_sums(data)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
        # The smallest hash in each string, and of equal ones the leftmost:
        # the upper bits hold the hash, the lower ones the place.
        ranked = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        rows = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
        rows[: len(ranked)] = ranked
        rows = rows.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(back[:strings], ahead[span - 1 : span - 1 + strings]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:], strings) - 1
        ends = last + LENGTH
        code = mix((sums[ends] - sums[first]) * down[first] + (ends - first).astype(np.uint64))
        yield Pieces(grams[place[first]].astype(np.int64), code.astype(np.int64), first + begin, last + begin, place[first] + begin)


def _names_found_again(texts: DataFrame) -> DataFrame:
    """The piece names that occur more than once over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                if names := [found.name for text in block for found in pieces(text)]:
                    yield pa.record_batch({"name": np.concatenate(names)})

    return texts.select("text").mapInArrow(run, "name long").groupBy("name").count().filter("count > 1").select("name")


class _Strings:
    """Decides which strings of many pieces are repeated, one bounded suffix array at a time."""

    def __init__(self):
        self.repeated: dict[int, list[tuple[int, int]]] = {}
        self.waiting: list[tuple[bytes, list[tuple[int, int]]]] = []
        self.size = 0

    def add(self, found: list[tuple[int, bytes, int, int]], low: int = 0, high: int = LENGTH) -> None:
        """Strings that hold the k-gram ``low`` to ``high`` places after their start.

        ``found`` lists code, text, place of the k-gram and count of pieces
        of one name.  Equal parts are settled once.  A name with more
        different parts than an array may cover is split by that place until
        a part is one string, and equal strings are equal parts.
        """
        parts: dict[tuple[bytes, int], list] = {}
        for code, text, gram, count in found:
            start, stop = max(0, gram - high + 1), min(gram - low, len(text) - LENGTH)
            if start <= stop:
                part = parts.setdefault((text[start : stop + LENGTH], gram - start), [0, []])
                part[0] += count
                part[1].append((code, start))
        alone = []
        for (text, _), (count, owners) in parts.items():
            if count > 1:
                self._note(owners, 0, len(text) - LENGTH)
            else:
                alone.append((text, owners))
        if len(parts) < 2 or not alone or high - low == 1:
            return
        size = sum(len(text) + 1 for text, _ in parts)
        if size > ARRAY_BYTES:
            middle = (low + high) // 2
            self.add(found, low, middle)
            self.add(found, middle, high)
            return
        if self.size + size > ARRAY_BYTES:
            self.settle()
        self.waiting += [(text, owners) for (text, _), (_, owners) in parts.items()]
        self.size += size

    def settle(self) -> None:
        if not self.waiting:
            return
        data = np.frombuffer(b"\0".join(text for text, _ in self.waiting) + b"\0", np.uint8).astype(np.int64) + 2
        ends = np.cumsum([len(text) + 1 for text, _ in self.waiting])
        data[ends - 1] = 1
        starts = np.append(0, ends[:-1])
        usable = np.zeros(len(data) + 1, np.int64)
        usable[starts] += 1
        usable[ends - LENGTH] -= 1
        again = repeated_prefixes(data, np.cumsum(usable)[:-1] > 0, LENGTH)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
        for first, last in zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()):
            k = int(np.searchsorted(ends, first, "right"))
            self._note(self.waiting[k][1], first - int(starts[k]), last - int(starts[k]))
        self.waiting, self.size = [], 0

    def _note(self, owners: list[tuple[int, int]], first: int, last: int) -> None:
        for code, start in owners:
            self.repeated.setdefault(code, []).append((start + first, start + last))


def repeated_in_pieces(texts: DataFrame, names: Broadcast, tasks: int) -> DataFrame:
    """Per different piece, the first and last starts of its repeated strings (``code, first, last``)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        size = 0

        def flushed() -> pa.RecordBatch:
            name, gram, piece, count = zip(*held.values())
            return pa.record_batch(
                {
                    "task": pa.array([n % tasks for n in name], pa.int32()),
                    "name": pa.array(name, pa.int64()),
                    "code": pa.array(list(held), pa.int64()),
                    "gram": pa.array(gram, pa.int32()),
                    "piece": pa.array(piece, pa.binary()),
                    "count": pa.array(count, pa.int64()),
                }
            )

        for batch in batches:
            for block in blocks(batch.column(0)):
                for text in block:
                    for found in pieces(text):
                        kept = np.flatnonzero(may_contain(names.value, found.name))
                        for name, code, first, last, gram in zip(*[column[kept].tolist() for column in found]):
                            if code in held:
                                held[code][3] += 1
                            else:
                                held[code] = [name, gram - first, text[first : last + LENGTH], 1]
                                size += last - first + LENGTH
                if size > BUFFER_BYTES:
                    yield flushed()
                    held, size = {}, 0
        if held:
            yield flushed()

    def decide(rows: pa.Table) -> pa.Table:
        by_name: dict[int, dict[int, list]] = {}
        for name, code, gram, piece, count in zip(*[rows[c].to_pylist() for c in ("name", "code", "gram", "piece", "count")]):
            by_name.setdefault(name, {}).setdefault(code, [code, piece, gram, 0])[3] += count
        strings = _Strings()
        for found in by_name.values():
            strings.add(list(found.values()))
        strings.settle()
        flat = [(code, *span) for code, spans in strings.repeated.items() for span in spans]
        return pa.table({n: pa.array([row[k] for row in flat], pa.int64()) for k, n in enumerate(("code", "first", "last"))})

    sent = texts.select("text").mapInArrow(collect, "task int, name long, code long, gram int, piece binary, count long")
    return sent.groupBy("task").applyInArrow(decide, "code long, first long, last long")


def repeated_starts(texts: DataFrame, tasks: int) -> DataFrame:
    """Per different text, where repeated strings start (``text_id, spans`` of first and last starts)."""
    names = bit_filter(_names_found_again(texts))
    repeated = write_table(repeated_in_pieces(texts, names, tasks), run_folder(texts.sparkSession, "tables", "repeated_pieces"))
    codes = bit_filter(repeated.select("code"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in blocks(batch.column(1)):
                for k, text in enumerate(block, row):
                    for found in pieces(text):
                        kept = may_contain(codes.value, found.code)
                        yield pa.record_batch(
                            {
                                "text_id": pa.repeat(batch.column(0)[k], int(kept.sum())),
                                "begin": found.first[kept],
                                "code": found.code[kept],
                            }
                        )
                row += len(block)

    places = texts.select("text_id", "text").mapInArrow(locate, "text_id binary, begin long, code long")
    spans = places.join(repeated, "code").selectExpr("text_id", "struct(begin + first AS first, begin + last AS last) AS span")
    return spans.groupBy("text_id").agg(F.collect_set("span").alias("spans"))


CUT = T.StructType(
    [
        T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("kept", T.BinaryType()),
    ]
)


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without all strings that start within the spans."""
    found = []
    for text, starts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, removed = text or b"", []
        for first, last in sorted((s["first"], s["last"] + LENGTH) for s in starts or []):
            if removed and first <= removed[-1]["end"]:
                removed[-1]["end"] = max(last, removed[-1]["end"])
            else:
                removed.append({"start": first, "end": last})
        begins = [0, *[r["end"] for r in removed]]
        ends = [*[r["start"] for r in removed], len(text)]
        found.append({"removed": removed, "kept": b"".join(text[a:b] for a, b in zip(begins, ends))})
    return pa.array(found, to_arrow_type(CUT))


def without_repeated_text(docs: DataFrame, text: str = "text", name: str = "cut") -> DataFrame:
    """Each row with its text less every byte of a LENGTH-byte string that also starts elsewhere.

    Elsewhere is any other place in any row, the same one included, and is
    judged on the texts as they come in.  Column ``name`` gets ``removed``
    (byte ranges, end exclusive) and ``kept`` (the remaining bytes, which may
    begin or end within a character).  Repeated rows remove each other's
    text; a null or short text loses nothing.  A column called ``name`` is
    replaced; all others stay.
    """
    small_batches(docs.sparkSession)
    # The caller's columns travel as one, so none can clash with those of the join.
    rows = docs.select(F.unhex(F.md5(F.col(text))).alias("text_id"), F.struct("*").alias("row"))
    texts = rows.select("text_id", F.col("row")[text].alias("text")).filter("octet_length(text) >= %d" % LENGTH)
    tasks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES
    found = rows.join(repeated_starts(texts, tasks), "text_id", "left")
    return found.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != name.lower()],
        _cut(F.col("row")[text], F.col("spans")).alias(name),
    )
