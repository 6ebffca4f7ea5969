"""Finding benchmark passages in documents by multi-pattern search over words.

The search is Wu and Manber's, on 64-bit word codes: a table of two-word
blocks tells how far the search may move on from any place, so most places
are never looked at; where it may not move, the patterns that end in the
same block are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.texts import LETTER_OR_DIGIT, Words, mix, small_batches, text_udf
from matchlens.session import shared_root

WINDOW_WORDS = 10
TABLE = 1 << 18

# Benchmark windows searched for in one pass over the documents; each takes about 120 bytes in a task.
PASS_WINDOWS = 500_000

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class PatternSearch:
    """Finds every occurrence of patterns that all have the same number of words."""

    def __init__(self, patterns: np.ndarray):
        self.size = patterns.shape[1]
        self.block = min(2, self.size)
        self.step = self.size - self.block + 1
        self.shift = np.full(TABLE, self.step, np.int64)
        for end in range(self.block - 1, self.size):
            np.minimum.at(self.shift, self._slot(self._blocks(patterns.T, end)), self.size - 1 - end)
        last = self._blocks(patterns.T, self.size - 1)
        self.order = np.argsort(last, kind="stable")
        self.last, self.patterns = last[self.order], patterns

    def _blocks(self, words: np.ndarray, end) -> np.ndarray:
        return words[end] if self.block == 1 else mix(words[end - 1] * np.uint64(3) + words[end])

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes % np.uint64(TABLE)).astype(np.int64)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Last words of possible occurrences.

        The text is searched in stretches as long as the largest shift, all
        at once: each round moves every stretch on by its own shift.
        """
        at = np.arange(self.size - 1, len(codes), self.step)
        limit = np.minimum(at + self.step, len(codes))
        found = [at[:0]]
        while len(at):
            shift = self.shift[self._slot(self._blocks(codes, at))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < limit
            at, limit = at[going], limit[going]
        return np.concatenate(found)

    def occurrences(self, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, pattern) of every occurrence that lies in one text."""
        ends = self.candidates(codes)
        ends = ends[owner[ends] == owner[ends - self.size + 1]]
        blocks = self._blocks(codes, ends)
        low, high = np.searchsorted(self.last, blocks, "left"), np.searchsorted(self.last, blocks, "right")
        many = high - low
        ends = np.repeat(ends, many)
        pattern = self.order[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)]
        for k in range(self.size):
            same = self.patterns[pattern, k] == codes[ends - self.size + 1 + k]
            ends, pattern = ends[same], pattern[same]
        return ends, pattern


def item_windows(items: list[tuple[str | None, bytes]], size: int) -> list[tuple[PatternSearch, np.ndarray, np.ndarray]]:
    """A search per window length, with the items (as ``first`` and ``item``) that each window stems from."""
    words = Words([text for _, text in items], LETTER_OR_DIGIT, lower=True)
    rows: dict[int, list] = {}
    for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(size, end - start)
        if length:
            view = np.lib.stride_tricks.sliding_window_view(words.codes[start:end], length)
            rows.setdefault(length, []).append((view, np.full(len(view), item)))
    searches = []
    for views in rows.values():
        patterns, which = np.unique(np.concatenate([v for v, _ in views]), axis=0, return_inverse=True)
        which, item = which.ravel(), np.concatenate([i for _, i in views])
        order = np.argsort(which, kind="stable")
        searches.append((PatternSearch(patterns), np.searchsorted(which[order], np.arange(len(patterns) + 1)), item[order]))
    return searches


def _passes(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items, fewer than twice PASS_WINDOWS windows at a time.

    A longer item is cut into parts that share ``size - 1`` words, so each of its windows lies in one part.
    """
    items, held = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("name"), F.col(text).cast("string").alias("text"))
    for name, value in rows.filter("text IS NOT NULL").toLocalIterator():
        value = value.encode()
        words = Words([value], LETTER_OR_DIGIT)
        windows = min(len(words.starts), max(1, len(words.starts) - size + 1))
        for begin in range(0, windows, PASS_WINDOWS):
            end = min(begin + PASS_WINDOWS + size - 1, len(words.starts))
            items.append((name, value[words.starts[begin] : words.ends[end - 1]]))
            held += min(PASS_WINDOWS, windows - begin)
            if held >= PASS_WINDOWS:
                yield items
                items, held = [], 0
    if items:
        yield items


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    name: str = "overlap",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Each row with the benchmark windows that its whole text contains.

    Words are runs of letters and digits, A to Z lower-cased.  A window is
    any ``window`` consecutive words of an item, or all words of a shorter
    one.  Column ``name`` gets ``n_words``, ``spans`` (word ranges covered by
    occurrences, end exclusive) and ``items`` (their distinct ids, as text;
    an item without an id counts in the spans only, and items that share an
    id are one).  Null texts have no words, and an empty benchmark overlaps
    nothing.  Repeated rows each get the same result.  A column called
    ``name`` is replaced; all others stay.

    About PASS_WINDOWS windows of the benchmark are sent to the tasks at
    once.  A larger one is searched for in several passes, with a checkpoint
    after each.
    """
    small_batches(docs.sparkSession)

    def search(items: list[tuple[str | None, bytes]]):
        names, searches = list(dict.fromkeys(n for n, _ in items)), item_windows(items, window)
        place_of = {n: k for k, n in enumerate(names)}
        name_of = np.array([place_of[n] for n, _ in items])

        def work(block: list[bytes]) -> list[dict]:
            words = Words(block, LETTER_OR_DIGIT, lower=True)
            owner = words.text_of_word()
            change, found = np.zeros(len(owner) + 1, np.int64), []
            for patterns, first, item_of in searches:
                ends, pattern = patterns.occurrences(words.codes, owner)
                np.add.at(change, ends - patterns.size + 1, 1)
                np.add.at(change, ends + 1, -1)
                many = first[pattern + 1] - first[pattern]
                place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first[pattern], many)
                found.append(np.repeat(owner[ends], many) * len(names) + name_of[item_of[place]])
            rows = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(words.first)]
            hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            # A run also ends where the next text begins.
            breaks = np.concatenate([[False], owner[1:] != owner[:-1], [False]]) if len(owner) else np.zeros(1, bool)
            starts = np.flatnonzero(hit[1:] & (~hit[:-1] | breaks))
            ends = np.flatnonzero(hit[:-1] & (~hit[1:] | breaks))
            for start, end in zip(starts.tolist(), ends.tolist()):
                first_word = int(words.first[owner[start]])
                rows[owner[start]]["spans"].append({"start": start - first_word, "end": end - first_word})
            for pair in np.unique(np.concatenate(found)).tolist() if found else []:
                if names[pair % len(names)] is not None:
                    rows[pair // len(names)]["items"].append(names[pair % len(names)])
            return rows

        return text_udf(lambda: work, FOUND)

    done = False
    for items in _passes(benchmark, item, item_text, window):
        found = search(items)(F.col(text))
        if not done:
            docs, done = docs.withColumn(name, found), True
            continue
        shared_root(docs.sparkSession)
        docs = docs.checkpoint().withColumn(name, F.struct(F.col(name).alias("old"), found.alias("new")))
        docs = docs.withColumn(
            name,
            F.struct(
                F.col(f"{name}.old.n_words"),
                F.concat(f"{name}.old.spans", f"{name}.new.spans").alias("spans"),
                F.array_union(f"{name}.old.items", f"{name}.new.items").alias("items"),
            ),
        )
    return docs if done else docs.withColumn(name, search([(None, b"")])(F.col(text)))


def words_hit(name: str = "overlap") -> Column:
    """The number of words under the spans, each counted once."""
    return F.expr(
        f"""aggregate(array_sort({name}.spans), named_struct('n', 0L, 'end', 0L),
            (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(a.end, s.start)), 'end', greatest(a.end, s.end)),
            a -> a.n)"""
    )
