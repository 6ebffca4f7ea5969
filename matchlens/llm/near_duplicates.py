"""Groups of near-duplicate documents by an exact Jaccard join on word n-grams.

A document is the set of its n-grams, as 64-bit codes.  The order of the
codes is cut into fragments; each fragment is joined by itself and the
partial overlaps of a pair are summed.  Three steps keep the join small
without losing a link:

1. Documents with equal sets are one node.
2. A set can only be linked if enough of its n-grams occur elsewhere.  A
   first pass over the fragments of one half of the order counts them.
3. Two linked sets share one of their rarest n-grams.  Such pairs are first
   tried for one likely partner of each set, then between the components
   found, so a group of many near copies does not list all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.bit_filter import bit_filter, may_contain
from matchlens.llm.components import connected_components
from matchlens.llm.texts import NOT_SPACE, Words, blocks, mix, small_batches, windows
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

NGRAM_WORDS = 5
PERCENT = 75

# Fragments of the exact join, n-grams per share of its pairs, and text bytes
# for each fragment of the first pass.
FRAGMENTS = 8
FRAGMENT_BYTES = 8 << 20
SHARE_NGRAMS = 8_000_000
PARTNERS_AT_ONCE = 64
BUFFER_NGRAMS = 500_000
COUNTS_HELD = 2_000_000


def release_memory() -> None:
    """Give back what Arrow keeps of freed memory; workers outlive their task, and later stages need the room."""
    pa.default_memory_pool().release_unused()


def ngram_sets(block: list[bytes], size: int = NGRAM_WORDS) -> list[np.ndarray]:
    """The sorted distinct n-gram codes of each text; all its words form one n-gram if they are fewer."""
    words = Words(block, NOT_SPACE, lower=True)
    sets = []
    for start, end in zip(words.first[:-1], words.first[1:]):
        codes = words.codes[start:end]
        sets.append(np.unique(windows(codes, min(size, len(codes)))) if len(codes) else codes[:0])
    return sets


def lower_half(codes: np.ndarray) -> np.ndarray:
    """The part of a sorted set that lies in the lower half of the order of codes."""
    return codes[: np.searchsorted(codes, np.uint64(1 << 63))]


def set_id(codes: np.ndarray) -> int:
    """One signed 64-bit number per set."""
    total = np.sum(mix(codes), dtype=np.uint64, keepdims=True) + np.uint64(len(codes))
    return int(mix(total).astype(np.int64)[0])


def fragment_of(codes: np.ndarray, fragments: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def cut(sets: list[np.ndarray], names: list[int], fragments: int, kind: str) -> Iterator[dict]:
    """Per fragment, the codes of every set that lie in it: set after set, with their number per set."""
    codes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    fragment = fragment_of(codes, fragments).astype(np.int64)
    counts = np.bincount(fragment * len(sets) + owner, minlength=fragments * len(sets)).reshape(fragments, -1)
    codes = codes[np.argsort(fragment, kind="stable")].astype(kind)
    ends = np.cumsum(counts.sum(axis=1))
    for k in np.flatnonzero(counts.any(axis=1)):
        some = counts[k] > 0
        yield {
            "fragment": int(k),
            "sets": np.array(names, np.int64)[some].tobytes(),
            "counts": counts[k][some].astype(np.int32).tobytes(),
            "codes": codes[ends[k] - counts[k].sum() : ends[k]].tobytes(),
        }


def joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


FRAGMENT = "fragment int, sets binary, counts binary, codes binary"
FRAGMENT_KIND = pa.schema([("fragment", pa.int32()), ("sets", pa.binary()), ("counts", pa.binary()), ("codes", pa.binary())])


def fragment_rows(fragments: int, kind: str) -> Callable:
    """Buffers (share, name, set) triples and cuts the sets of each share into fragment rows."""

    def rows(held: dict[int, dict[int, np.ndarray]]) -> pa.RecordBatch:
        found = []
        for share, sets in held.items():
            for row in cut(list(sets.values()), list(sets), fragments, kind):
                found.append(row | {"fragment": share * fragments + row["fragment"]})
        return pa.RecordBatch.from_pylist(found, FRAGMENT_KIND)

    def run(named_sets: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[int, np.ndarray]] = {}
        size = 0
        for share, name, codes in named_sets:
            if len(codes) and name not in (sets := held.setdefault(share, {})):
                sets[name] = codes
                size += len(codes)
            if size >= BUFFER_NGRAMS:
                yield rows(held)
                held, size = {}, 0
        if size:
            yield rows(held)

    return run


def linkable_sets(docs: DataFrame, nodes: DataFrame, fragments: int, percent: int) -> DataFrame:
    """Those ``nodes`` (``set_id, n, n_lower`` and more) of which enough n-grams are found in other sets too.

    A linked set of n n-grams has at most ``100 - percent`` per cent of n that
    its partner lacks.  So it is enough to look at the lower half of the order:
    all of a linked set's n-grams there but so many are repeated.

    A task looks at its part of each set and hands on by how much the
    repeated n-grams exceed a third of ``percent``, in units of a 300th
    n-gram.  Parts below that, which most unlinked sets have, count as 0 and
    need no row.  That only raises the sum, so no linked set is lost.

    Only 32 bits of a code travel.  Within a fragment they hardly ever
    coincide by chance, and if they do, the count is too high, never too low.
    """
    cutter = fragment_rows(fragments, "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (codes for batch in batches for block in blocks(batch.column(0)) for codes in ngram_sets(block))
        yield from cutter((0, set_id(codes), lower_half(codes)) for codes in sets)
        release_memory()

    def repeated_in(parts: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
        _, *columns = zip(*parts)
        names, counts, codes = (np.frombuffer(b"".join(column), kind) for column, kind in zip(columns, ("<i8", "<i4", "<u4")))
        _, first, owner = np.unique(names, return_index=True, return_inverse=True)
        once = np.zeros(len(names), bool)
        once[first] = True
        keep = np.repeat(once, counts)
        codes, owner = codes[keep], np.repeat(owner, counts)[keep]
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        again = np.append(False, same) | np.append(same, False)
        repeated = np.bincount(owner[order[again]], minlength=len(first))
        return names[first], 300 * repeated - percent * counts[first].astype(np.int64)

    def summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        names, place = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
        excess = np.bincount(place, np.concatenate([c[1] for c in counted]), len(names)).astype(np.int64)
        return pa.record_batch({"set_id": names[excess > 0], "excess": excess[excess > 0]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        counted, size = [], 0
        for _, parts in groupby(rows, itemgetter(0)):
            counted.append(repeated_in(parts))
            size += len(counted[-1][0])
            if size >= COUNTS_HELD:
                yield summed(counted)
                counted, size = [], 0
        if counted:
            yield summed(counted)
        release_memory()

    cuts = docs.mapInArrow(run, FRAGMENT).repartition("fragment").sortWithinPartitions("fragment")
    excess = cuts.mapInArrow(count, "set_id long, excess long").groupBy("set_id").agg(F.sum("excess").alias("excess"))
    needed = f"{300 - percent} * n_lower - {3 * (100 - percent)} * n"
    return nodes.join(excess, "set_id", "left").filter(f"coalesce(excess, 0) >= {needed}").drop("excess")


def overlaps(sets: DataFrame, pairs: DataFrame, shares: int) -> DataFrame:
    """The number of n-grams that the sets of each pair share (``a, b, shared``).

    Every fragment counts its own part of each pair, and the parts are
    summed.  Pairs are dealt into ``shares`` by their first set, so that work
    stays even where one set is the partner of very many.
    """
    cutter = fragment_rows(FRAGMENTS, "<u8")
    dealt = pairs.select("a", "b", F.expr(f"cast(pmod(xxhash64(a), {shares}) AS int)").alias("share"))
    needed = dealt.selectExpr("a AS set_id", "share").union(dealt.select("b", "share")).distinct()
    cuts = (
        sets.join(needed, "set_id")
        .select("share", "set_id", "codes")
        .mapInArrow(
            lambda batches: cutter(
                (share, name, np.frombuffer(codes, "<u8"))
                for batch in batches
                for share, name, codes in zip(*[column.to_pylist() for column in batch.columns])
            ),
            FRAGMENT,
        )
    )
    listed = (
        dealt.groupBy("share", "a")
        .agg(F.collect_set("b").alias("partners"))
        .withColumn("fragment", F.explode(F.sequence(F.expr(f"share * {FRAGMENTS}"), F.expr(f"share * {FRAGMENTS} + {FRAGMENTS - 1}"))))
        .select("fragment", "a", "partners")
    )

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        names, counts, codes = joined(left, "sets", "<i8"), joined(left, "counts", "<i4"), joined(left, "codes", "<u8")
        order = np.argsort(names, kind="stable")
        ends = np.cumsum(counts)
        every = np.sort(mix(codes + mix(np.repeat(names, counts).astype(np.uint64))))
        found = {"a": [], "b": [], "shared": []}
        for name, partners in zip(right["a"].to_pylist(), right["partners"].to_pylist()):
            k = np.searchsorted(names, name, sorter=order)
            if k == len(names) or names[order[k]] != name:
                continue
            k = order[k]
            own = codes[ends[k] - counts[k] : ends[k]]
            for begin in range(0, len(partners), PARTNERS_AT_ONCE):
                others = np.array(partners[begin : begin + PARTNERS_AT_ONCE], np.int64)
                wanted = mix(own[None, :] + mix(others.astype(np.uint64))[:, None])
                at = np.minimum(np.searchsorted(every, wanted), len(every) - 1)
                shared = (every[at] == wanted).sum(axis=1)
                some = shared > 0
                found["a"] += [name] * int(some.sum())
                found["b"] += others[some].tolist()
                found["shared"] += shared[some].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    parts = cuts.groupBy("fragment").cogroup(listed.groupBy("fragment")).applyInArrow(count, "a long, b long, shared long")
    return parts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Each document with its near-duplicate group, as ``key, n_shingles, component_id``.

    Two documents are linked when their sets of five-word n-grams (A to Z
    lower-cased, words between white space) share ``percent`` per cent or
    more of their union.  ``component_id`` is the smallest key that links
    lead to.  Texts that are null or have no word are linked with nothing.
    Rows that share a key are separate documents with that key.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(key, F.col(text).cast("string").alias("text"))
    key_kind = docs.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [codes for block in blocks(batch.column(1)) for codes in ngram_sets(block)]
            yield pa.record_batch(
                {
                    key: batch.column(0),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "n_lower": pa.array([len(lower_half(s)) for s in sets], pa.int64()),
                    "set_id": pa.array([set_id(s) for s in sets], pa.int64()),
                    "bytes": pa.array([len(t or "") for t in batch.column(1).to_pylist()], pa.int64()),
                }
            )
        release_memory()

    members = write_table(
        docs.mapInArrow(describe, f"`{key}` {key_kind}, n_shingles long, n_lower long, set_id long, bytes long"),
        run_folder(spark, "tables", "ngram_sets"),
    )
    fragments = 1 + (members.agg(F.sum("bytes")).first()[0] or 0) // FRAGMENT_BYTES
    nodes = (
        members.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(key).alias("first_key"), F.first("n_shingles").alias("n"), F.first("n_lower").alias("n_lower"))
    )
    linkable = linkable_sets(docs.select("text"), nodes, fragments, percent).checkpoint()
    if linkable.isEmpty():
        roots = None
    else:
        sets = _sets_of(docs, key, linkable)
        roots = _linked(sets, percent)
    if roots is None:
        groups = nodes.select("set_id", F.col("first_key").alias("group_key"))
    else:
        rooted = nodes.join(roots, F.col("set_id") == F.col("node"), "left").selectExpr(
            "set_id", "first_key", "coalesce(root, set_id) AS root"
        )
        first = rooted.groupBy("root").agg(F.min("first_key").alias("group_key"))
        groups = rooted.join(first, "root").select("set_id", "group_key")
    return (
        members.join(groups, (members.set_id == groups.set_id) & (members.n_shingles > 0), "left")
        .select(members[key], "n_shingles", F.coalesce("group_key", members[key]).alias("component_id"))
    )


def _sets_of(docs: DataFrame, key: str, linkable: DataFrame) -> DataFrame:
    """The n-gram codes of linkable sets, from one document each, as ``set_id, n, codes``.

    A bit table of fixed size tells tasks which documents to keep.  The few
    others that it lets through change no result.
    """
    kept = bit_filter(linkable.select(F.xxhash64("first_key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = may_contain(kept.value, batch.column(0).to_numpy())
            texts = batch.column(1).filter(pa.array(chosen))
            sets = [codes for block in blocks(texts) for codes in ngram_sets(block) if len(codes)]
            yield pa.record_batch(
                {
                    "set_id": pa.array([set_id(s) for s in sets], pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "codes": pa.array([s.tobytes() for s in sets], pa.binary()),
                }
            )
        release_memory()

    sets = docs.select(F.xxhash64(key), "text").mapInArrow(run, "set_id long, n long, codes binary")
    return write_table(sets, run_folder(docs.sparkSession, "tables", "linkable_sets"))


def _linked(sets: DataFrame, percent: int) -> DataFrame | None:
    """The component of every linked set, as ``node, root``; None if no two are linked."""
    spark = sets.sparkSession
    shares = 1 + sets.agg(F.sum("n")).first()[0] // SHARE_NGRAMS

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, n, codes in zip(*[c.to_pylist() for c in batch.columns]):
                codes = np.frombuffer(codes, "<i8")
                yield pa.record_batch({"set_id": np.full(n, name), "n": np.full(n, n), "code": codes})

    ngrams = sets.select("set_id", "n", "codes").mapInArrow(unpack, "set_id long, n long, code long")
    frequency = ngrams.groupBy("code").agg(F.count("*").alias("sets")).filter("sets > 1")
    # The rarest n-grams of a set, of which a linked set must have one.  Those
    # found nowhere else come first in that order and need no row.
    ranked = ngrams.join(frequency, "code").selectExpr(
        "set_id",
        "n",
        "code",
        "row_number() OVER (PARTITION BY set_id ORDER BY sets DESC, code) AS from_end",
        "sum(sets) OVER (PARTITION BY set_id) / n AS centrality",
    )
    rare = write_table(
        ranked.filter(f"from_end >= ceil({percent} * n / 100)")
        .groupBy("set_id", "n", "code", "centrality")
        .agg(F.max("from_end").alias("from_end")),
        run_folder(spark, "tables", "rare_ngrams"),
    )
    similar_size = f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    links, roots = None, None
    for attempt in ("central", "other", "all"):
        placed = rare
        if roots is not None:
            placed = rare.join(roots, F.col("set_id") == F.col("node"), "left").drop("node")
        else:
            placed = rare.withColumn("root", F.lit(None).cast("long"))
        placed = placed.withColumn("root", F.expr("coalesce(root, set_id)"))
        if attempt == "all":
            mixed = placed.groupBy("code").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
            placed = placed.join(mixed.select("code"), "code", "left_semi")
            others = placed.selectExpr("code", "set_id AS other", "n AS other_n", "root AS other_root", "from_end AS other_from_end")
            # At the rarest n-gram that two sets share, all others that they
            # share are still to come in both.  If either has too few left
            # there, they cannot be linked.  The smaller set comes first, and
            # by itself rules out most of its n-grams.
            enough = f"{100 + percent} * least(from_end, other_from_end) >= {percent} * (n + other_n)"
            candidates = (
                placed.filter(f"{100 + percent} * from_end >= {2 * percent} * n")
                .join(others, "code")
                .filter(f"(n, set_id) < (other_n, other) AND {enough}")
            )
        else:
            # One set for each n-gram and range of sizes that could be similar:
            # first the one most like all others, such as the original of
            # many altered copies, then any other.
            size_class = F.expr(f"cast(floor(ln(n) / ln(100 / {percent})) AS int)")
            rank = F.col("centrality") if attempt == "central" else F.xxhash64("set_id")
            placed = placed.withColumn("size_class", size_class)
            leader = placed.groupBy("code", "size_class").agg(F.max(F.struct(rank.alias("rank"), "set_id", "n", "root")).alias("leader"))
            candidates = placed.join(leader, ["code", "size_class"]).selectExpr(
                "set_id", "n", "root", "leader.set_id AS other", "leader.n AS other_n", "leader.root AS other_root"
            )
        candidates = candidates.filter(f"root <> other_root AND {similar_size}")
        if attempt == "all":
            pairs = candidates.select("set_id", "other", "n", "other_n").distinct()
        else:
            # Of these, the one with which a set shares most of its rare n-grams.
            shared = candidates.groupBy("set_id", "n", "other", "other_n").agg(F.count("*").alias("times"))
            best = shared.groupBy("set_id", "n").agg(F.max(F.struct("times", "other", "other_n")).alias("best"))
            pairs = best.select("set_id", "best.other", "n", "best.other_n")
        pairs = pairs.toDF("a", "b", "n", "other_n").checkpoint()
        if pairs.isEmpty():
            continue
        found = (
            overlaps(sets, pairs, shares)
            .join(pairs, ["a", "b"])
            .filter(f"100 * shared >= {percent} * (n + other_n - shared)")
            .select("a", "b")
        )
        links = (found if links is None else links.union(found)).checkpoint()
        if not links.isEmpty():
            roots = connected_components(links).checkpoint()
    return roots
