"""Web archives: writing pages as WARC records and reading them back in parallel.

Every record is a gzip member of its own, so an archive can be entered at any
record.  A reading task takes a range of bytes: it looks for the first bytes
of a member, believes them only once the member unpacks to the head of a WARC
record, and owns every record that starts inside its range, reading on past
the end to finish the last one.  So one huge archive is read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.texts import small_batches

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"
LINE = b"\r\n"

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:record:"
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"

RANGE_BYTES = 32 << 20
CHUNK = 1 << 20
BATCH_BYTES = 8 << 20
MOST_TASKS = 10_000


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and the path in it; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *[f"{name}: {value}" for name, value in fields.items() if value is not None]]
    return LINE.join(line.encode() for line in lines) + LINE * 2


def _record(key: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One packed record; a page whose payload another record holds refers to that one and leaves it out."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": f"<{ID}{quote(key or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Refers-To": None if original is None else f"<{ID}{quote(original)}>",
        "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(_head("WARC/1.1", fields) + block + LINE * 2, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", payload: str = "html", revisit_bytes: int = 0
) -> int:
    """Write one record per page into a folder of ``.warc.gz`` files; returns how many.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with
    the largest id keeps the payload and the others become revisits of it.
    Rows that repeat that id keep theirs too.  Null payloads are empty, null
    ids come before all others; other columns are ignored.

    A task writes one file, under a name of its own until it is whole, so a
    task that runs again replaces its file.  The folder must be one that all
    executors reach.
    """
    small_batches(pages.sparkSession)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page).alias("page"), F.col(url).cast("string").alias("url"), body.alias("body")).withColumn(
        "digest", F.when(F.octet_length("body") >= revisit_bytes, F.sha1("body"))
    )
    # Only payloads that occur more than once are looked up, by their digests.
    repeated = rows.dropna(subset=["digest"]).groupBy("digest").agg(F.max("page").alias("kept"), F.count("*").alias("times"))
    original = F.when(~F.col("page").eqNullSafe(F.col("kept")), F.col("kept").cast("string"))
    found = rows.join(repeated.filter("times > 1").drop("times"), "digest", "left").select(
        F.col("page").cast("string").alias("page"), "url", "body", original.alias("original")
    )
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = open_store(folder)
        name = f"{path}/part-{task.partitionId():05d}"
        unfinished = f"{name}.{task.taskAttemptId()}.unfinished"
        records = 0
        with store.open_output_stream(unfinished) as out:
            for batch in batches:
                for key, address, body, original in zip(*[c.to_pylist() for c in batch.columns]):
                    out.write(_record(key, address, body, original, date))
                    records += 1
        store.move(unfinished, f"{name}.warc.gz")
        yield pa.record_batch({"records": [records]})

    return found.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _find_member(file: pa.NativeFile, at: int, end: int) -> int | None:
    """The next place from ``at`` and before ``end`` that looks like the start of a gzip member."""
    while at < end:
        chunk = file.read_at(min(CHUNK, end - at) + len(GZIP_MAGIC) - 1, at)
        place = chunk.find(GZIP_MAGIC)
        if place >= 0:
            return at + place
        at += CHUNK
    return None


def _unpack(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The content of the member at a place and where it ends; null when no whole WARC record is there."""
    unpacker, parts, checked = zlib.decompressobj(31), [], False
    while not unpacker.eof:
        chunk = file.read_at(CHUNK, at)
        if not chunk:
            return None
        at += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if not checked:
            start = b"".join(parts)[: len(VERSION)]
            if start != VERSION[: len(start)]:
                return None
            checked = len(start) == len(VERSION)
    return (b"".join(parts), at - len(unpacker.unused_data)) if checked else None


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in head.split(LINE)[1:])
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _key(stated: str | None) -> str | None:
    return unquote(stated.strip("<>").removeprefix(ID)) or None if stated else None


def _read_record(content: bytes) -> tuple[tuple, int]:
    """One record at the start of unpacked content, and its length."""
    head, _, rest = content.partition(LINE * 2)
    fields = _fields(head)
    size = int(fields.get("content-length") or len(rest))
    block = rest[:size]
    kind = fields.get("warc-type")
    length, payload = len(block), block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(LINE * 2)
        length = len(payload)
        if kind == REVISIT:
            length, payload = int(_fields(http).get("content-length") or 0), None
    digest = fields.get("warc-payload-digest")
    values = (
        kind,
        _key(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        _key(fields.get("warc-refers-to")),
        digest and digest.rpartition(":")[2],
        length,
        payload,
    )
    return values, len(head) + 2 * len(LINE) + size


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple]:
    """Every record whose gzip member starts at ``start`` or later and before ``end``."""
    at = _find_member(file, start, end)
    while at is not None:
        member = _unpack(file, at)
        if member is None:
            at = _find_member(file, at + 1, end)
            continue
        content, after = member
        while content.startswith(VERSION):
            values, length = _read_record(content)
            yield values
            content = content[length:].lstrip(LINE)
        at = _find_member(file, after, end)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all ``.warc.gz`` files in a folder.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (of the full payload, also where a
    revisit leaves it out) and ``payload``.  Damaged members are skipped.
    """
    small_batches(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.filter("length > 0").select("path", starts.alias("start"))
    columns = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    schema = pa.schema([*[(c, pa.string()) for c in columns], ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for uri, start in zip(*[c.to_pylist() for c in batch.columns]):
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    for record in records_in_range(file, start, min(start + range_bytes, file.size())):
                        held.append(record)
                        size += len(record[-1] or b"")
                        if size >= BATCH_BYTES:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                            held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    # A range is a few bytes to Spark but much work, so ranges are dealt out one by one.
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartition(tasks).mapInArrow(read, f"{', '.join(f'{c} string' for c in columns)}, payload_bytes long, payload binary")
