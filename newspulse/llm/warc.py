"""Web archives (WARC 1.1): writing with revisit records, reading with salvage."""

from __future__ import annotations

import datetime
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
BLANK_LINE = re.compile(b"\r\n\r\n")
START = re.compile(re.escape(GZIP) + rb"|(?<![^\n])" + re.escape(VERSION))
MIN_REVISIT_BYTES = 100
log = logging.getLogger(__name__)

RECORDS = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, gap string"
)


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header and leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, written: datetime.datetime | None = None) -> int:
    """Write a record for each row of ``pages`` to ``folder``; return the number of files.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty
    payload.  Of the pages with equal payloads of 100 bytes or more, the one
    with the smallest ``page_id`` is a response and the others revisit it.
    Each task writes one file under a name of its own and then gives it the
    task's name, so a task that runs again replaces its file as a whole.
    ``folder`` is any that all executors reach: a path or a URI.
    """
    date = (written or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        digested.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        task = TaskContext.get()
        name = f"{base}/part-{task.partitionId():05d}.warc.gz"
        own = f"{base}/_writing-{task.taskAttemptId()}"
        n = 0
        with store.open_output_stream(own, compression=None) as out:
            for f in frames:
                for page_id, url, payload, digest, first in f.itertuples(index=False, name=None):
                    refers_to = None if pd.isna(first) or first == page_id else int(first)
                    out.write(_record(page_id, url, payload, digest, refers_to, date))
                    n += 1
        store.move(own, name)
        yield pd.DataFrame({"records": [n]})

    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    return digested.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "first").mapInPandas(write, "records long").count()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _unpacked(data: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at`` and where it ends; raises if it is cut short or damaged."""
    unpacker = zlib.decompressobj(31)
    parts, position = [], at
    while not unpacker.eof:
        if position >= len(data):
            raise ValueError("cut short")
        parts.append(unpacker.decompress(data[position : position + 65536]))
        position += 65536
    return b"".join(parts), min(position, len(data)) - len(unpacker.unused_data)


def _parsed(record: bytes | memoryview) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and length of the record that ``record`` begins with; raises if a check fails."""
    blank = BLANK_LINE.search(record) if bytes(record[: len(VERSION)]) == VERSION else None
    if blank is None:
        raise ValueError("no record header")
    lines = bytes(record[: blank.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    start = blank.end()
    end = start + int(fields.get("content-length", "x"))
    block = bytes(record[start:end])
    if bytes(record[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise ValueError("wrong digest")
    return fields, block, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """The records of an archive, and the gaps between them that hold none.

    Yields offset, length, fields and block of each record, or offset, length,
    None and the reason for each run of bytes that fails a check.  After a
    failure the search goes on at the next gzip member or version line, and
    only a record that passes every check ends the gap.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                record, end = _unpacked(view, at)
                fields, block, used = _parsed(record)
                if used != len(record):
                    raise ValueError("more than one record in a member")
            else:
                fields, block, used = _parsed(view[at:])
                end = at + used
        except (ValueError, zlib.error) as failure:
            if gap is None:
                gap, reason = at, str(failure)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, reason
            gap = None
        yield at, end - at, fields, block
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, reason


def _row(path: str, offset: int, length: int, fields: dict[str, str] | None, block: bytes | str, with_payload: bool) -> tuple:
    if fields is None:
        return path, offset, length, None, None, None, None, None, None, None, block
    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        size = int(full[1]) if full else None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    ids = (fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return path, offset, length, fields.get("warc-type"), *ids, size, digest, payload if with_payload else None, None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, and every gap that holds none, which is also logged.

    Files may be compressed by record or plain, and come from any store that
    Spark reads; a task holds one file at a time.  ``gap`` is null for records
    and tells what failed for a run of damaged bytes.  ``payload_bytes`` and
    ``payload_digest`` (SHA-256) are those of the full payload, for a revisit as
    its header states them; with ``with_payload`` false, ``payload`` is null.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for f in frames:
            for path, content in f.itertuples(index=False, name=None):
                rows, held = [], 0
                for found in salvage(content):
                    rows.append(_row(path, *found, with_payload))
                    if found[2] is None:
                        log.warning("%s: no record in %d bytes from %d on: %s", path, found[1], found[0], found[3])
                    held += len(found[3]) if with_payload else 100
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return files.select("path", "content").mapInPandas(read, RECORDS)
