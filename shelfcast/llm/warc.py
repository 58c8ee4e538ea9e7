"""WARC archives: a writer that stores equal payloads once, and a splittable reader."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import lookup
from shelfcast.session import cut_lineage

#: What each gzip member, and so each record, begins with.
MAGIC = b"\x1f\x8b\x08"

#: Bytes of an archive that one task looks through for records.
SPLIT_BYTES = 16 << 20

#: Ranges beyond this number are dealt out to so many tasks.
MOST_TASKS = 20_000

#: All records have the time of the crawl that the caller names, or this one.
DATE = "1970-01-01T00:00:00Z"

_READ_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; Spark writes ``file:/`` with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Payload-Length": len(payload),
    }
    body = _HTTP
    if refers_to is None:
        body += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    fields["Content-Length"] = len(body)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packed = zlib.compressobj(wbits=31)
    return packed.compress(head.encode() + body + b"\r\n\r\n") + packed.flush()


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = DATE) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id, url, html``) and returns ``path, bytes``.

    The payload is the html in UTF-8, a null one being empty.  Of equal payloads of at least
    ``least_bytes``, the record with the smallest page id is a response and the others are
    revisits of it; smaller payloads are all responses.  Rows that repeat the smallest id are
    responses, too.  Each task writes one archive under a name of its own and then gives it
    its final name, so that a repeated task replaces its archive.

    ``folder`` is a path or URI that all executors can write to.
    """
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    repeated = cut_lineage(digested.where(F.octet_length("html") >= least_bytes)
                           .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows"))
                           .where("rows > 1").select("digest", "first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name = f"{base}/part-{task.partitionId():05d}.warc.gz"
        own = f"{base}/.{task.partitionId():05d}-{task.taskAttemptId()}"
        size = 0
        with files.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for page_id, url, text, first in zip(*(batch[c].to_pylist() for c in columns)):
                    refers_to = None if first == page_id else first
                    size += out.write(_record(page_id, url, text.encode(), refers_to, date))
        files.move(own, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size]})

    columns = ["page_id", "url", "html", "first_id"]
    return cut_lineage(lookup(digested, repeated, "digest").select(columns)
                       .mapInArrow(run, "path string, bytes long"))


def _member(file: pa.NativeFile, start: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``start`` and the place after it, or None if no
    record begins there."""
    file.seek(start)
    unpack, parts, read = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpack.eof:
            data = file.read(_READ_BYTES)
            if not data:
                return None
            read += len(data)
            parts.append(unpack.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(parts), start + read - len(unpack.unused_data)


def _next_magic(file: pa.NativeFile, start: int, end: int) -> int | None:
    """The first place from ``start`` and before ``end`` where a gzip member may begin."""
    while start < end:
        file.seek(start)
        data = file.read(min(_READ_BYTES, end - start) + len(MAGIC) - 1)
        at = data.find(MAGIC)
        if at >= 0:
            return start + at
        start += max(1, len(data) - len(MAGIC) + 1)
    return None


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that begin in a range of bytes, each read to its end.

    After a record the next one follows at once.  Where none does, as at the start of most
    ranges, the next place that looks like a gzip member is tried; bytes that only look like
    one do not unpack to a record's first line.
    """
    while (at := _next_magic(file, start, end)) is not None:
        found = _member(file, at)
        if found:
            yield found[0]
        start = found[1] if found else at + 1


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all archives in ``folder``: ``page_id, record_type, refers_to, url,
    payload_digest, payload_bytes, payload``; a revisit's payload is null.  Digest and size of a
    response are those of the payload that was read; other records have what their headers say.

    Archives are cut into ranges of ``split_bytes``, which tasks read independently; a record
    belongs to the range in which it begins.
    """
    ranges = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
              .select("path", "length")
              .select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), "length",
                                                             F.lit(split_bytes).cast("long"))).alias("start"))
              .where("start < length")
              .select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                files, path = _open(place["path"])
                with files.open_input_file(path) as file:
                    rows, size = [], 0
                    for record in records(file, place["start"], place["end"]):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    tasks = min(max(ranges.count(), 1), MOST_TASKS)  # named, so that ranges are not put together as small rows
    return ranges.repartition(tasks).mapInArrow(
        run, "page_id long, record_type string, refers_to long, url string, payload_digest string, "
             "payload_bytes long, payload binary")


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    payload, digest, size = None, fields.get("warc-payload-digest"), fields.get("payload-length")
    if fields["warc-type"] == "response":
        payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
    return {
        "page_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
        "url": fields.get("warc-target-uri"), "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload_bytes": None if size is None else int(size), "payload": payload,
    }
