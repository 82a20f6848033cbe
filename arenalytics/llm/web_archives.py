"""WARC archives of web pages with an index, and reads by byte range.

``write_archives`` stores one gzip member per record and, for each, an index row
with its file, offset, length, URL and payload digest.  ``read_records`` takes any
selection of index rows, sorts it by file and offset, joins neighbouring ranges
into one read, and unpacks only the selected records.

A page whose payload of ``min_revisit_bytes`` or more another page also has is a
``revisit`` that refers to the page with the largest id; all others are a
``response`` with the whole payload.

Every attempt of a task writes files under new names, and only rows of the attempt
that Spark accepts reach the index.  A lost executor thus leaves files that no row
names, never a damaged or doubled record.  The files are written and read through
pyarrow, which knows local paths, ``hdfs``, ``s3``, ``gs`` and ``abfs``.

Cases: a NULL or empty payload is a response without content; a NULL id stays NULL
and is never referred to; a NULL URL is written as the record's own name; rows that
repeat an id are records of their own; an empty table gives an empty index; other
columns are ignored.
"""

from __future__ import annotations

import gzip
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.session import materialize

MIN_REVISIT_BYTES = 1000
MAX_ARCHIVE_BYTES = 2**30
MAX_READ_BYTES = 8 * 2**20  # of neighbouring records in one read
MAX_GAP_BYTES = 2**16  # between two selected records that are still read together
TASK_BYTES = 64 * 2**20  # of selected records for one task
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "archive string, offset long, length long, id string, url string, "
    "payload_digest string, payload_bytes long, record_type string, refers_to string"
)
RECORD_SCHEMA = (
    "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _store(path: str) -> tuple[FileSystem, str]:
    """File system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _name(page_id: str | None) -> str:
    return "urn:page:" + ("" if page_id is None else "=" + quote(page_id, safe=""))


def _page_id(name: str) -> str | None:
    value = name.strip("<>").removeprefix("urn:page:")
    return unquote(value[1:]) if value else None


def packed_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member."""
    body = b"" if refers_to is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_name(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _name(page_id) if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_name(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + http + body + b"\r\n\r\n", mtime=0)


def unpacked_record(member: bytes) -> tuple[str | None, str | None, str, str | None, int | None, str, bytes | None]:
    """Id, URL, type, id referred to, payload length, payload digest and payload of a record.

    A revisit has the digest of the payload that it refers to, but neither length nor payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, url = _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"]
    url = None if url == _name(page_id) else url
    if fields["WARC-Type"] == "revisit":
        return page_id, url, "revisit", _page_id(fields["WARC-Refers-To"]), None, b32decode(digest).hex(), None
    found = sha1(payload)
    if b32encode(found.digest()).decode() != digest:
        raise ValueError(f"the payload of record {page_id} does not have the digest that its header states")
    return page_id, url, "response", None, len(payload), found.hexdigest(), payload


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(like)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, like.types)], schema=like)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES, max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``pages`` as archives into ``folder``, and their index into ``folder/index``.

    Returns the index as it was written.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(body_col).cast("binary"), F.lit("").cast("binary"))
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    records = records.withColumn("same", F.sha2("payload", 256))
    large = records.where(F.octet_length("payload") >= min_revisit_bytes)
    groups = large.groupBy("same").agg(F.max("id").alias("original"), F.count("same").alias("n")).where("n > 1")
    # Written first, so that the join knows its size: payloads move only if it is too large to send around.
    records = records.join(materialize(groups.select("same", "original")), "same", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    records = records.select(
        F.col("id").cast("string"), "url", "payload", F.sha1("payload").alias("digest"), refers_to.cast("string").alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    shape = _arrow(INDEX_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = _store(folder)
        store.create_dir(inside)
        name, out, offset = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, body, digest, target in zip(*(column.to_pylist() for column in batch.columns)):
                    if out is None or offset >= max_archive_bytes:
                        if out:
                            out.close()
                        name, offset = f"{uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{inside}/{name}", compression=None)
                    member = packed_record(page_id, url, body, digest, target, date)
                    out.write(member)
                    kind = "response" if target is None else "revisit"
                    rows.append((name, offset, len(member), page_id, url, digest, len(body), kind, target))
                    offset += len(member)
                yield _batch(rows, shape)
        finally:
            if out:
                out.close()

    index = f"{folder}/index"
    records.mapInArrow(run, INDEX_SCHEMA).write.parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index of ``folder`` name.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload``; length and payload of a revisit are NULL.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    place = ["archive", "offset"]
    selected = index.select(*place, "length").repartitionByRange(tasks, *place).sortWithinPartitions(*place)
    shape = _arrow(RECORD_SCHEMA)

    def reads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Runs of neighbouring records: archive, then offset and length of each."""
        archive, run = None, []
        for batch in batches:
            for name, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                end = sum(run[-1]) if run else 0
                if run and (name != archive or offset - end > MAX_GAP_BYTES or offset + length - run[0][0] > MAX_READ_BYTES):
                    yield archive, run
                    run = []
                archive = name
                run.append((offset, length))
        if run:
            yield archive, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = _store(folder)
        name, source = None, None
        for archive, run in reads(batches):
            if archive != name:
                name, source = archive, store.open_input_file(f"{inside}/{archive}")
            start = run[0][0]
            data = source.read_at(sum(run[-1]) - start, start)
            yield _batch([unpacked_record(data[at - start : at - start + length]) for at, length in run], shape)

    return selected.mapInArrow(read, RECORD_SCHEMA)


def described_records(records: DataFrame) -> DataFrame:
    """Records without their payload, revisits with the length of the payload that
    they refer to."""
    records = materialize(records.drop("payload"))
    full = records.where("record_type = 'response'")
    originals = full.select(F.col("id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    return full.unionByName(revisits.join(originals, ["refers_to", "payload_digest"], "left"))
