"""Write WARC archives, one gzip member per record, and read them back record by record.

Archives live in a folder that ``pyarrow.fs`` can open from every executor (a
mounted path, HDFS, S3, ...).  Each task streams its rows into archives of its own;
a table of finished archives says which files count, so files that a lost or
repeated task attempt left behind are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def format_record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One gzip member holding a ``response``, or a ``revisit`` of ``refers_to``.

    A revisit keeps the HTTP header, whose Content-Length tells the size of the
    payload it leaves out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Target-URI: {' '.join(uri.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        header[2:2] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Inflate one gzip member after another; holds one record and one chunk at a time."""
    waiting = b""
    while waiting or (waiting := stream.read(CHUNK)):
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not waiting and not (waiting := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(inflater.decompress(waiting))
            waiting = inflater.unused_data
        yield b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one archive in order, checking framing and digests of each."""
    for member in _members(stream):
        head, rest = member.split(b"\r\n\r\n", 1)
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is not as long as it says")
        if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"record {fields['warc-record-id']} has another block than its digest says")
        http, payload = block.split(b"\r\n\r\n", 1)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and digest != sha1_base32(payload):
            raise ValueError(f"record {fields['warc-record-id']} has another payload than its digest says")

        def name(key):
            return fields.get(key, "").removeprefix("<urn:page:").removesuffix(">") or None

        yield {
            "record_id": name("warc-record-id"),
            "record_type": fields["warc-type"],
            "uri": fields["warc-target-uri"],
            "refers_to": name("warc-refers-to"),
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of the pages that revisit another: of equal payloads of ``least_bytes`` or more, the largest id is stored.

    ``pages`` has ``id``, ``payload`` and the payload's ``digest``.  Pages that share an
    id may have different payloads, so a page is known by its id and its digest.  A page
    without an id revisits one that has an id; where none has, all are stored.
    """
    keys = pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest").distinct()
    stored = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("ids")).where("ids > 1").drop("ids")
    return keys.join(stored, "digest").where(~F.col("id").eqNullSafe(F.col("refers_to"))).select("id", "digest", "refers_to")


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write every row of ``pages`` as a WARC record under ``folder``; returns ``path`` and ``records`` per archive.

    The result is lazy and writes the archives each time it runs: store it once and
    read the stored table.  A null payload is written as an empty one, a null
    address as an empty one, and a missing id is missing again when read; rows that
    repeat an id are written as often.  Further columns are ignored.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    known = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"))
    revisits = with_revisits(known, least_bytes).select(F.col("id").alias("own"), F.col("digest").alias("same"), "refers_to")
    rows = known.join(revisits, (F.col("digest") == F.col("same")) & F.col("id").eqNullSafe(F.col("own")), "left").select(
        F.col("id").cast("string"), "uri", "payload", F.col("refers_to").cast("string")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        stream, path, records, done = None, "", 0, []
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None:
                    store.create_dir(root, recursive=True)
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(path, compression=None)
                stream.write(format_record(record_id or "", uri or "", (payload or "").encode(), refers_to))
                records += 1
                if stream.tell() > ARCHIVE_BYTES:
                    stream.close()
                    done.append((path, records))
                    stream = None
        if stream is not None:
            stream.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"]
        )

    return rows.mapInArrow(run, "path string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of the archives listed in ``archives(path)``, one task per archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD_SCHEMA.split(", ")]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for record in read_records(stream):
                        held.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD_SCHEMA)
