"""Convert legacy ARC web archives to WARC.

An ARC file opens with a record that states its version and names the fields of all
record headers; each record is a header line of those fields and a block of the length it
declares. The converter reads both versions, plain or gzipped, and writes what a WARC file
needs besides: record ids (derived from archive and position, so a repeated task writes the
same), ISO timestamps, record types and payload digests. Payloads of at least
``MIN_REVISIT`` bytes that occur more than once are stored once; the other records become
revisits that refer to the stored one.

Archives are read and written whole, one per task at a time, by Spark's own readers and
writers; only ids and digests are shuffled, and archives at most once as they are stored.

Defined results: an empty folder gives no records; a header line that doesn't fit the
declared fields, or a block shorter than declared, fails the job and names the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl.llm.common import saved

MIN_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(content: bytes) -> io.BufferedIOBase:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Lower-cased header fields and payload of an HTTP response; no fields if it is none."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}, payload


@dataclass
class ArcRecord:
    """One record: its header by field name, its block, and the place of its header in the file."""

    header: dict[str, str]
    block: bytes
    position: int


def read_arc(name: str, content: bytes) -> Iterator[ArcRecord]:
    """The records of one archive of version 1 or 2; the first describes the file."""
    stream, fields, position = _open(content), [], 0
    while line := stream.readline():
        start, position = position, position + len(line)
        if not line.strip():
            continue  # the line feed after each block
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if not fields:
            # URL, address, date, type, [version 2: result, checksum, location, offset, file name,] length
            fields = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
            if len(values) == 10:
                fields[4:4] = ["Result-code", "Checksum", "Location", "Offset", "Filename"]
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{name}: the header at {start} doesn't have the fields {' '.join(fields)}")
        length = int(values[-1])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{name}: the record at {start} ends before its declared length")
        position += length
        header = dict(zip(fields, values))
        if header["URL"].startswith("filedesc:"):
            fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")  # after the version line
        yield ArcRecord(header, block, start)


def record_id(archive: str, position: int) -> str:
    """A WARC record id that depends only on where the record was."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def iso_date(digits: str) -> str:
    """``YYYYMMDDhhmmss`` as WARC writes it; missing parts count as their first value."""
    full = digits[:14] + "00000101000000"[len(digits[:14]) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def to_warc(archive: str, record: ArcRecord, refers_to: str | None) -> bytes:
    """The WARC record without the two empty lines that end it."""
    url, block = record.header["URL"], record.block
    fields, payload = split_http(block)
    if url.startswith("filedesc:"):
        kind, media, block = "warcinfo", "application/warc-fields", f"isPartOf: {url}\r\n".encode()
    elif refers_to:
        kind, media = "revisit", "application/http; msgtype=response"
        block = block[: len(block) - len(payload)]
    elif fields:
        kind, media = "response", "application/http; msgtype=response"
    else:
        kind, media = "resource", record.header["Content-type"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id(archive, record.position)}",
        f"WARC-Date: {iso_date(record.header['Archive-date'])}",
    ]
    if kind != "warcinfo":
        lines += [
            f"WARC-Target-URI: {url}",
            f"WARC-IP-Address: {record.header['IP-address']}",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        ]
    if kind == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {refers_to}"]
    lines += [f"Content-Type: {media}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


@dataclass
class WarcRecord:
    header: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def read_warc_file(name: str, content: bytes) -> Iterator[WarcRecord]:
    """The records of one WARC file, plain or gzipped, with lower-cased header names."""
    stream = _open(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record where one should begin")
        header = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            header[key.strip().lower()] = value.strip()
        block = stream.read(int(header["content-length"]))
        if len(block) < int(header["content-length"]):
            raise ValueError(f"{name}: a record ends before its declared length")
        yield WarcRecord(header, block)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``most`` bytes of binary values."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes)) + 200
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def convert_archives(spark: SparkSession, source: str, target: str, newest: Column | None = None) -> None:
    """Write the ARC files under ``source`` as gzipped WARC files under ``target``, a new folder.

    ``newest`` orders records with equal payloads; the greatest is the one that is stored. It may
    use ``url, date, http`` (a map of the HTTP header fields), ``archive`` and ``position``. Default:
    the latest date.
    """
    key_schema = pa.schema(
        [
            ("archive", pa.string()),
            ("position", pa.int64()),
            ("id", pa.string()),
            ("url", pa.string()),
            ("date", pa.string()),
            ("http", pa.map_(pa.string(), pa.string())),
            ("digest", pa.binary()),
        ]
    )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(*batch.columns):
                    name = path.as_py()
                    for r in read_arc(name, content.as_py()):
                        fields, payload = split_http(r.block)
                        if fields and len(payload) >= MIN_REVISIT:
                            digest = hashlib.sha1(payload).digest()
                            yield name, r.position, record_id(name, r.position), r.header["URL"], r.header["Archive-date"], list(fields.items()), digest

        yield from _batches(rows(), key_schema)

    newest = F.col("date") if newest is None else newest
    files = _files(spark, source)
    found = saved(
        files.mapInArrow(
            keys, "archive string, position long, id string, url string, date string, http map<string,string>, digest binary"
        ).select("archive", "position", "id", "digest", newest.alias("newest")),
        "payloads",
    )
    stored = (
        found.groupBy("digest")
        .agg(F.max(F.struct("newest", "archive", "position", "id"))["id"].alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = (
        found.join(stored, "digest")
        .where("id <> stored")
        .groupBy(F.col("archive").alias("of"))
        .agg(F.collect_list(F.struct("position", "stored")).alias("revisits"))
    )
    revisits = saved(revisits, "revisits")  # so that Spark broadcasts the list while it is small, and archives stay
    record_schema = pa.schema([("record", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content, known in zip(*batch.columns):
                    name, refers_to = path.as_py(), {r["position"]: r["stored"] for r in known.as_py() or ()}
                    for r in read_arc(name, content.as_py()):
                        yield (to_warc(name, r, refers_to.get(r.position)),)

        yield from _batches(rows(), record_schema)

    (
        files.join(revisits, F.col("path") == F.col("of"), "left")
        .select("path", "content", "revisits")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))  # the bytes stay as they are
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(target)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record of the WARC files under ``path``.

    ``id, type, url, date, http`` (a map of the HTTP header fields), ``payload_digest`` (bare hex),
    ``refers_to`` (a record id), and ``payload``, null for revisits.
    """
    text = ["id", "type", "url", "date", "payload_digest", "refers_to"]
    schema = pa.schema([*((c, pa.string()) for c in text), ("http", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    names = ["record-id", "type", "target-uri", "date", "payload-digest", "refers-to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(*batch.columns):
                    for r in read_warc_file(path.as_py(), content.as_py()):
                        if r.header["warc-type"] != "warcinfo":
                            fields, payload = split_http(r.block)
                            values = [r.header.get(f"warc-{n}") for n in names]
                            values[4] = values[4] and values[4].removeprefix("sha1:")
                            yield *values, list(fields.items()), None if values[1] == "revisit" else payload

        yield from _batches(rows(), schema)

    columns = ", ".join([*(f"{c} string" for c in text), "http map<string,string>", "payload binary"])
    return _files(spark, path).mapInArrow(read, columns)
