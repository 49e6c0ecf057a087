"""Web archives packed in ZIP files: written by Spark tasks, read back by byte ranges.

An archive is a ZIP file (the WACZ layout) with two stored members: gzipped WARC
records under `archive/` and an index of their places under `indexes/`. Since
members are stored, not compressed again, a record can be fetched with one range
read at "start of the member + offset in the index"; nothing is extracted.
The reader parses the ZIP directories itself, ZIP64 ones included, from the end
of the file, so it never reads more than the directory, the index and the
records asked for.

Files are reached through Arrow's file systems, so the folder may be a shared
mount or an object store. Every task attempt writes files of its own name, and
only those of finished attempts are listed, so lost executors leave no half
archive in the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.sources.storage import materialize, run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MAX_ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local URIs with one slash."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return pyarrow.fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzipped record: a response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> dict[str, object]:
    """Fields of one unpacked record; a payload that does not match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page_of = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and len(urn) > len("<urn:page:>") else None
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


class ArchiveWriter:
    """One archive in the making; the ZIP file is a stream, so it can go to stores that only append."""

    def __init__(self, folder: str, name: str):
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        self.uri = f"{folder}/{name}.wacz"
        self.stream = files.open_output_stream(f"{base}/{name}.wacz")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)
        self.at, self.lines = 0, []

    def add(self, url: str | None, record: bytes) -> None:
        self.member.write(record)
        place = {"url": url, "offset": self.at, "length": len(record), "filename": RECORDS}
        self.lines.append(f"{quote(url or '-')} 19700101000000 {json.dumps(place)}\n")
        self.at += len(record)

    def close(self) -> dict[str, list]:
        self.member.close()
        self.zip.writestr(INDEX, "".join(sorted(self.lines)))
        self.zip.close()
        self.stream.close()
        return {"archive": [self.uri], "records": [len(self.lines)]}


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages (page_id long, url, html) to archives; returns one row per archive: its URI and number of records.

    Of pages with equal payloads the one with the largest page_id is written
    in full and the others as revisits of it. A null html is an empty payload.
    If a page_id comes twice with the same payload, both are written in full.
    No rows give no archives.
    """
    spark = pages.sparkSession
    target = f"{(folder or run_dir(spark)).rstrip('/')}/archives-{uuid.uuid4().hex}"
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    # Written first: Spark splits a digest that many pages share only if both sides come straight from a shuffle.
    first = materialize(rows.groupBy("digest").agg(F.max("page_id").alias("response")))
    same = F.col("response").isNull() | F.col("page_id").eqNullSafe(F.col("response"))
    rows = rows.join(first, "digest").select("page_id", "url", "html", F.when(~same, F.col("response")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, archive, n = TaskContext.get(), None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    archive, n = ArchiveWriter(target, f"{task.partitionId():06d}-{task.taskAttemptId()}-{n}"), n + 1
                archive.add(row["url"], warc_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]))
                if archive.at >= MAX_ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict(archive.close())
                    archive = None
        if archive is not None:
            yield pa.RecordBatch.from_pydict(archive.close())

    return materialize(rows.mapInArrow(run, "archive string, records long"))


def read_at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member, from the central directory at the end of the file.

    Sizes, offsets and counts that do not fit the old fields stand in the
    ZIP64 records. Compressed members are left out, as they have no ranges.
    """
    total = file.size()
    tail_at = max(0, total - 66_000)  # the end record and a comment of at most 65,535 bytes
    tail = read_at(file, tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    size, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        size, start = struct.unpack_from("<QQ", read_at(file, end64, 56), 40)

    members, directory, at = {}, read_at(file, start, size), 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, plain, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds only the fields that are full in the old record, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, local))
            extra = extra[4 + length :]
        if method == zipfile.ZIP_STORED:
            n_name_local, n_extra_local = struct.unpack("<HH", read_at(file, local + 26, 4))
            members[name] = (local + 30 + n_name_local + n_extra_local, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Byte ranges of the file that hold whole records, about RANGE_BYTES each."""
    members = zip_members(file)
    index = read_at(file, *members[INDEX]).decode()
    places = [json.loads(line.split(" ", 2)[2]) for line in index.splitlines()]
    start = stop = -1
    for first, last in sorted((members[p["filename"]][0] + p["offset"], p["length"]) for p in places):
        if first != stop or stop - start >= RANGE_BYTES:
            if start >= 0:
                yield start, stop
            start = first
        stop = first + last
    if start >= 0:
        yield start, stop


def gzip_members(data: bytes) -> Iterator[bytes]:
    """Unpack the gzip members that stand one after another, fed in pieces so that little is copied."""
    at, step = 0, 1 << 16
    while at < len(data):
        unpacker, out = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            piece = data[at : at + step]
            if not piece:
                raise ValueError("a record ends early")
            out.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(out)


RECORD_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose URIs stand in column `archive`; revisits have no payload.

    The indexes are read first, then ranges of records are dealt out to tasks,
    so one large archive is read by many of them.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                files, path = open_folder(uri)
                with files.open_input_file(path) as file:
                    ranges = list(record_ranges(file))
                yield pa.RecordBatch.from_pydict(
                    {"archive": pa.array([uri] * len(ranges), pa.string()), "start": pa.array([r[0] for r in ranges], pa.int64()), "stop": pa.array([r[1] for r in ranges], pa.int64())}
                )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = open_folder(row["archive"])
                with files.open_input_file(path) as file:
                    data = read_at(file, row["start"], row["stop"] - row["start"])
                records, held = [], 0
                for record in gzip_members(data):
                    records.append(parse_record(record))
                    held += len(record)
                    if held >= RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, held = [], 0
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    ranges = archives.select("archive").mapInArrow(locate, "archive string, start long, stop long")
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, "archive", "start").mapInArrow(
        fetch,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and report every record as read back."""
    records = read_archives(write_archives(pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
