"""Writing pages to WARC archives, and reading archives record by record.

An archive is a file of gzip members, one for each record.  A page whose
payload equals that of an earlier one is written as a ``revisit`` record,
which holds the HTTP headers and points to the response with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repasse.llm.stored import joined_evenly
from repasse.runtime import ship_package
from repasse.storage import new_table_path

CHUNK = 1 << 20
# Pages keep their number in the record id.
PAGE_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_DDL = (
    "archive string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass(frozen=True)
class WarcRecord:
    """A record: its header fields in lower case, and its block."""

    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP header fields and the payload; without HTTP the whole block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One page as a gzip member; a revisit when ``refers_to`` is given.  ``date`` is UTC, as in 2024-01-31T23:59:59Z."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        # A line break would end the header field.
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": PAGE_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    member = zlib.compressobj(wbits=31)
    data = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return member.compress(data) + member.flush()


def gzip_members(file: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, read in chunks of bounded size."""
    member, parts = zlib.decompressobj(wbits=31), []
    data = file.read(CHUNK)
    while data:
        parts.append(member.decompress(data))
        if member.eof:
            yield b"".join(parts)
            data, parts = member.unused_data, []
            member = zlib.decompressobj(wbits=31)
            data = data or file.read(CHUNK)
        else:
            data = file.read(CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has this digest; digests are optional, and only SHA-1 is checked."""
    algorithm, _, value = (digest or "").partition(":")
    return algorithm.lower() != "sha1" or value.upper() == sha1_base32(data)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an archive in order; an error if a length or digest is wrong."""
    for data in gzip_members(file):
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
        record = WarcRecord(fields, rest[:length])
        if not _matches(fields.get("warc-block-digest"), record.block):
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
        yield record


def _with_response_ids(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page with the same payload, null for that page itself."""
    hashed = pages.withColumn("sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    first = hashed.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    return joined_evenly(hashed, first, ["sha1"], "n").select(
        "page_id",
        "url",
        "html",
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("refers_to"),
    )


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in ``folder``, one per task.

    Returns the finished archives (``archive``, ``records``).  ``folder`` is a
    path or address that every executor reaches.  A task that runs again
    writes a new file, and only finished files are returned.  Of pages with
    equal payloads (null: empty) those with the smallest id are responses, the
    others revisits of it; pages without an id revisit one that has one.  Records
    carry the time at which the job began.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        records = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    payload = (html.as_py() or "").encode()
                    digest = sha1_base32(payload)
                    out.write(
                        record_bytes(page_id.as_py(), url.as_py(), payload, digest, refers_to.as_py(), date)
                    )
                    records += 1
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [records]})

    ship_package(pages.sparkSession)
    written = _with_response_ids(pages.select("page_id", "url", "html")).mapInArrow(
        write, "archive string, records long"
    )
    # The list of archives is stored, so that they are written once.
    path = new_table_path(pages.sparkSession, "warc_archives")
    written.write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives in column ``archive``, each archive read in sequence.

    Records of all types are read.  The payload is what follows the HTTP header,
    or the whole block where there is none.  Its digest and size are those of the
    whole payload, also for revisits, whose payload is null; they are null there
    if the archive doesn't tell them, as are a missing address or reference.  A
    record whose length or digest is wrong stops the job.  Without
    ``with_payload`` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.partition(" ")[0] for part in RECORDS_DDL.split(", ")]
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as file:
                    for record in read_records(file):
                        rows.append(_record_row(archive, record, with_payload))
                        held += len(record.block)
                        if held >= 16 * CHUNK:
                            yield _record_batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _record_batch(rows, names)

    ship_package(archives.sparkSession)
    n = max(1, archives.count())
    return archives.select("archive").repartition(n).mapInArrow(read, RECORDS_DDL)


def _record_row(archive: str, record: WarcRecord, with_payload: bool) -> tuple:
    fields, (http, payload) = record.fields, record.http()
    digest, size = fields.get("warc-payload-digest"), http.get("content-length")
    whole = fields["warc-type"] != "revisit"
    if whole:
        # The digest of a payload sent in parts may be that of the parts joined.
        if "transfer-encoding" not in http and not _matches(digest, payload):
            raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
        digest, size = digest or sha1_base32(payload), len(payload)
    return (
        archive,
        fields.get("warc-record-id"),
        fields["warc-type"],
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        digest and digest.removeprefix("sha1:"),
        None if size is None else int(size),
        payload if whole and with_payload else None,
    )


def _record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def page_number(record_id: str) -> F.Column:
    """The page id in a record id column; null where the page had none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive pages in the shared storage folder and describe each from its record."""
    archives = write_warc(pages, new_table_path(spark, "warc"))
    return read_warc(archives, with_payload=False).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
    )
