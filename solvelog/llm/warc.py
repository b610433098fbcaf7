"""Web archives (WARC) compressed record by record with a Zstandard dictionary.

Web pages repeat the same markup, which single small records can't make use of. Each archive
therefore trains a dictionary on records of its own and carries it in a skippable frame at its start;
every record is a frame of its own behind it, so it can be read alone. This is the public layout for
.warc.zst files. A page with the same payload as another one is a revisit: it keeps its headers and
refers to the page that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.files import create, open_random
from solvelog.llm.tables import run_folder, stored
from solvelog.sources.tables import read_table

#: Marks the frame that holds the dictionary.
DICTIONARY = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: An archive's dictionary is trained on its first records, up to so many bytes.
SAMPLE_BYTES = 4 << 20
READ_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def headers(first: str, fields: dict[str, str | int | None]) -> bytes:
    clean = (f"{name}: {' '.join(str(value).splitlines())}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first, *clean, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the response's headers and no payload."""
    block = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URI}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of common content, or none where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(sink, records: Iterator[bytes]) -> int:
    """Write records to a new archive; returns how many."""
    first: list[bytes] = []
    size = 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    trained = train_dictionary(first)
    if trained:
        content = trained.as_bytes()
        sink.write(struct.pack("<II", DICTIONARY, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    count = 0
    for some in (first, records):
        for one in some:
            sink.write(compressor.compress(one))
            count += 1
    return count


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one after the other."""
    data = source.read(8)
    trained = None
    if len(data) == 8:
        magic, size = struct.unpack("<II", data)
        if magic == DICTIONARY:
            trained, data = zstandard.ZstdCompressionDict(source.read(size)), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or source.read(READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            more = source.read(READ_BYTES)
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(more))
        data = frame.unused_data
        yield b"".join(parts)


def parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, rest


def page_number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(PAGE_URI)
    return int(digits) if digits else None


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, full payload size, payload digest, type, and the page that a revisit refers to."""
    fields, block = parse_headers(data)
    http, payload = parse_headers(block[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != int(http["content-length"]) or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    refers_to = page_number(fields.get("warc-refers-to"))
    return page_number(fields["warc-record-id"]), int(http["content-length"]), digest, fields["warc-type"], refers_to


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """pages(page_id, url, html) -> archives in `folder`; returns them as (path, records).

    Of pages with equal payloads of at least `least_bytes`, the one with the largest page_id holds the
    payload (all rows with that page_id, if it repeats); the others refer to it. A null html is an
    empty payload. Pages without a page_id are never referred to. Further columns are ignored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    held = large.groupBy("digest").agg(F.max("page_id").alias("held_by"), F.count("*").alias("pages"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("held_by")), F.col("held_by"))
    placed = rows.join(held.where("pages > 1").drop("pages"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        records = (
            record(*row, date) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        first = next(records, None)
        if first is not None:
            with create(path) as sink:
                count = write_archive(sink, chain([first], records))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return placed.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """archives(path) -> a row per record. Tasks read whole archives, a record at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with open_random(path) as source:
                rows = [parse_record(one) for one in read_archive(source)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    folder = run_folder(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), f"{folder}/data")
    return read_archives(stored(archives, folder, "archives"))
