"""Web archives (WARC) compressed with a dictionary of their own records.

Pages are written as WARC/1.1 records, a payload stored once: the page with
the largest id keeps it as a response record, its copies become revisit
records that refer to it. A Zstandard dictionary is built from a bounded
sample of the records. Every archive file begins with a skippable frame that
holds the dictionary, followed by one compressed frame a record, so each file
can be read on its own and each record from its offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.spans import encoded
from weekledger.llm.storage import stored
from weekledger.session import job_dir

MIN_SHARED_BYTES = 0
FILE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 2_000
SAMPLE_BYTES = 8 << 20
DICTIONARY_FRAME = 0x184D2A5D
_ID = "<urn:uuid:{}>"
_RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                  "payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, the form WARC digest headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, refers_to: int | None, payload_digest: str, payload: bytes, size: int) -> bytes:
    """One response record, or a revisit of the page ``refers_to``.

    The record's block holds the HTTP headers, whose Content-Length is the
    payload's full size, and for a response the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _record_id(page_id: int) -> str:
    return _ID.format(uuid.UUID(int=page_id & (1 << 64) - 1))


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id[len("<urn:uuid:"):-1]).int
    return number - (1 << 64) if number >> 63 else number


def _parsed(stream: BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a decompressed archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} is cut short")
        yield head, block


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the records of about ``SAMPLE_PAGES`` pages, at most
    ``SAMPLE_BYTES`` of them; b"" for too few records to learn from."""
    share = SAMPLE_PAGES / max(1, pages.count())
    sample = pages.filter(F.col("html").isNotNull() & (F.length("html") > 0)
                          & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)).select("page_id", "url", "html")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encoded(batch.column(2)), strict=True):
                if size + len(html) <= SAMPLE_BYTES:
                    records.append(record(page_id, url, None, digest(html), html, len(html)))
                    size += len(html)
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if len(records) >= 8 else b""
        except zstandard.ZstdError:  # the records have too little in common
            data = b""
        yield pa.RecordBatch.from_pydict({"data": pa.array([data], pa.binary())})

    # Only the sample meets in one task; the pages are read by many.
    return bytes(sample.repartition(1).mapInArrow(train, "data binary").first()[0])


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record into
    new files under ``folder``, a URI that all tasks reach, and return the
    files (path, records).

    A null page has an empty payload. Pages without a page_id are left out:
    records are named by it. Only files listed in the result belong
    to the archive: a task that is run again writes files of its own.
    """
    pages = pages.filter("page_id is not null")
    dictionary = build_dictionary(pages)
    own = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"),
                       F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    # Copies meet by digest: counted within each task first, then joined back
    # for payloads that do repeat.
    repeated = (own.filter(F.col("size") >= min_shared_bytes).groupBy("sha1", "size")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))
    marked = (own.join(repeated, ["sha1", "size"], "left")
              .select("page_id", "url", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"), "sha1", "size",
                      F.when(F.col("kept").isNull() | (F.col("kept") == F.col("page_id")), F.col("html")).alias("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, refers_to, sha1, full, payload in zip(*(c.to_pylist() for c in batch.columns[:5]), encoded(batch.column(5)), strict=True):
                if out is None:
                    name, records, size = f"{base}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = system.open_output_stream(name)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = packer.compress(record(page_id, url, refers_to, base64.b32encode(bytes.fromhex(sha1)).decode(), payload, full))
                out.write(frame)
                records, size = records + 1, size + len(frame)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield _listed(name, records)
        if out is not None:
            out.close()
            yield _listed(name, records)

    return stored(marked.mapInArrow(write, "path string, records long"), "warc_files").withColumn("folder", F.lit(folder))


def _listed(path: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archive ``files`` (path, folder), one row each.

    Payload digests are checked against the headers. ``payload`` is null for
    revisits, and for all records unless ``payloads`` is set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, _ = fs.FileSystem.from_uri(folder)
                yield from _batches(_records(system, path), payloads)

    count = max(1, files.count())
    return files.select("path", "folder").repartition(count, "path").mapInArrow(read, _RECORD_SCHEMA)


def _records(system: fs.FileSystem, path: str) -> Iterator[tuple]:
    with system.open_input_stream(path) as source:
        start = source.read(8)
        magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
        known = zstandard.ZstdCompressionDict(source.read(size)) if magic == DICTIONARY_FRAME else None
        if known is None:
            source.close()
            source = system.open_input_stream(path)
        stream = BufferedReader(zstandard.ZstdDecompressor(dict_data=known).stream_reader(source, read_across_frames=True), 1 << 16)
        for head, block in _parsed(stream):
            http, _, payload = block.partition(b"\r\n\r\n")
            full = int(http.rpartition(b"Content-Length:")[2])
            expected = head["warc-payload-digest"].removeprefix("sha1:")
            revisit = head["warc-type"] == "revisit"
            if not revisit and (len(payload) != full or digest(payload) != expected):
                raise ValueError(f"record {head['warc-record-id']} doesn't match its digest")
            yield (_page_id(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
                   _page_id(head["warc-refers-to"]) if revisit else None, expected, full, None if revisit else payload)


def _batches(rows: Iterator[tuple], payloads: bool, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    held, size = [], 0
    for row in rows:
        held.append(row if payloads else (*row[:6], None))
        size += 200 + len(held[-1][6] or b"")
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and list every record:
    page_id, payload_bytes, payload_digest, record_type and refers_to."""
    folder = job_dir(spark, "warc")
    files = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder if "://" in folder else f"file://{folder}")
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
