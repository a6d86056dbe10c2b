"""Web archives (WARC 1.1): writing pages without repeating equal payloads, and sequential reading.

Each record is one gzip member. A page whose payload equals that of a page with a smaller id is
stored as a revisit record, which keeps the HTTP headers and refers to the other page's response.
The reader decompresses a file piece by piece, so its memory does not grow with the file, frames
records by their content length and verifies the payload digest of every response.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.stores import new_file, open_store

RECORD_URI = "urn:page:"
READ_BYTES = 1 << 20
# Most tasks spend their time in compression; the lowest level costs a tenth in size.
COMPRESSION = 1


def digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def make_record(page_id: int, url: str | None, payload: bytes, payload_bytes: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One record with its HTTP headers; a revisit (``refers_to`` given) carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # A line break in an address would end its header field early.
    target = "".join((url or f"{RECORD_URI}{page_id}").split())
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{RECORD_URI}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{RECORD_URI}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as ``<part>.warc.gz`` files in a new or empty folder.

    The payload is the html in UTF-8, empty for null. Of equal payloads of ``least_bytes`` or more
    the page with the smallest id is the response and the others are revisits of it; smaller
    payloads are always responses. Of rows that share that id and payload one is the response. A page
    without an id is an error. ``date`` is the capture time that records state (YYYY-MM-DDThh:mm:ssZ).
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= least_bytes
    # Only payloads that occur twice need a partner, so the table joined back stays small.
    first = rows.where(large).groupBy(F.col("digest").alias("same")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, large & (F.col("digest") == F.col("same")), "left").drop("same")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        with new_file(folder, f"{part:06d}.warc.gz") as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "first_id"))):
                    page_id, url, payload, digest, first_id = row
                    if page_id is None:
                        raise ValueError("a page without an id can't be archived")
                    refers_to = None if first_id in (None, page_id) else first_id
                    record = make_record(page_id, url, payload, len(payload), digest_text(digest), refers_to, date)
                    squeeze = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                    out.write(squeeze.compress(record) + squeeze.flush())
                    count += 1
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_records": pa.array([count], pa.int64())})

    joined.mapInArrow(write, "part int, n_records long").write.parquet(f"{folder}/manifest")


def members(source, size: int = READ_BYTES) -> Iterator[bytes]:
    """The contents of each gzip member of a stream, decompressed as the stream is read."""
    unpack, parts, data, begun = zlib.decompressobj(31), [], b"", False
    while data or (data := source.read(size)):
        parts.append(unpack.decompress(data))
        data, begun = b"", True
        if unpack.eof:
            data = unpack.unused_data
            yield b"".join(parts)
            unpack, parts, begun = zlib.decompressobj(31), [], False
    if begun:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields (names in lower case) and its block, framed by the content length."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError("not an archive record")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError("a record is shorter than its content length")
    return fields, rest[:size]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record of the ``.warc.gz`` files in a folder.

    Columns: page_id and refers_to (from record ids written here, else null), record_type, url,
    payload_digest (bare base32 SHA-1), payload_bytes (of the full payload, for revisits as well)
    and payload (null for revisits). A response whose payload differs from its digest is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    files = files.repartition(max(1, files.count()))
    kinds = {"page_id": "long", "record_type": "string", "refers_to": "long", "url": "string",
             "payload_digest": "string", "payload_bytes": "long", "payload": "binary"}

    def own_id(text: str | None) -> int | None:
        name = (text or "").strip("<>").removeprefix(RECORD_URI)
        return int(name) if name.lstrip("-").isdecimal() else None

    def parse(record: bytes) -> tuple | None:
        fields, block = parse_record(record)
        kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind not in ("response", "revisit"):
            return None
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            lengths = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size, payload = int(lengths[0]) if lengths else None, None
        elif digest and digest_text(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(f"the payload of {fields.get('warc-record-id')} differs from its digest")
        return (own_id(fields.get("warc-record-id")), kind, own_id(fields.get("warc-refers-to")),
                fields.get("warc-target-uri"), digest, size, payload)

    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, arrow[k]) for c, k in zip(zip(*rows), kinds.values())], [*kinds])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = open_store(path)
            with store.open_input_stream(name, compression=None) as source:
                rows, size = [], 0
                for record in members(source):
                    if row := parse(record):
                        rows.append(row)
                        size += len(record)
                    if size > 8 * READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(read, ", ".join(f"{k} {v}" for k, v in kinds.items()))
