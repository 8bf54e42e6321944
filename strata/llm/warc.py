"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Archives hold one gzip member per record.  The reader checks every record.
Where a check fails it searches for the next gzip member or version line, goes
on there, and reports the bytes in between as a gap instead of giving up the file.
"""

from __future__ import annotations

import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import whole_text

log = logging.getLogger(__name__)

# An empty gzip member.  Spark's text writer ends each row with a separator; this one leaves a valid file.
EMPTY_MEMBER = bytes.fromhex("1f8b0800000000000003" "0300" "00000000" "00000000").decode("latin-1")

START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
VERSION = re.compile(rb"WARC/\d\.\d\r\n")


def write_archives(
    pages: DataFrame,
    path: str,
    captured: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    shared_from: int = 100,
    records_per_file: int = 1000,
) -> None:
    """Write one record per page to archives in the folder ``path``.

    Of pages with equal payloads of at least ``shared_from`` bytes, the one with
    the smallest id is stored and the others are revisit records that refer to
    it.  Null payloads are empty.  A page without id is stored in full unless
    another page with an id has its payload; repeated ids make repeated records.
    """
    time = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(whole_text(html_col), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    shared = (
        rows.where(F.octet_length("payload") >= shared_from)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        page("id"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), page("first"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit(f"\r\nWARC-Date: {time}\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit("\r\n\r\n"),
        http,
    )
    records = rows.select(F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
    members = records.mapInArrow(compress, "member binary").select(F.col("member").cast("string"))
    members.write.option("maxRecordsPerFile", records_per_file).option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER).text(path)


def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each record into a gzip member of its own."""
    for batch in batches:
        members = []
        for record in batch.column(0):
            gzip = zlib.compressobj(1, wbits=31)
            members.append(gzip.compress(record.as_buffer()) + gzip.flush())
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def inflate(data: memoryview, start: int) -> tuple[bytes, int | None]:
    """The content and the end of the gzip member at ``start``.

    Of a damaged or cut-off member, the end is None and the content is what
    stands before the damage.
    """
    gzip, parts, at, chunk = zlib.decompressobj(wbits=31), [], start, 1 << 14
    try:
        while not gzip.eof and at < len(data):
            parts.append(gzip.decompress(data[at : at + chunk]))
            at += chunk
    except zlib.error:
        # Go through the failing chunk again byte by byte, so that nothing sound is lost.
        gzip = zlib.decompressobj(wbits=31)
        for i in range(start, at, chunk):
            gzip.decompress(data[i : i + chunk])
        try:
            for i in range(at, min(at + chunk, len(data))):
                parts.append(gzip.decompress(data[i : i + 1]))
        except zlib.error:
            pass
        return b"".join(parts), None
    return b"".join(parts), min(at, len(data)) - len(gzip.unused_data) if gzip.eof else None


def parse(data: memoryview, at: int) -> tuple[dict, memoryview, int] | None:
    """Headers, block and end of the plain record at ``at``, or None if a check fails.

    Checked are the version line, the stated length, the two line ends behind
    the block and, where a full payload and its SHA-256 are there, that digest.
    """
    if not VERSION.match(data, at) or not (end := re.compile(rb"\r\n\r\n").search(data, at)):
        return None
    lines = bytes(data[at : end.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    if not (length := headers.get("content-length", "")).isdecimal():
        return None
    block = data[end.end() : end.end() + int(length)]
    stop = end.end() + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    payload = split_http(block)[1]
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "response" and kind == "sha256" and hashlib.sha256(payload).hexdigest() != digest:
        return None
    return headers, block, stop + 4


def split_http(block: memoryview) -> tuple[str, memoryview]:
    """The head of an HTTP message and its payload; a block of another kind is all payload."""
    if bytes(block[:5]) == b"HTTP/" and (end := re.compile(rb"\r\n\r\n").search(block)):
        return bytes(block[: end.start()]).decode("latin-1"), block[end.end() :]
    return "", block


def salvage(data: memoryview, inside: int | None = None) -> Iterator[dict]:
    """All sound records of an archive, and a gap for every stretch of bytes between them that is not.

    ``inside`` is the place of the gzip member that ``data`` comes from; what it
    holds is reported at that place.
    """
    at, lost = 0, None
    while at < len(data):
        found, end = [], None
        if data[at : at + 3] == b"\x1f\x8b\x08" and inside is None:
            content, end = inflate(data, at)
            found = salvage(memoryview(content), at)
            if end is None:
                # What the member holds before its damage; the gap that follows covers the rest.
                yield from (row for row in found if "headers" in row)
                found = []
        elif record := parse(data, at):
            http, payload = split_http(record[1])
            place = at if inside is None else inside
            found, end = [{"offset": place, "length": record[2] - at, "headers": record[0], "http": http, "payload": bytes(payload)}], record[2]
        if end is None:
            lost = at if lost is None else lost
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
        if lost is not None and (end is not None or at >= len(data)):
            yield {"offset": lost if inside is None else inside, "length": at - lost}
            lost = None
        yield from found
        at = at if end is None else end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in the folder ``path``, plain or compressed, record by record.

    Returns ``file, offset, length, headers, http, payload``.  Gaps are rows
    whose ``headers`` are null; ``take_stock`` logs and stores them.  A
    file is read as a whole, so archives should fit a task's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(memoryview(content.as_buffer()).cast("B")):
                    rows.append({**row, "file": name.as_py(), "headers": list(row["headers"].items()) if "headers" in row else None})
                    size += len(row.get("payload", b""))
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, offset bigint, length bigint, headers map<string,string>, http string, payload binary")


def take_stock(archive: DataFrame, path: str) -> DataFrame:
    """Store which records and gaps an archive has, and return the stored table without payloads.

    The folder ``path`` then holds ``file, offset, length, headers, http``, so
    the archives are read once.  Gaps, whose ``headers`` are null, are logged
    with their number and bytes, and the longest ones by place.
    """
    archive.drop("payload").write.parquet(path)
    stock = archive.sparkSession.read.parquet(path)
    gaps = stock.where("headers IS NULL")
    count, size = gaps.agg(F.count("*"), F.sum("length")).first()
    if count:
        log.warning("%d gaps with %d bytes in the archives; all are listed in %s", count, size, path)
        for gap in gaps.orderBy(F.desc("length"), "file", "offset").limit(20).collect():
            log.warning("gap of %d bytes at %d of %s", gap["length"], gap["offset"], gap["file"])
    return stock


def page_records(archive: DataFrame) -> DataFrame:
    """The pages of an archive: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are those of the full payload, also for revisit records.
    """
    header = F.col("headers")

    def page(name: str) -> Column:
        return F.regexp_extract(header[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return archive.where(header.isNotNull()).select(
        page("warc-record-id").alias("page_id"),
        F.regexp_extract("http", r"(?i)\nContent-Length: *(\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.substring_index(header["warc-payload-digest"], ":", -1).alias("payload_digest"),
        header["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
