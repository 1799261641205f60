"""Write pages as WARC archives and read archives back, damaged ones included.

The writer is one plan: Spark formats every record as text and writes it with
the text writer, so archives land in any store that Spark can write to. A
payload that occurs more than once is stored once; its other records are
revisits that name the page holding it. The reader checks every record. After
a failed check it searches for the next gzip member or version line that
starts a valid record, goes on from there and reports the bytes between as a
quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.work import map_batches, saved
from flowtally.session import fresh_folder

# An archive has this many pages of at most so many bytes, half as many of twice the size, and so on: 250 MB at most.
RECORDS_PER_ARCHIVE = 5_000
SMALL_PAGE_BYTES = 50_000
# Compressed bytes that are unpacked at once.
PIECE = 1 << 16
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"

ENTRY = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap", pa.string()),
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
ENTRY_DDL = (
    "archive string, offset bigint, length bigint, gap string, record_id string, url string, record_type string, "
    "refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32: four times ten hex digits as eight base-32 ones."""
    digits = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Null html is an empty payload, a null url an empty one; line ends in urls
    are percent-encoded. Of equal payloads of at least ``min_revisit_bytes``,
    the one with the largest page_id is stored and the others revisit it. Rows
    that repeat that page_id store it too, as do rows if none has a page_id.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = sha1_base32(payload)
    repeated = saved(
        pages.where(F.octet_length(payload) >= min_revisit_bytes).select(digest.alias("digest"), "page_id")
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and holder is not null").drop("n"),
        "warc-repeated",
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest")).join(repeated, "digest", "left")
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"), F.lit("\r\n\r\n"),
    )
    block = F.concat("http", F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit(f"\r\nWARC-Date: {when}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            urn("holder"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        # The text writer ends the record with the last line feed.
        F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r"),
    )
    doublings = lambda size: F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(size, F.lit(1)) / SMALL_PAGE_BYTES))).cast("int")
    # At most one size for each bit of a length.
    sizes = [row[0] for row in pages.select(doublings(F.octet_length(payload))).distinct().collect()]
    for size in sizes or [0]:
        (
            rows.where(doublings(F.octet_length("payload")) == size)
            .withColumns({"revisit": revisit, "http": http}).withColumn("block", block).select(record.alias("value"))
            .write.mode("append").option("maxRecordsPerFile", max(1, RECORDS_PER_ARCHIVE >> size)).text(folder)
        )


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The end and the contents of the record that starts at ``at``, or the check it failed."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return "header not ended"
    fields = _fields(data[at:head_end])
    size = fields.get("content-length", "")
    if not fields.get("warc-type") or not fields.get("warc-record-id"):
        return "no record type or id"
    if not re.fullmatch("[0-9]{1,18}", size):
        return "no content length"
    begin, end = head_end + 4, head_end + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return "record not ended where its length says"
    block, payload_bytes = data[begin:end], int(size)
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(head).get("content-length", "")
        payload_bytes = int(stated) if re.fullmatch("[0-9]{1,18}", stated) else len(payload)
    kind = fields.get("warc-type", "")
    stated_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = stated_digest if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if stated_digest and digest != stated_digest:
        return "payload digest differs"
    if kind != "revisit" and payload_bytes != len(payload):
        return "payload cut short"
    return end + 4, {
        "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": fields.get("warc-refers-to"), "payload_bytes": payload_bytes, "payload_digest": digest,
        "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[int, dict] | str:
    """As ``_record``, for the gzip member that starts at ``at``."""
    unpack, inside, end = zlib.decompressobj(31), bytearray(), at
    try:
        # In pieces, since what follows the member is handed back as a copy.
        while not unpack.eof and end < len(data):
            inside += unpack.decompress(data[end:end + PIECE])
            end = min(end + PIECE, len(data))
    except zlib.error:
        return "gzip member damaged"
    if not unpack.eof:
        return "gzip member cut short"
    found = _record(bytes(inside), 0) if inside.startswith(b"WARC/1.") else "no record in gzip member"
    return found if isinstance(found, str) else (end - len(unpack.unused_data), found[1])


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and the gaps between them."""
    at, lost, why = 0, None, ""
    while at < len(data):
        start = START.match(data, at)
        found = "no record starts here" if not start else _member(data, at) if start[0] == GZIP else _record(data, at)
        if isinstance(found, str):
            if lost is None:
                lost, why = at, found
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "gap": why}
            lost = None
        end, record = found
        yield {"offset": at, "length": end - at, **record}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "gap": why}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for every record and every gap of the archives in ``folder``, plain or gzipped by record.

    Gaps have ``gap``, the check that failed first, and no record fields. An
    empty folder or archive gives no rows. One task reads an archive whole, so
    archives should stay well under a gigabyte.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for entry in salvage(content.as_py()):
                    if not payloads:
                        entry.pop("payload", None)
                    rows.append({"archive": path.as_py()} | entry)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=ENTRY)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=ENTRY)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return map_batches(files, entries, ENTRY_DDL)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and say how each payload is held."""
    folder = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"), folder)
    page = lambda c: F.nullif(F.regexp_extract(c, "<urn:page:(.*)>", 1), F.lit("")).cast("long")
    return read_archives(spark, folder, payloads=False).where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "archive", "offset", "length",
    )
