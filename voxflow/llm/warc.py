"""Web archives (WARC 1.1) without repeated payloads.

Of records with equal payloads only one keeps its content; the others become revisit records that
refer to it. Only headers are shuffled to find them: payloads stay where they are until the archives
are written. An archive is a gzip text file that any WARC reader can open; its records are separated
as the format asks, so Spark's text writer produces it directly.

Reading checks every payload against its digest and fails on a damaged archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids are this plus the record's number.
ID_PREFIX = "urn:record:"
RECORDS_PER_ARCHIVE = 5_000
RECORD_SCHEMA = ("id long, record_type string, url string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide for each record whether it keeps its payload.

    ``headers`` has id, digest and payload_bytes. Of records with an equal digest and length, the one
    with the smallest id is a response and the others revisit it; records shorter than ``least_bytes``
    are all responses. Returns id and refers_to for the revisits alone.
    """
    headers = headers.filter(F.col("payload_bytes") >= least_bytes)
    # Counting first combines copies before the shuffle; only digests that repeat go on to the join.
    firsts = (headers.groupBy("digest", "payload_bytes").agg(F.min("id").alias("refers_to"), F.count("id").alias("n"))
              .filter("n > 1").drop("n"))
    return (headers.join(firsts, ["digest", "payload_bytes"]).filter("id <> refers_to")
            .select("id", "refers_to"))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write ``pages`` (id, url, html) as deduplicated archives into the new folder ``path``.

    Each row gives one record. A null html counts as empty, a record without url has no target, and
    line breaks in a url are left out. Rows that share an id are written with the same record id and
    are told apart by nothing else, so ids should be unique; a null id is an error.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select(F.coalesce("id", F.raise_error(F.lit("a record needs an id")).cast("long")).alias("id"),
                         F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("html"))
    facts = pages.select("id", "url", "html", F.octet_length("html").alias("payload_bytes"),
                         base32_sha1(F.encode("html", "UTF-8")).alias("digest"))
    revisits = resolve_revisits(facts.select("id", "digest", F.col("payload_bytes")), least_bytes).distinct()
    records = facts.join(revisits, "id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    block = F.concat("http", F.when(revisit, "").otherwise(F.col("html")))
    name = lambda number: F.concat(F.lit(f"<{ID_PREFIX}"), number.cast("string"), F.lit(">"))
    lines = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name(F.col("id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("refers_to")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF), F.col("block"))
    (records.withColumn("http", http).withColumn("block", block).select(lines.alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_archive).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive, in order; raises ValueError where it is damaged."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} has a wrong length")
        block.readline()
        http = _fields(block)
        payload, digest = block.read(), fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of record {fields['warc-record-id']} doesn't match its digest")
        number = lambda name: int(fields[name].strip("<>").removeprefix(ID_PREFIX)) if name in fields else None
        yield {"id": number("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
               "payload": None if revisit else payload, "payload_bytes": int(http["content-length"]),
               "payload_digest": digest, "refers_to": number("warc-refers-to")}


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives in a folder.

    Returns id, record_type, url, payload (null for revisits, or if not asked for), payload_bytes and
    payload_digest of the full payload, and refers_to. Each archive is read by one task, so archives
    should stay within an executor's memory.
    """
    session.ship_package(spark)
    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    held += len(record["payload"] or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if held > 16 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # The writer names archives *.txt.gz; a reader gets them whole, one per row.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to deduplicated archives and list what they hold.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, read from the archives.
    """
    path = session.new_run_dir(spark, "archives")
    write_archives(corpus.read(spark, tables, "pages").select(F.col("page_id").alias("id"), "url", "html"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
