"""Deduplicated WARC archives of web pages.

Of all pages with the same payload, one keeps it as a response record. The
others become revisit records, which name that response and carry no payload.
Archives are written by Spark's text writer, whose line separator is the one
that ends a WARC record, so they reach any file system that Spark writes to.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.common import stored, whole_text

# Smaller payloads are stored every time; a revisit record would save nothing.
LEAST_PAYLOAD = 1000
# An archive file holds about this many bytes of payload.
FILE_BYTES = 32 << 20
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A stable identifier in the form of a UUID, so that a repeated task writes the same record."""
    name = F.md5(F.concat_ws("/", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Each page with its payload's digest and size, and the page that keeps the payload for it.

    ``refers_to`` is null for pages that keep their own payload: the largest
    ``page_id`` among equal payloads (each of its rows, if repeated), and
    payloads below ``LEAST_PAYLOAD`` bytes. A null html counts as empty.
    """
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                           whole_text(pages, "html").alias("payload"))
    records = records.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"),
                             F.sha1("payload").alias("payload_digest"))
    originals = stored(records.where(F.col("payload_bytes") >= LEAST_PAYLOAD).groupBy("payload_digest")
                       .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                       .where((F.col("copies") > 1) & F.col("original").isNotNull()).drop("copies"), "originals")
    return (records.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
            .drop("original"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per page below ``folder``, in files of bounded size."""
    records = resolve_revisits(pages)
    size = pages.agg(F.avg(F.octet_length("html").cast("double"))).first()[0] or 1.0
    revisit = F.col("refers_to").isNotNull()
    digest, payload = F.col("payload_digest"), F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")),
                                                        ("Content-Length", F.col("payload_bytes"))), F.lit("\r\n"))
    block = F.concat(http, payload)
    head = _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("page_id"), digest)),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), digest))),
        ("Page-ID", F.col("page_id")),
        ("Refers-To-Page-ID", F.col("refers_to")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)))
    (records.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / max(1.0, size)))).text(folder))


def records_in(archive: bytes) -> Iterator[tuple]:
    """The records of one archive as rows of ``RECORD_SCHEMA``."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        block = archive[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + 4
        http, payload = block.split(b"\r\n\r\n", 1)
        kind = fields["WARC-Type"]
        if kind == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            size = int(http.rsplit(b"Content-Length: ", 1)[1])
            digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
        page, original = (int(fields[f]) if f in fields else None for f in ("Page-ID", "Refers-To-Page-ID"))
        yield page, fields.get("WARC-Target-URI"), kind, original, size, digest, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder``; size and digest of responses come from the payload itself."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(records_in(zlib.decompress(content.as_py(), wbits=47)))
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows[at:at + 1000]), kinds)], names)

    return (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_SCHEMA))
