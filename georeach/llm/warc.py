"""Web archives (WARC) without repeated payloads.

Headers are shuffled by payload digest, never the payloads themselves; the
first capture of a payload becomes a response record, and the others are joined
to it and become revisit records that refer to it and carry no payload. The archives are written anew with
fresh headers by Spark's text writer, whose line separator is the blank lines
that end a WARC record, and are read back by content length.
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

from ..session import work_dir
from .words import broadcast_upto, saved, table

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 32 << 20  # of payload in a file, on average; one task reads a file
BROADCAST_DIGESTS = 500_000  # of repeated payloads, some 100 bytes each; beyond it the join is left to Spark
FIELDS = "page_id long, record_type string, payload_digest string, payload_bytes long"


def digest(payload: Column) -> Column:
    """SHA-1 in base32: four digits for every five of the hex form."""
    hexed = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolved(pages: DataFrame) -> tuple[DataFrame, int]:
    """`pages` (page_id, url, payload) with payload_digest, first_id and first_url of the first capture, and the mean payload size."""
    known = pages.withColumn("payload_digest", digest(F.col("payload")))
    header = F.struct(F.col("page_id").isNull(), "page_id", "url")
    size = F.octet_length("payload").cast("long")
    captures = known.groupBy("payload_digest").agg(F.min(header).alias("first"), F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"))
    captures = saved(captures, "payload-digests")
    total = captures.agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).first()
    # Payloads seen once are their own first capture, so only the others are looked up.
    repeated = broadcast_upto(captures.where("n > 1").select("payload_digest", "first"), BROADCAST_DIGESTS)
    first = lambda c: F.when(F.col("first").isNull(), F.col(c)).otherwise(F.col(f"first.{c}"))
    found = known.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", first("page_id").alias("first_id"), first("url").alias("first_url")
    )
    return found, (total["bytes"] or 0) // (total["n"] or 1)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write one record per row of `pages` (page_id, url, payload) to gzipped WARC files in the new folder `path`."""
    pages, mean_bytes = resolved(pages)
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    uri = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"\s", "%20")
    block = F.when(is_first, F.concat(F.lit(HTTP), "payload")).otherwise(F.lit(HTTP))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_first, "response").otherwise("revisit")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(is_first, "").otherwise(
            F.concat(
                line("WARC-Profile", F.lit(PROFILE)),
                line("WARC-Refers-To", record_id(F.col("first_id"))),
                line("WARC-Refers-To-Target-URI", uri(F.col("first_url"))),
            )
        ),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_BYTES // (mean_bytes + 1024) + 1).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content block of every record of a gzipped WARC file."""
    with gzip.open(io.BytesIO(archive)) as f:
        while version := f.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := f.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, f.read(int(headers["content-length"]))
            f.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, payload_digest, payload_bytes) of every record under `path`.

    Digest and size of a response are taken from its payload; a revisit has
    the digest of its header and no size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "record_type", "payload_digest", "payload_bytes"]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in records(content.as_py()):
                    page, kind = headers["warc-record-id"][10:-1], headers["warc-type"]
                    payload = block.partition(b"\r\n\r\n")[2]
                    sha = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else headers["warc-payload-digest"][5:]
                    rows.append((None if page == "none" else int(page), kind, sha, len(payload) if kind == "response" else None))
                columns = list(zip(*rows)) or [()] * 4
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, FIELDS)


def archived_pages(spark: SparkSession, root: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives, read them back, and tell for each page how it is stored.

    A null page is an empty payload. Rows that repeat the smallest id of a
    payload are all responses. Pages without an id are responses only if no
    page with an id has their payload, and then refer to none.
    """
    pages = table(spark, root, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    path = work_dir(spark, "archives")
    write_archives(pages, path, date)
    stored = read_archives(spark, path)
    responses = stored.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.min("page_id").alias("response_id"), F.max("payload_bytes").alias("bytes")
    )
    return stored.join(responses, "payload_digest").select(
        "page_id",
        F.col("bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response_id")).alias("refers_to"),
    )
