"""Writes pages as WARC archives and reads archives back as a table of chunks.

A payload is never handled as one block of bytes.  It is cut into segments, each a WARC record of
its own (`response` or `continuation`) and a row of the table: record id, segment number, bytes.
Equal payloads are stored once; later records only refer to the first (`revisit`).  Reading carries
a running SHA-1 from segment to segment.

Spark's text writer and reader do the work, so archives can lie on any file system Spark knows, and
a lost executor's files are written again.  All records of an archive name its id in their first
header field; together with the version line that is the separator on which the reader splits.
"""

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table
from calltone.session import new_run_folder

ship_by_value(__name__)

LEAST_SHARED_BYTES = 1000  # smaller payloads are stored each time
SEGMENT_CHARS = 1 << 15
CRLF = "\r\n"


def _record_start(archive_id: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def _header(name: str, value: Column) -> Column:
    """The header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def _urn(record: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), record.cast("string"), F.lit(">"))


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_shared_bytes: int) -> DataFrame:
    """Adds payload, its size and digest, and ``refers_to``: the record that stores an equal payload."""
    pages = (pages.withColumn("payload", F.coalesce(F.col(payload_col), F.lit("")))
             .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")}))
    # Only payloads that occur twice have a row here.  The size as second join column gives each
    # join side an exchange of its own, which can be split where many pages are equal.
    stored_by = (pages.filter(F.col("payload_bytes") >= least_shared_bytes).groupBy("digest")
                 .agg(F.max(id_col).alias("stored_by"), F.count("*").alias("n"), F.min("payload_bytes").alias("payload_bytes"))
                 .filter("n > 1").drop("n"))
    return (pages.join(stored_by, ["digest", "payload_bytes"], "left")
            .withColumn("refers_to", F.when(F.col("stored_by") != F.col(id_col), F.col("stored_by"))))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_shared_bytes: int = LEAST_SHARED_BYTES,
                   segment_chars: int = SEGMENT_CHARS) -> str:
    """Writes one record per page into the new folder ``path``; returns the archive's id.

    Of equal payloads of at least ``least_shared_bytes`` the page with the largest id stores the
    bytes.  A null payload counts as empty, a null URL gives a record without target.  Ids must
    not be null or repeat.  Line breaks in a URL are replaced by spaces.
    """
    archive_id = str(uuid.uuid4())
    rows = (with_revisits(pages, id_col, payload_col, least_shared_bytes)
            .withColumn("kind", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
            .withColumn("segments", F.when(F.col("kind") == "revisit", 1).otherwise(
                F.greatest(F.ceil(F.char_length("payload") / segment_chars), F.lit(1))).cast("int"))
            .withColumn("segment", F.explode(F.sequence(F.lit(1), "segments"))))
    chunk = F.when(F.col("kind") == "revisit", "").otherwise(
        F.substring("payload", (F.col("segment") - 1) * segment_chars + 1, F.lit(segment_chars)))
    first, last = F.col("segment") == 1, F.col("segment") == F.col("segments")
    http = F.when(first, F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                                  _header("Content-Length", F.col("payload_bytes")), F.lit(CRLF))).otherwise("")
    rows = rows.withColumn("block", F.concat(http, chunk))
    record_id = F.concat(F.col(id_col).cast("string"), F.when(first, "").otherwise(F.concat(F.lit(":"), "segment")))
    record = F.concat(
        F.lit(_record_start(archive_id)),
        _header("WARC-Type", F.when(first, F.col("kind")).otherwise("continuation")),
        _header("WARC-Record-ID", _urn(record_id)),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace(F.col(url_col), r"[\r\n]+", " ")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(F.col("kind") == "revisit",
                                       "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Segment-Number", F.when(F.col("segments") > 1, F.col("segment"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, _urn(F.col(id_col)))),
        _header("WARC-Segment-Total-Length", F.when(last & ~first, F.col("payload_bytes"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block")),
        F.lit(CRLF), F.col("block"), F.lit(CRLF))
    rows.select(record.alias("value")).write.option("lineSep", CRLF).option("compression", "gzip").text(path)
    return archive_id


def read_chunks(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """One row per stored record: record, segment, segments_follow, kind, refers_to, digest,
    http_length and chunk, the payload's bytes in this segment."""
    value = (spark.read.option("lineSep", _record_start(archive_id)).text(path)
             .filter(F.octet_length("value") > 0))
    cut = F.instr("value", CRLF * 2)
    parts = value.select(F.substring("value", F.lit(1), cut + 1).alias("head"),
                         F.substring("value", cut + 4, F.char_length("value")).cast("binary").alias("rest"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), r"^<urn:page:([^:>]*)", 1)
    block = F.substring("rest", F.lit(1), field("Content-Length").cast("int"))
    parts = parts.select(
        page("WARC-Record-ID").alias("record"), field("WARC-Type").alias("kind"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), "^sha1:(.*)", 1).alias("digest"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(0)).alias("segment"), block.alias("block"))
    http_end = F.when(F.col("kind") == "continuation", 0).otherwise(F.instr(F.col("block").cast("string"), CRLF * 2) + 3)
    return parts.select("record", "kind", "refers_to", "digest", "segment",
                        F.regexp_extract(F.substring("block", F.lit(1), http_end).cast("string"),
                                         r"Content-Length: (\d+)", 1).alias("http_length"),
                        F.substring("block", http_end + 1, F.octet_length("block")).alias("chunk"))


def _running_digests(chunks: DataFrame) -> DataFrame:
    """(record, bytes, sha1) of payloads in several segments, one segment in memory at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, size, digest = None, 0, hashlib.sha1()
        for batch in batches:
            done = []
            for at, chunk in zip(batch["record"], batch["chunk"]):
                if at != record:
                    if record is not None:
                        done.append((record, size, digest.hexdigest()))
                    record, size, digest = at, 0, hashlib.sha1()
                digest.update(chunk)
                size += len(chunk)
            yield pd.DataFrame(done, columns=["record", "bytes", "sha1"])
        if record is not None:
            yield pd.DataFrame([(record, size, digest.hexdigest())], columns=["record", "bytes", "sha1"])

    return (chunks.select("record", "segment", "chunk").repartition("record")
            .sortWithinPartitions("record", "segment").select("record", "chunk")
            .mapInPandas(run, "record string, bytes bigint, sha1 string"))


def read_records(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """One row per page: record, kind, refers_to, payload_bytes and payload_digest.

    Size and digest of stored payloads are those of the bytes read; a revisit repeats what its
    headers say of the payload it refers to.
    """
    chunks = read_chunks(spark, path, archive_id)
    whole = chunks.filter("segment = 0").select(
        "record", "kind", "refers_to",
        F.when(F.col("kind") == "revisit", F.col("http_length").cast("long"))
        .otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(F.col("kind") == "revisit", F.col("digest")).otherwise(F.sha1("chunk")).alias("payload_digest"))
    segmented = _running_digests(chunks.filter("segment > 0")).select(
        "record", F.lit("response").alias("kind"), F.lit(None).cast("string").alias("refers_to"),
        F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"))
    return whole.unionByName(segmented)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reports what the archives hold."""
    path = new_run_folder(spark, "web-archive")
    archive_id = write_archives(read_table(spark, folder, "pages"), path)
    return read_records(spark, path, archive_id).select(
        F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), F.nullif("refers_to", F.lit("")).cast("long").alias("refers_to"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_by
    FROM pages)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes < 1000 OR page_id = stored_by THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> stored_by THEN stored_by END AS refers_to
FROM payloads
"""
