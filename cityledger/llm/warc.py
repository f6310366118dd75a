"""WARC archives in which every payload is stored once.

Records are written and read by Spark's text source.  Each record opens with its
archive's own random id, so the text between two records cannot occur inside a
page, and files of any size are read record by record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.session import shared_dir

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 40 hex digits give eight groups of four symbols."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which capture keeps a payload: the one with the largest capture_id of all equal payloads.

    Takes and returns headers only (capture_id, payload_digest, payload_bytes)
    and adds refers_to, null for captures that keep theirs.  Payloads below
    least_bytes are always kept.  The keepers are found by partial aggregation,
    and the join that follows can be split where one payload is very common.
    """
    keepers = captures.groupBy("payload_digest").agg(F.max("capture_id").alias("keeper"))
    small = F.col("payload_bytes") < least_bytes
    return captures.join(keepers, "payload_digest").withColumn(
        "refers_to", F.when(~small & (F.col("capture_id") != F.col("keeper")), F.col("keeper"))).drop("keeper")


def _record(archive: str, kind: str, block: Column, *more: tuple[str, Column]) -> Column:
    """A whole record after its first line; the writer adds the line breaks that end it."""
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    headers = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", _record_id(archive, F.col("capture_id"))),
               ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
               ("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
               ("X-Payload-Length", F.col("payload_bytes").cast("string")), *more,
               ("Content-Type", F.lit("application/http; msgtype=response")),
               ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    return F.concat(F.lit(_opening(archive)), F.concat_ws("\r\n", *lines), F.lit(END), block)


def _opening(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def _record_id(archive: str, capture: Column) -> Column:
    return F.concat(F.lit(f"<urn:capture:{archive}:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(">"))


def write_archive(captures: DataFrame, path: str, least_bytes: int = 0) -> str:
    """Write captures (capture_id, url, payload) as gzip-compressed WARC files; return the archive's id.

    A payload that several captures share is stored once and the others become
    revisit records.  Null payloads count as empty.  Captures without id keep
    their payload, and so do all repeats of the capture that others refer to.
    """
    archive = str(uuid.uuid4())
    payload = F.coalesce("payload", F.lit(""))
    digested = captures.select("capture_id", "url", payload.alias("payload"), base32_sha1(payload).alias("payload_digest"),
                               F.octet_length(payload).cast("long").alias("payload_bytes"))
    resolved = resolve_revisits(digested.drop("payload"), least_bytes)
    kept = resolved.where("refers_to IS NULL").select(
        F.col("capture_id").alias("kept_id"), F.col("payload_digest").alias("kept_digest")).hint("shuffle_hash")
    same = F.col("capture_id").eqNullSafe(F.col("kept_id")) & (F.col("payload_digest") == F.col("kept_digest"))
    responses = digested.join(kept, same, "left_semi").select(
        _record(archive, "response", F.concat(F.lit(HTTP_HEAD), "payload")).alias("value"))
    revisits = resolved.where("refers_to IS NOT NULL").select(_record(
        archive, "revisit", F.lit(HTTP_HEAD), ("WARC-Profile", F.lit(REVISIT_PROFILE)),
        ("WARC-Refers-To", _record_id(archive, F.col("refers_to")))).alias("value"))
    responses.union(revisits).write.option("lineSep", END).option("compression", "gzip").text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Read an archive's records back.

    Returns capture_id, url, record_type, payload_digest, payload_bytes,
    refers_to and payload (null for revisits).
    """
    # The line that opens a record separates them.  It begins unlike the end of any record, which Spark's reader needs.
    records = spark.read.option("lineSep", _opening(archive)).text(path).where("value != ''")
    head = F.substring_index("value", END, 1)

    def header(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))

    def capture(name: str) -> Column:
        return F.nullif(F.regexp_extract(header(name), r":(-?\d*)>$", 1), F.lit("")).cast("long")

    length = header("Content-Length").cast("int") - len(HTTP_HEAD)
    block = F.encode("value", "UTF-8")
    payload = F.decode(F.substring(block, F.octet_length("head") + len(END) + len(HTTP_HEAD) + 1, length), "UTF-8")
    kind = header("WARC-Type")
    return records.select("value", head.alias("head")).select(
        capture("WARC-Record-ID").alias("capture_id"), header("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        F.substring(header("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        header("X-Payload-Length").cast("long").alias("payload_bytes"), capture("WARC-Refers-To").alias("refers_to"),
        F.when(kind == "response", payload).alias("payload"))


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages of a tables folder and list the records as read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    path = shared_dir(spark, "pages-warc")
    archive = write_archive(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    return read_archive(spark, path, archive).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
