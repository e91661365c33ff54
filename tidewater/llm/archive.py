"""Content-addressed web archive.

An archive is a folder with two tables. ``payloads`` holds each distinct payload once under its
SHA-256 digest. ``records`` holds the exact header text of every WARC record and the digest of its
payload. Joining the two gives back every record byte for byte. A record whose payload another
record already carries is a ``revisit``: its header refers to that record and its own block ends
after the HTTP header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_dir

MIN_SHARED_BYTES = 1000
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record_header(captured_at: Column) -> Column:
    """Header text of a record, up to where the payload starts."""
    revisit = F.col("refers_to").isNotNull()
    block = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + HTTP_HEADER))  # null lines are left out


def write_archive(pages: DataFrame, path: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``path``.

    Of the pages that share a payload of at least ``min_shared_bytes``, the one with the largest
    page_id is the response and the others revisit it; all other pages are responses. A null html
    is an empty payload. A page without page_id is archived with an empty id and never chosen as
    the response that others refer to.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    narrow = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("payload_bytes"))
    largest = (narrow.where(F.col("payload_bytes") >= min_shared_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("kept"), F.count("digest").alias("n")).where("n > 1").drop("n"))
    other = F.coalesce(F.col("page_id") != F.col("kept"), F.lit(True))
    records = narrow.join(largest, "digest", "left").withColumn("refers_to", F.when(other, F.col("kept")))
    records.select("digest", record_header(F.current_timestamp()).alias("header")).write.parquet(f"{path}/records")


def header_field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its payload, which for a revisit is that of the response.

    Columns: ``page_id, record_type, refers_to, header, payload, payload_bytes, payload_digest``
    (SHA-1). Each stored payload is checked against its digest; a damaged one raises an error.
    """
    sound = F.sha2("payload", 256) == F.col("digest")
    digest = F.when(sound, F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"))
    page = r"<urn:page:(-?\d+)>"
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select(
        F.nullif(F.regexp_extract(header_field("WARC-Record-ID"), page, 1), F.lit("")).cast("long").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract(header_field("WARC-Refers-To"), page, 1), F.lit("")).cast("long").alias("refers_to"),
        "header", "payload", "payload_bytes", "payload_digest")


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as returned by ``read_archive`` to plain WARC files in the new folder ``path``."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    text = F.concat("header", body, F.lit("\r\n"))  # the line separator completes the blank line after a record
    records.select(text.alias("value")).write.option("lineSep", "\r\n").text(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archive back and list what it holds for each page."""
    path = scratch_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
