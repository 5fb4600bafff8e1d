"""A content-addressed web archive: every payload is stored once, beside the exact headers of all records.

``write_archive`` lays out a folder of two tables. ``payloads`` holds each different payload
once, under its SHA-256; ``records`` holds one row per page with the exact text that stands
before the payload in its WARC record. Joined by that digest they give back every page and
every record, and ``export_warc`` writes them as ordinary WARC files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import new_work_folder
from clickstar.sources.tables import read_table, written

RECORDS = "page_id bigint, url string, header string, payload_key string"
PAYLOADS = "payload_key string, payload binary"
#: Stands for a missing page_id while pages are compared: below every other.
NO_ID = -(2**63)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def base32_sha1(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as WARC headers write it."""
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column, written_at: str) -> Column:
    digest = F.md5(F.concat_ws(" ", F.lit(written_at), page.cast("string")))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _header(written_at: str) -> Column:
    """What stands before a record's payload: the WARC header and the HTTP header."""
    http = F.concat(F.lit(HTTP_HEADER), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    is_response = F.col("response") == F.col("page")
    block_bytes = F.length(http) + F.when(is_response, F.col("payload_bytes")).otherwise(0)
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    page_id, response_id = (F.when(F.col(c) != NO_ID, F.col(c)).cast("string") for c in ("page", "response"))
    revisited = F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "),
        _record_id(F.col("response"), written_at),
        F.lit("\r\nRefers-To-Page-ID: "),
        response_id,
        F.lit("\r\n"),
    )
    return F.concat(
        F.when(is_response, "WARC/1.1\r\nWARC-Type: response\r\n").otherwise("WARC/1.1\r\nWARC-Type: revisit\r\n"),
        F.lit("WARC-Record-ID: "),
        _record_id(F.col("page"), written_at),
        F.lit(f"\r\nWARC-Date: {written_at}\r\n"),
        F.coalesce(F.concat(F.lit("Page-ID: "), page_id, F.lit("\r\n")), F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), safe_url, F.lit("\r\n")), F.lit("")),
        F.when(is_response, "").otherwise(revisited),
        F.lit("WARC-Payload-Digest: sha1:"),
        base32_sha1(F.col("sha1")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"),
        F.lit("\r\n\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in ``folder``, which must not hold an archive yet.

    Of pages with the same payload, the one with the largest page_id becomes a ``response``
    and the others ``revisit`` it; below ``smallest_revisit`` bytes all are responses. A null
    html is an empty payload. A null page_id counts as the smallest one, and a null url leaves
    its header line out. Rows that repeat a page_id and its html get the same record type.
    Other columns are ignored.

    Only digests are compared across pages. Payloads move once, to the pages that keep them.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select(
        F.coalesce(F.col("page_id").cast("bigint"), F.lit(NO_ID)).alias("page"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    digests = keyed.select(
        "page",
        "url",
        F.sha2("payload", 256).alias("payload_key"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    digests = written(digests, "archive-digests")
    keepers = digests.groupBy("payload_key").agg(F.max("page").alias("keeper"))
    alone = F.col("payload_bytes") < smallest_revisit
    records = digests.join(keepers, "payload_key").withColumn("response", F.when(alone, F.col("page")).otherwise(F.col("keeper")))
    records.select(
        F.when(F.col("page") != NO_ID, F.col("page")).alias("page_id"), "url", _header(written_at).alias("header"), "payload_key"
    ).write.parquet(f"{folder}/records")
    kept = keyed.select("page", "payload").join(keepers, F.col("page") == F.col("keeper"))
    # A page_id that repeats with another html meets a digest that isn't its own.
    kept = kept.where(F.sha2("payload", 256) == F.col("payload_key")).dropDuplicates(["keeper", "payload_key"])
    kept.select("payload_key", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; one that no longer has its digest stops the job."""
    stored = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key")))
    intact = F.sha2("payload", 256) == F.col("payload_key")
    return stored.select("payload_key", F.when(intact, F.col("payload")).otherwise(damaged.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its page, header, type and the page it refers to, read from the header."""
    records = spark.read.schema(RECORDS).parquet(f"{folder}/records")
    refers_to = F.regexp_extract("header", r"\r\nRefers-To-Page-ID: (-?\d+)\r\n", 1)
    return records.select(
        "*",
        F.regexp_extract("header", r"^WARC/1\.1\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.nullif(refers_to, F.lit("")).cast("bigint").alias("refers_to"),
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The archived pages as they were: page_id, url and html, revisited payloads included."""
    pages = read_records(spark, folder).join(read_payloads(spark, folder), "payload_key")
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive's records as gzipped WARC files into the new folder ``target``."""
    records = read_records(spark, folder)
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response).join(read_payloads(spark, folder), "payload_key")
    full = responses.select(F.concat("header", F.col("payload").cast("string")).alias("record"))
    full = full.unionByName(records.where(~is_response).select(F.col("header").alias("record")))
    full.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table, read it back, and report each record with its payload's size and digest."""
    archive = new_work_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    # Measured once per stored payload, however many records share it.
    measured = read_payloads(spark, archive).select(
        "payload_key", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("sha1")
    )
    return (
        read_records(spark, archive)
        .join(measured, "payload_key")
        .select("page_id", "payload_bytes", base32_sha1(F.col("sha1")).alias("payload_digest"), "record_type", "refers_to")
    )
