"""Content-addressed web archive: payloads stored once, WARC record headers apart, records rebuilt by joins."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.session import run_dir
from lookout.sources.storage import stored

REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END = "\r\n"


def _header(name: str, value) -> F.Column:
    """A header line, or nothing if the value is null; line breaks in a value would break the record."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(LINE_END)), F.lit(""))


def _record_id(page_id, digest) -> F.Column:
    """A stable record id: equal pages get equal ids."""
    h = F.md5(F.concat_ws("/", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def write_archive(
    pages: DataFrame, target: str, revisit_bytes: int = REVISIT_BYTES, captured: datetime | None = None
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) under the folder ``target``.

    ``target/payloads`` holds every distinct payload once, keyed by its
    SHA-256; ``target/records`` the exact header block of each record.  Of
    records with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest ``page_id`` is the response and the others revisit it;
    smaller payloads are always responses.

    Every record bears the time ``captured`` (in UTC), by default that of this call.

    A null html counts as empty, and an empty table gives an empty archive.  Rows that repeat the largest ``page_id`` with
    the same payload tie, and all of them are responses.  A null ``page_id``
    never wins over another; among null ids only, all are responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload", F.sha2("payload", 256).alias("strong"), F.length("payload").alias("n")
    )
    # Copies are dropped before the shuffle, so a page with very many copies costs one row per task.
    rows.groupBy("strong").agg(F.first("payload").alias("payload")).write.parquet(f"{target}/payloads")
    slim = stored(
        rows.select("page_id", "url", "strong", F.upper(F.sha1("payload")).alias("sha1"), F.col("n").cast("long")),
        "archive-headers",
    )
    shared = slim.where(F.col("n") >= revisit_bytes).groupBy("strong")
    shared = shared.agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    shared = stored(shared.select("strong", "latest"), "archive-shared")
    refers = F.when(F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    records = slim.join(shared, "strong", "left").withColumn("refers_to", refers)
    revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("strong"))),
        _header("WARC-Date", F.lit(f"{captured or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")),
        _header("WARC-Target-URI", F.col("url")),
        _header("Content-Type", F.when(~revisit, "text/html")),
        _header("X-Page-ID", F.col("page_id")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.lower("sha1"))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), F.col("strong")))),
        _header("X-Refers-To-Page", F.col("refers_to")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("n"))),
        F.lit(LINE_END),
    )
    records.select(F.encode(header, "UTF-8").alias("header"), "strong").write.parquet(f"{target}/records")


def _value(name: str) -> F.Column:
    """The value of a header line, null if there is none."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"(?m)^{name}: ([^\r\n]*)\r?$", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, rebuilt by joining its header with its payload.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``
    describe it; ``payload`` is the full payload, also of a revisit; ``record``
    is the exact WARC record, whose body is empty for a revisit.  Size and
    SHA-1 are taken from the stored bytes.  A payload that doesn't match its
    key stops the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("strong")
    payloads = payloads.select(
        F.when(sound, F.col("strong")).otherwise(F.raise_error(F.lit("damaged payload"))).alias("strong"),
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = spark.read.parquet(f"{path}/records").withColumn("record_type", _value("WARC-Type"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "strong").select(
        _value("X-Page-ID").cast("long").alias("page_id"),
        _value("WARC-Target-URI").alias("url"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _value("X-Refers-To-Page").cast("long").alias("refers_to"),
        "payload",
        F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the shared folder and describe the records read back from it."""
    path = run_dir(pages.sparkSession, "web-archive")
    write_archive(pages, path)
    return read_archive(pages.sparkSession, path).drop("payload", "record")
