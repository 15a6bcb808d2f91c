"""A content-addressed web archive: each payload stored once under its SHA-256, record headers apart.

``write_archive`` makes a WARC record of every page. Exact header bytes go to one table, payload
bytes to another, once per digest. ``read_archive`` joins them back into whole records and checks
the payloads against their digests. ``export_warc`` writes ordinary gzipped WARC files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are kept in their own record, however often they recur.
LEAST_SHARED_BYTES = 100
#: What a revisit record has to declare: its payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def _records(pages: DataFrame, id_col: str, url_col: str, body_col: str) -> DataFrame:
    """One row per page: its key, target, payload, and the payload's size and digest."""
    payload = F.coalesce(F.col(body_col).cast("string"), F.lit("")).cast("binary")
    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).select(
        "id", "url", "payload", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))


def _header(captured_at: str):
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))).otherwise("")
    record = lambda value: F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1" + LINE), field("WARC-Type", F.col("kind")), field("WARC-Record-ID", F.coalesce(record(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.lit(captured_at)), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), field("WARC-Refers-To", record(F.col("refers_to"))),
        field("WARC-Profile", F.when(F.col("kind") == "revisit", SAME_PAYLOAD)),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(F.col("kind") == "revisit", F.lit(0)).otherwise(F.col("size"))), F.lit(LINE))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``folder``/headers and ``folder``/payloads (both must be new).

    Of records with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the smallest id
    is the response and the others are revisits that refer to it. A null body is an empty payload, a
    null url leaves its header line out. Of repeated rows of the response all stay responses. Rows
    without an id are responses of their own unless a row with an id has the same payload; their
    records are named at random and read back without an id.
    """
    records = _records(pages, id_col, url_col, body_col)
    first = records.groupBy("digest").agg(F.min("id").alias("first"))
    shared = (F.col("size") >= LEAST_SHARED_BYTES) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    headers = records.drop("payload").join(first, "digest").withColumn("refers_to", F.when(shared, F.col("first"))).withColumn(
        "kind", F.when(shared, "revisit").otherwise("response"))
    headers.select("digest", _header(captured_at).cast("binary").alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")
    # Both keys are needed to find a payload's one row, so copies spread over all tasks.
    kept = records.select("digest", "id", "payload").join(first.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"])
    orphans = records.filter("id IS NULL").join(first.filter("first IS NULL"), "digest", "left_semi").select("digest", "id", "payload")
    kept.unionByName(orphans.dropDuplicates(["digest"])).drop("id").write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``header`` and ``payload`` bytes as they were archived, and the header's fields.

    A revisit's payload is that of the record it refers to. A payload that does not match its
    digest fails the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    text = F.decode("header", "UTF-8")
    value = lambda name, pattern=r"[^\r]*": F.nullif(F.regexp_extract(text, rf"\r\n{name}: ({pattern})\r\n", 1), F.lit(""))
    number = lambda name: F.nullif(F.regexp_extract(value(name), r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
    return spark.read.parquet(f"{folder}/headers").join(checked, "digest").select(
        number("WARC-Record-ID").alias("id"), value("WARC-Target-URI").alias("url"), value("WARC-Type").alias("kind"),
        number("WARC-Refers-To").alias("refers_to"), "digest", "header", "payload")


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files: header, block, and the blank lines that end a record."""
    block = F.when(F.col("kind") == "revisit", F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    archive.select(F.concat(F.decode("header", "UTF-8"), block).alias("value")).write.option("lineSep", LINE * 2).option(
        "compression", "gzip").text(folder)
