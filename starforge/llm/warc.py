"""A content-addressed archive of web records.

An archive is a folder with two tables.  ``payloads`` holds the bytes of every
distinct payload once, under its SHA-256.  ``headers`` holds each record's exact
header bytes and the digest of its payload.  Joining the two restores the
original records, which :func:`export_warc` writes as standard WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.frequent import join_totals

END = "\r\n"
# Base-32 digits as the number conversion writes them, and as RFC 4648 does.
CONV_DIGITS, RFC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HOT_PAYLOADS, RECORDS, COPIES = 100, 1000, 32  # payloads that get a copy for every so many records, and copies at most
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, RFC_DIGITS)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line ends inside a value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(END)), F.lit(""))


def _uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), key.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row of ``pages`` in the new folder ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with the
    largest ``key`` becomes a response and the others revisits that refer to it;
    smaller payloads are responses all.  Null payloads count as empty, a null
    ``url`` or ``key`` leaves out its header line, and other columns are ignored.
    Rows that repeat a key get a record each; those that also repeat its payload
    are alike in type.  ``date`` is the capture time that the headers state.
    """
    rows = pages.select(pages[key].alias("key"), pages[url].cast("string").alias("url"),
                        F.coalesce(pages[payload].cast("binary"), F.lit(b"")).alias("payload"))
    facts = rows.select("key", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").cast("long").alias("bytes")).checkpoint()
    first = facts.groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).checkpoint()
    revisit = (F.col("key") != F.col("original")) & (F.col("bytes") >= least_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    _field("Content-Length", F.col("bytes")), F.lit(END))
    body = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _uri(F.col("key"))), _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(F.col("revisit"), _uri(F.col("original")))),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"), _field("Content-Length", body),
        F.lit(END), F.col("http"))
    (join_totals(facts, first, "digest").withColumn("revisit", revisit).withColumn("http", http)
     .select("key", "digest", header.cast("binary").alias("header")).write.parquet(f"{folder}/headers"))
    stored = rows.select("key", "payload", F.sha2("payload", 256).alias("digest"))
    (stored.join(first, (stored["digest"] == first["digest"]) & stored["key"].eqNullSafe(first["original"]), "left_semi")
     .select("digest", "payload").write.parquet(f"{folder}/payloads"))


def _verified(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads, each checked against the digest under which it is stored."""
    stored = spark.read.parquet(f"{folder}/payloads")
    wrong = F.concat(F.lit("damaged payload "), F.col("digest"))
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                         .otherwise(F.raise_error(wrong).cast("binary")).alias("payload"))


def _line(name: str) -> Column:
    """The value of a header line, null if there is none."""
    found = F.regexp_extract(F.col("header").cast("string"), f"(?m)^{name}: ([^\\r\\n]*)", 1)
    return F.when(found != "", found)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's original bytes: ``key``, ``header``, ``payload`` and the whole WARC ``record``.

    The records of the most common payloads are dealt over several copies of them.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    hot = F.broadcast(headers.groupBy("digest").count().orderBy(F.desc("count"), "digest").limit(HOT_PAYLOADS).select(
        "digest", F.least(F.lit(COPIES), F.floor(F.col("count") / RECORDS) + 1).cast("int").alias("copies")))
    payloads = _verified(spark, folder).dropDuplicates(["digest"])  # of repeated rows
    copied = payloads.join(hot, "digest").select("digest", "payload", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    dealt = headers.join(hot, "digest").withColumn("copy", F.pmod(F.xxhash64("header"), F.col("copies")).cast("int"))
    columns = ["key", "header", "payload"]
    found = headers.join(hot, "digest", "left_anti").join(payloads, "digest").select(*columns).unionByName(
        dealt.join(copied, ["digest", "copy"]).select(*columns))
    body = F.when(_line("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return found.select(*columns, F.concat("header", body).alias("record"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record, read from its restored header and payload.

    Returns ``key`` and ``refers_to`` as text, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest``; the latter two are measured on the payload.
    """
    key = lambda name: F.regexp_extract(_line(name), "^<urn:record:(.*)>$", 1)
    return restore_records(spark, folder).select(
        key("WARC-Record-ID").alias("key"), key("WARC-Refers-To").alias("refers_to"), _line("WARC-Target-URI").alias("url"),
        _line("WARC-Type").alias("record_type"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))


def export_warc(spark: SparkSession, folder: str, target: str, compression: str = "gzip") -> None:
    """Write the archive as WARC files into the new folder ``target``."""
    (restore_records(spark, folder).select(F.col("record").cast("string"))
     .write.option("lineSep", END * 2).option("compression", compression).text(target))
