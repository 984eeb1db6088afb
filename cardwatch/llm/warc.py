"""A web archive that stores equal payloads once.

The bytes of each distinct payload lie in one table under their SHA-256. The exact headers
of every record lie in another. A join of both gives back the records as they were written,
and a payload that no longer has its digest shows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.staging import Stages

BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    """``headers`` (record, digest, head): one row a record; ``payloads`` (digest, payload): one row a distinct payload."""

    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits are four of base 32."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def header_field(head: Column, name: str) -> Column:
    """The first header field of that name, or null."""
    return F.nullif(F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def _join_spread(rows: DataFrame, unique: DataFrame, key: str, spread: str, how: str = "inner", share: float = 0.001) -> DataFrame:
    """Join ``rows`` with ``unique``, which has each key once, on ``key``.

    A key with more than ``share`` of all rows, of which there are few, is dealt to several
    tasks by ``spread``, and its row of ``unique`` goes to each of them.
    """
    most = max(1, int(rows.count() * share))
    common = rows.groupBy(key).count().where(F.col("count") > most)
    common = common.select(key, F.ceil(F.col("count") / most).cast("int").alias("__parts"))
    parts = F.coalesce("__parts", F.lit(1))
    dealt = rows.join(F.broadcast(common), key, "left").withColumn("__part", F.pmod(F.xxhash64(spread), parts).cast("int"))
    copies = unique.join(F.broadcast(common), key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("__parts").join(copies.drop("__parts"), [key, "__part"], how).drop("__part")


def _head(date: Column) -> Column:
    """All of a record before its payload: WARC header, then HTTP header."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n")
    )
    revisit = F.col("refers_to").isNotNull()
    # A line end in a URL would start a new field.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(""),
        http,
    ]
    return F.concat_ws("\r\n", *fields)


def write_archive(
    pages: DataFrame,
    stages: Stages,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
    crawled: Column | None = None,
) -> Archive:
    """Write one WARC record per row of ``pages`` and return the archive's two tables.

    Text payloads are stored as UTF-8, null as no bytes. Of records with equal payloads of
    at least ``least_revisit_bytes`` bytes the one with the largest id is the response, and
    the others are revisits that refer to it. Shorter payloads are stored once too, but
    their records are all responses. Repeated rows each get a record, null ids count as the
    smallest, and a null URL leaves its field out. A record is named ``urn:record:ROW:ID``.
    ``crawled`` is the time of the crawl, by default now.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies within a task merge before the shuffle, so a frequent payload travels seldom.
    payloads = stages.keep("payloads", rows.groupBy("digest").agg(F.first("payload").alias("payload")))

    name = F.concat_ws(":", F.lit("urn:record"), F.monotonically_increasing_id(), F.url_encode(F.col("id").cast("string")))
    about = rows.select(
        name.alias("record"), "id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    about = stages.keep("about", about)
    alike = about.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
    response = alike.agg(F.max(F.struct("id", "record")).alias("last"), F.count("*").alias("rows")).where("rows > 1")
    known = _join_spread(about, response.select("digest", F.col("last.record").alias("response")), "digest", "record", "left")
    known = known.withColumn("refers_to", F.when(F.col("response") != F.col("record"), F.col("response")))
    now = F.to_utc_timestamp(F.current_timestamp() if crawled is None else crawled, F.current_timezone())
    head = _head(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return Archive(stages.keep("headers", known.select("record", "digest", head.alias("head"))), payloads)


def read_archive(archive: Archive) -> DataFrame:
    """Every record as it was written, with what its header says and what its payload holds.

    ``content`` is the whole record in bytes, as in a WARC file: a revisit ends after its
    headers. ``payload`` is the full payload in either case, ``payload_bytes`` and
    ``payload_digest`` are measured on it, and ``intact`` tells if it still has the digest
    it was stored under. ``id`` and ``refers_to`` are the ids of the rows behind the records.
    """
    stored = archive.payloads.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("digest")).alias("intact"),
    )

    def row_id(field: str) -> Column:
        return F.url_decode(F.nullif(F.regexp_extract(header_field(F.col("head"), field), r"^<urn:record:\d+:(.*)>$", 1), F.lit("")))

    kind = header_field(F.col("head"), "WARC-Type")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return _join_spread(archive.headers, stored, "digest", "record").select(
        row_id("WARC-Record-ID").alias("id"),
        header_field(F.col("head"), "WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        row_id("WARC-Refers-To").alias("refers_to"),
        "payload_bytes", "payload_digest", "intact", "payload",
        F.concat(F.col("head").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("content"),
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``content`` of records as WARC files, one a partition, to a new folder."""
    whole = F.expr("substring(content, 1, octet_length(content) - 4)").cast("string")
    records.select(whole).write.option("lineSep", "\r\n\r\n").text(path)
