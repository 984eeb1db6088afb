"""The web archive: exact round trips, over made-up pages and odd ones."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import queries, warc
from cardwatch.staging import Stages
from cardwatch.session import read_table
from conftest import tables_dir

PAGES = [
    (1, "http://a.org/", "<p>same\r\n\r\nWARC/1.1\r\n"), (2, "http://a.org/2", "<p>same\r\n\r\nWARC/1.1\r\n"), (3, None, None), (4, "http://a.org/4", ""),
    (5, "http://a.org/\r\nX: y", "ä€𝄞\0"), (6, "", "<p>other"), (6, "", "<p>other"), (None, "http://a.org/n", "<p>other"), (-7, "http://b.org", "long " * 50_000),
] + [(100 + i, f"http://c.org/{i}", "hot") for i in range(60)]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parsed(data: bytes) -> list[tuple[dict, bytes]]:
    """Records of a WARC file, each cut by its own length."""
    records = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        records.append((fields, data[:size]))
        data = data[size + 4 :]
    return records


def expected(pages, least=0):
    """(id, bytes, digest, type, refers_to) of each page, repeated rows too."""
    last, rows = {}, []
    for at, (i, _, text) in enumerate(pages):
        key = (i is not None, i or 0, at)
        last[text or ""] = max(last.get(text or "", key), key)
    for at, (i, _, text) in enumerate(pages):
        payload = (text or "").encode()
        known, first, kept = last[text or ""]
        alone = kept == at or len(payload) < least
        rows.append((i, len(payload), digest(payload), "response" if alone else "revisit", None if alone else first if known else None))
    return rows


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("least", [0, 4])
def test_records_are_read_back_as_written(spark, scratch, least):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    archive = warc.write_archive(pages, Stages(spark, "test"), least_revisit_bytes=least, crawled=F.lit("2025-01-02 03:04:05").cast("timestamp"))
    assert archive.payloads.count() == len({p[2] or "" for p in PAGES})
    records = warc.read_archive(archive)
    rows = records.collect()
    got = [(r.id and int(r.id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in rows]
    assert order(got) == order(expected(PAGES, least))
    assert all(r.intact for r in rows)
    assert order((r.id, bytes(r.payload)) for r in rows) == order((p[0] if p[0] is None else str(p[0]), (p[2] or "").encode()) for p in PAGES)

    warc.write_warc_files(records, f"{scratch}/warc")
    files = [open(path, "rb").read() for path in glob.glob(f"{scratch}/warc/part-*")]
    found = [r for data in files for r in parsed(data)]
    assert len(found) == len(PAGES) == len({fields["WARC-Record-ID"] for fields, _ in found})
    responses = {fields["WARC-Record-ID"]: body.partition(b"\r\n\r\n")[2] for fields, body in found if fields["WARC-Type"] == "response"}
    whole = []
    for fields, body in found:
        payload = responses[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert fields["WARC-Payload-Digest"] == "sha1:" + digest(payload)
        assert fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        if fields["WARC-Type"] == "revisit":
            assert body.index(b"\r\n\r\n") == len(body) - 4
        whole.append((fields.get("WARC-Target-URI"), payload))
    assert order(whole) == order((p[1] and p[1].replace("\r", "%0D").replace("\n", "%0A"), (p[2] or "").encode()) for p in PAGES)


def test_damaged_payloads_show(spark):
    pages = spark.createDataFrame([(1, "u", "good"), (2, "u", "bad")], "page_id long, url string, html string")
    archive = warc.write_archive(pages, Stages(spark, "test"))
    # Damage made up for the test.
    damaged = archive.payloads.withColumn("payload", F.when(F.col("payload") == b"bad", F.lit(b"worse")).otherwise(F.col("payload")))
    assert {r.id: r.intact for r in warc.read_archive(archive._replace(payloads=damaged)).collect()} == {"1": True, "2": False}
    assert warc.read_archive(warc.write_archive(pages.limit(0), Stages(spark, "test"))).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_pages_of_a_folder(spark, scale):
    pages = [(r.page_id, r.url, r.html) for r in read_table(spark, tables_dir(scale), "pages").collect()]
    found = queries.archive_pages(spark, tables_dir(scale)).drop("intact")
    assert [f"{n} {t}" for n, t in found.dtypes] == [
        "page_id bigint", "payload_bytes bigint", "payload_digest string", "record_type string", "refers_to bigint",
    ]
    assert order(map(tuple, found.collect())) == order(expected(pages))
