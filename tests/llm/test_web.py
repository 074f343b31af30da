"""URL rules and WARC archives on small made-up pages."""

import gzip
import os

from pyspark.sql import functions as F

from rarerisk.llm import url_rules, warc


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/x", "allow")],
                                  url_rules.RULE_COLUMNS)
    urls = {"http://A.Example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/es/xy#f": ("example.org", "/es/xy", "example.org/es/x", "allow"),
            "http://notexample.org": ("notexample.org", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 6 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert url_rules.judge_urls(pages, rules.limit(0), default="block").where("verdict = 'block'").count() == 6


def test_archive_round_trip(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "u1", "same é"), (2, "u2", "same é"), (3, None, None), (None, "u4", "other")],
                                  "page_id long, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(scratch)
    read = spark.read.format("warc").load(scratch)
    got = {warc_id: (kind, ref, size, body) for warc_id, kind, ref, size, body in read.select(
        warc.page_of(F.col("record_id")), "record_type", warc.page_of(F.col("refers_to")), "payload_bytes", "payload").collect()}
    assert got == {1: ("revisit", 2, 7, None), 2: ("response", None, 7, "same é".encode()),
                   3: ("response", None, 0, b""), None: ("response", None, 5, b"other")}
    assert read.where("record_type = 'revisit'").count() == 1
    packed = [f for f in os.listdir(scratch) if f.endswith(".gz")]
    plain = b"".join(gzip.open(os.path.join(scratch, f)).read() for f in packed)
    os.mkdir(os.path.join(scratch, "plain"))
    with open(os.path.join(scratch, "plain", "all.warc"), "wb") as file:
        file.write(plain)
    assert spark.read.format("warc").load(os.path.join(scratch, "plain")).count() == 4


def test_records_of_other_types_keep_their_payload(spark, scratch):
    warc.register(spark)
    # Made-up records as other programs write them.
    texts = {"conversion": "Plain text é".encode(), "resource": b"<p>\r\n\r\nfile</p>", "revisit": b""}
    with open(os.path.join(scratch, "other.warc"), "wb") as file:
        for kind, body in texts.items():
            file.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: text/plain\r\n"
                       f"Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    read = spark.read.format("warc").load(scratch)
    assert {r.record_type: r.payload for r in read.collect()} == texts | {"revisit": None}
    assert [r.payload_bytes for r in read.where("record_type = 'conversion'").collect()] == [13]
