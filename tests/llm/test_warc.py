"""Web archives: what is written is read back, record by record."""

import base64
import gzip
import hashlib
import os
from collections import defaultdict

from fundscope.llm import warc
from tests.llm.rows import save_tables

SCHEMA = "page_id long, url string, html string, file string, key int"
# Made-up pages: equal and empty payloads, shared and broken addresses.
PAGES = [(i, f"http://www.Site{i % 7}.org/a/{i % 20}?q=ü {i}", f"<p>page {i % 60} 東京</p>") for i in range(700)] + [
    (1000, None, None), (1001, "no address", ""), (1002, "http://x.org", "x" * 300_000), (1003, "http://x.org", "x" * 300_000),
    (1004, "http://x.org/", "line\r\n\r\nWARC/1.1\r\n"), (None, "http://x.org", "without an id")]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "f", 1) for r in rows], SCHEMA).repartition(4)


def digest(html) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_every_page_comes_back(spark, tmp_path):
    same = defaultdict(list)
    for i, _, html in PAGES:
        same[html or ""].append(i or 0)
    want = []
    for i, _, html in PAGES:
        first = max(same[html or ""])
        revisit = first != (i or 0)
        want.append((i, len((html or "").encode()), digest(html), "revisit" if revisit else "response", first if revisit else None))
    found = [tuple(r) for r in warc.archived_pages(spark, save_tables(tmp_path, pages=pages(spark))).collect()]
    assert sorted(map(str, found)) == sorted(map(str, want))


def test_small_payloads_are_all_stored(spark, tmp_path):
    rows = [(1, "http://a.org", "same"), (2, "http://a.org", "same"), (3, "http://a.org", "long enough"), (4, "http://b.org", "long enough")]
    kept = {r["page_id"]: r["response"] for r in warc.captures(pages(spark, rows), least_bytes=5).collect()}
    assert kept == {1: None, 2: None, 3: 4, 4: None}


def test_lookup_of_single_captures(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    places = warc.archived(pages(spark), folder)
    index = warc.indexed(places, folder)
    asked = places.where("page_id in (1002, 699, 5)").select("key").unionByName(spark.createDataFrame([("org,none)/ 1",)], "key string"))
    found = {r["page_id"]: r for r in warc.records(warc.located(asked, index, folder), folder).collect()}
    assert set(found) == {1002, 699, 5}
    assert bytes(found[699]["payload"]).decode() == "<p>page 39 東京</p>"
    # Any gzip reader can read a whole file.
    names = [n for n in os.listdir(tmp_path / "archive") if n.endswith(".warc.gz")]
    whole = b"".join(gzip.open(tmp_path / "archive" / n).read() for n in names)
    assert whole.count(b"\r\nWARC-Record-ID: ") == len(PAGES)


def test_keys_put_a_site_together(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("https://WWW.Example.org/A?b#c",), (None,)], "url string")
    assert [r[0] for r in df.select(warc.reversed_host(F.col("url"))).collect()] == ["org,example,www)/A?b#c", ")"]


def test_no_pages(spark, tmp_path):
    assert warc.archived_pages(spark, save_tables(tmp_path, pages=pages(spark).limit(0))).count() == 0
