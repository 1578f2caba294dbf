"""Archives read back through the index against the pages they were made of."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from flagstone.llm.web_archive import read_captures, url_key, write_archives, write_index
from flagstone.session import scratch_path

PAGE = "page_id long, url string, html string, key string, first int"


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back(spark, least):
    html = ["<p>ü</p>", "", None, "<p>ü</p>", "\r\n\r\nx: y", "abc", "abc"]
    pages = [(100 - k, f"http://h{k % 5}.example.com/{k % 11}", html[k % 7], "x", 1) for k in range(60)]
    pages += [(None, None, "abc", "x", 1), (500, None, "only null url", "x", 1)]
    table, folder = spark.createDataFrame(pages, PAGE), scratch_path(spark, "archive")
    index = write_index(write_archives(table, folder, "2024-01-01T00:00:00Z", least), folder + "/index", block_lines=7)
    got = {r.page_id: r[1:] for r in read_captures(table, index).collect()}
    assert len(got) == len(pages)
    for page_id, _, text, *_ in pages:
        payload = (text or "").encode()
        same = [p[0] for p in pages if (p[2] or "").encode() == payload and p[0] is not None]
        revisit = page_id is not None and len(payload) >= least and min(same) != page_id
        assert got[page_id] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                "revisit" if revisit else "response", min(same) if revisit else None)
    missing = spark.createDataFrame([(1, "http://none.example.com/")], "page_id long, url string")
    assert read_captures(missing, index).count() == 0


def test_repeated_and_no_pages(spark):
    for rows in ([(1, "http://a.b/", "x", "", 0)] * 3, []):
        table, folder = spark.createDataFrame(rows, PAGE), scratch_path(spark, "archive")
        index = write_index(write_archives(table, folder, "2024-01-01T00:00:00Z"), folder + "/index", block_lines=2)
        assert [r.record_type for r in read_captures(table, index).collect()] == ["response"] * len(rows)


def test_keys(spark):
    urls = {"https://Me@Blog.Example.com:8080/A?b=C#d": "com,example,blog)/a?b=c", "example.org": "org,example)", None: ")"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_key(F.col("url")).alias("key")).collect()
    assert {r.url: r.key for r in rows} == urls
