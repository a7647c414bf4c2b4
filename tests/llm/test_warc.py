import base64
import gzip
import hashlib

import pytest

from netreach.llm import warc
from netreach.llm.storage import open_file

PAGES = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture
def pages():
    rows = [(i, f"http://host/{i}", f"<p>page {i % 40} é</p>" * (i % 13)) for i in range(300)]
    return rows + [(1000, None, None), (1001, "http://a\r\nb", ""), (None, "u", "<p>no id</p>"), (2000, "big", "x" * 300_000),
                   (5, "http://host/5", rows[5][2])]


@pytest.mark.parametrize("split_bytes", [16 << 20, 777])
def test_records_come_back_once_each_from_any_split(spark, pages, split_bytes):
    archives = warc.write_pages(spark.createDataFrame(pages, PAGES).repartition(3))
    found = warc.read_archives(archives, payloads=True, split_bytes=split_bytes).collect()
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    key = lambda r: (str(r[0]), str(r[1:]))
    expected = [(None if page is None else str(page), None if page in (first.get(html or ""), None) else str(first[html or ""]),
                 len((html or "").encode()), digest(html)) for page, _, html in pages]
    assert sorted([(r.page_id, r.refers_to, r.payload_bytes, r.payload_digest) for r in found], key=key) == sorted(expected, key=key)
    html_of = {str(page): html or "" for page, _, html in pages}
    for r in found:
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload is None if r.refers_to else bytes(r.payload).decode() == html_of.get(r.page_id, "<p>no id</p>")


def test_small_payloads_are_always_stored_and_archives_are_plain_gzip(spark):
    pages = spark.createDataFrame([(i, "u", "same" if i < 3 else "same and long") for i in range(6)], PAGES)
    archives = warc.write_pages(pages.coalesce(1), least_bytes=5)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(archives).collect()}
    assert kinds == {"0": "response", "1": "response", "2": "response", "3": "response", "4": "revisit", "5": "revisit"}
    whole = b"".join(gzip.decompress(open_file(r.path).read()) for r in archives.collect())
    assert whole.count(b"WARC/1.1\r\n") == 6


def test_empty_table(spark):
    assert warc.read_archives(warc.write_pages(spark.createDataFrame([], PAGES))).count() == 0
