"""Archives give back the pages written to them. The pages are made up for the tests."""

import gzip
import hashlib

import pytest

from panelcast.llm import warc
from panelcast.llm.warc import DamagedRecord, chunked, read_archives, records, unchunked, write_archives


def test_chunked_framing():
    for payload in (b"", b"a\r\n0\r\n\r\n", "é".encode() * 20_000):
        assert unchunked(chunked(payload)) == payload
    with pytest.raises(DamagedRecord):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_damaged_archive_is_refused():
    with pytest.raises(DamagedRecord):
        list(records(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n"))


def test_pages_come_back(spark, tmp_out):
    long, copied = "<p>é</p>\r\n\r\n" * 40_000, "c" * 100
    html = {1: long, 2: None, 3: "", 4: copied, 5: copied, 6: "small", 7: "small", 8: "WARC/1.0\r\n\r\n" * 9, -9: copied}
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a.example/ä b", t, "x") for i, t in html.items()], "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_out}/warc")
    found = {int(r.record_id[10:-1]): r for r in read_archives(spark, f"{tmp_out}/warc").collect()}
    assert found.keys() == html.keys()
    for i, text in html.items():
        payload = (text or "").encode()
        assert found[i].payload_digest == hashlib.sha256(payload).hexdigest()
        if i in (4, 5):
            assert (found[i].record_type, found[i].refers_to, found[i].payload) == ("revisit", "<urn:page:-9>", None)
        else:
            assert (found[i].record_type, found[i].payload) == ("response", payload)


def test_archives_of_large_pages_keep_to_their_size(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 10 * warc.SEGMENT_BYTES)
    pages = spark.range(6).selectExpr("id as page_id", "null as url", "repeat(cast(id as string), 300000) as html").coalesce(1)
    write_archives(pages, f"{tmp_out}/warc")
    sizes = [len(gzip.decompress(r.content)) for r in spark.read.format("binaryFile").load(f"{tmp_out}/warc").collect()]
    assert len(sizes) == 3 and max(sizes) < 11 * warc.SEGMENT_BYTES
    assert {len(r.payload) for r in read_archives(spark, f"{tmp_out}/warc").collect()} == {300_000}


def test_no_pages(spark, tmp_out):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_out}/warc")
    assert read_archives(spark, f"{tmp_out}/warc").count() == 0
