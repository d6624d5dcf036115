"""Archives are read back and compared with the pages that went in; all pages are made up for the test."""

import base64
import gzip
import hashlib
import io

import pytest

from adtally.llm import web_archives
from adtally.llm.web_archives import normalise, read_archives, read_record, record, write_archives

PAGES = "page_id long, url string, html string, payload string"


def told(page_id, html, kind, of=None):
    data = (html or "").encode()
    return page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), kind, of, data if kind == "response" else None


@pytest.mark.parametrize("archive_bytes", [1 << 28, 1000])
def test_round_trip(spark, scratch, monkeypatch, archive_bytes):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", archive_bytes)
    monkeypatch.setattr(web_archives, "ROWS", 3)
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20_000
    pages = [(1, "http://a/", "same"), (7, "http://b/", "same"), (3, None, "same"), (4, "http://c/ d\r\nWARC-Type: x", None), (5, "", ""), (6, "http://e/", long), (8, "http://f/", "own"), (None, "http://g/", "own")]
    index = write_archives(spark.createDataFrame([(*p, "x") for p in pages], PAGES), f"{scratch}/web")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in read_archives(spark, index, f"{scratch}/web").collect()]
    want = [told(1, "same", "revisit", 7), told(7, "same", "response"), told(3, "same", "revisit", 7), told(4, None, "revisit", 5), told(5, "", "response"),
            told(6, long, "response"), told(8, "own", "response"), told(None, "own", "revisit", 8)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_small_payloads_stay_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")], PAGES)
    got = read_archives(spark, write_archives(pages, f"{scratch}/web", least=3), f"{scratch}/web")
    assert {r.page_id: r.refers_to for r in got.collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_foreign_archive_becomes_readable_record_by_record(spark, scratch):
    records = [({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x:0>"}, b"software: other\r\n"), ({"WARC-Type": "request", "WARC-Record-ID": "<urn:x:1>"}, b""), ({"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:2>"}, b"\r\n\r\n" * 9)]
    with gzip.open(f"{scratch}/whole.warc.gz", "wb") as out:
        out.write(b"".join(record(*r) for r in records))
    index = normalise(spark.createDataFrame([("whole.warc.gz", None)], "file string, revisits array<struct<number: long, refers_to: long>>"), scratch).collect()
    assert [r.record_id for r in index] == ["<urn:x:0>", "<urn:x:1>", "<urn:x:2>"]
    with open(f"{scratch}/{index[0].file}", "rb") as f:
        data = f.read()
    for r, (fields, block) in zip(index, records):
        again, payload = read_record(io.BytesIO(gzip.decompress(data[r.offset: r.offset + r.size])))
        assert payload == block and again.items() >= fields.items()
    assert gzip.decompress(data) == b"".join(record(*r) for r in records)  # the members in a row are still one archive


def test_cut_off_archive_is_an_error():
    whole = record({"WARC-Type": "resource"}, b"payload")
    with pytest.raises(ValueError, match="ends within"):
        read_record(io.BytesIO(whole[:-8]))


def test_no_pages(spark, scratch):
    index = write_archives(spark.createDataFrame([], PAGES), f"{scratch}/web")
    assert read_archives(spark, index, f"{scratch}/web").collect() == []
