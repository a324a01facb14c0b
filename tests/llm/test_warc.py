import base64
import hashlib
import struct

import pytest

from hangar.llm import warc

DATE = "2024-01-01T00:00:00Z"


def round_trip(spark, pages, path, **options):
    warc.write_archives(pages, path, **options)
    return warc.read_archives(spark, path)


def test_pages_survive_a_round_trip(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    pages = pages.unionAll(pages.selectExpr("page_id + 100000", "url", "html"))
    got = {r.page_id: r for r in round_trip(spark, pages, f"{tmp_path}/a").collect()}
    first = {}
    for r in sorted(pages.collect()):
        first.setdefault(r.html, r.page_id)
    assert len(got) == pages.count()
    for r in pages.collect():
        data, record = r.html.encode(), got[r.page_id]
        assert record.url == r.url and record.payload_bytes == len(data)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if first[r.html] == r.page_id:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, data)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", first[r.html], None)


def test_odd_pages(spark, tmp_path):
    separator = warc.RECORD_END * 3 + "\r\n\r\nWARC/1.1"
    rows = [(1, "u v%\n", None, 1), (2, None, "", 1), (5, "x", separator, 1), (5, "x", separator, 1), (None, "n", separator, 1),
            (None, "n", "é" * 70000, 1), (7, "é", "ab", 1), (6, "", "ab", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    got = [tuple(r)[:5] for r in round_trip(spark, pages, f"{tmp_path}/a").collect()]
    size = len(separator)
    assert sorted(got, key=str) == sorted([
        (1, "u v%\n", "response", None, 0), (2, None, "revisit", 1, 0), (5, "x", "response", None, size),
        (5, "x", "response", None, size), (None, "n", "revisit", 5, size), (None, "n", "response", None, 140000),
        (7, "é", "revisit", 6, 2), (6, "", "response", None, 2)], key=str)
    small = round_trip(spark, pages, f"{tmp_path}/b", least_bytes=3)
    assert {r.page_id for r in small.collect() if r.record_type == "revisit"} == {None}
    assert round_trip(spark, pages.limit(0), f"{tmp_path}/c").count() == 0


def test_damaged_records_are_refused():
    good = warc.build_record(1, "http://a", b"text", None, DATE)
    assert warc.parse_record(good)[6] == b"text"
    for bad in (good[:-1], good.replace(b"text", b"tex"), good.replace(b"text", b"test"), good.replace(b"WARC/1.1", b"WARK/1.1"),
                good.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.read_frames(struct.pack("<I", 7) + b"abcd"))
