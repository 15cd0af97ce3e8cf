import gzip
import hashlib
import io
import json
import os

import pytest

from eventide.llm import warc


def pages():
    """Made-up pages: copies above and below the revisit size, nulls and odd URLs."""
    big, small = "<p>é" * 600, "<p>short"
    html = [big, small, big, None, "", small, big + "x", "a\r\n\r\nb\r\n" * 200, big, "x" * 1000, "x" * 1000, "y" * 999, "y" * 999]
    return [(i, f"http://h.example/{i}?q=ä b\r\nX: 1" if i % 3 else None, text) for i, text in enumerate(html)]


def expected(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        last = max(i for i, _, other in rows if (other or "") == (html or ""))
        revisit = len(payload) >= 1000 and last != page_id
        yield (page_id, len(payload), hashlib.sha1(payload).hexdigest(),
               "revisit" if revisit else "response", last if revisit else None)


@pytest.mark.parametrize("archive_bytes", [1, 5000, warc.ARCHIVE_BYTES])
def test_pages_come_back_from_normalised_archives(spark, scratch, archive_bytes):
    frame = spark.createDataFrame(pages(), "page_id long, url string, html string").repartition(2)
    source, target = f"file://{scratch}/streams", f"file://{scratch}/records"
    index = warc.normalise(warc.write_archives(frame, source, archive_bytes=archive_bytes), source, target)
    assert sorted(map(tuple, warc.read_records(index, target).collect())) == sorted(expected(pages()))
    for name in os.listdir(f"{scratch}/streams"):
        whole = gzip.open(f"{scratch}/streams/{name}").read()
        assert gzip.open(f"{scratch}/records/{name}").read() == whole
        entries = list(map(json.loads, open(f"{scratch}/records/{name}.idx")))
        data = open(f"{scratch}/records/{name}", "rb").read()
        parts = [gzip.decompress(data[e["offset"]:e["offset"] + e["length"]]) for e in entries]
        assert b"".join(parts) == whole and all(p.startswith(b"WARC/1.1\r\n") for p in parts)


def test_a_cut_archive_is_an_error():
    data = gzip.compress(warc.record(1, "http://a.example/", b"text" * 50, None, "2024-01-01T00:00:00Z"))
    assert len(list(warc.records(io.BytesIO(data + data)))) == 2
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(data[:-20])))


def test_query_and_empty_table(spark, save):
    frame = spark.createDataFrame(pages(), "page_id long, url string, html string")
    assert sorted(map(tuple, warc.archive_pages(spark, save(pages=frame)).collect())) == sorted(expected(pages()))
    assert warc.archive_pages(spark, save(pages=frame.limit(0))).count() == 0
