"""Archives: what is written is read back, and damage is noticed."""

from __future__ import annotations

import hashlib

import pytest

from clickweave.llm.warc import read_archives, records_of, write_archives


def test_round_trip(spark, scratch):
    long_page = "<p>é</p>" * 300
    pages = [(1, "http://a/1", long_page), (2, None, long_page), (7, "http://a/ 3", long_page + "x")]
    pages += [(8, "u", None), (9, "u", ""), (10, "u", "short"), (11, "u", "short"), (12, "u", long_page)]
    pages += [(100 + i, f"http://b/{i}", f"<html>page {i} " + "word " * i + "</html>\r\n\r\n") for i in range(80)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    write_archives(df, f"{scratch}/warc")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        copy = page in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 12) if copy else ("response", None))
        assert r.payload == (None if copy else raw)
    archives = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").collect()]
    whole = max(archives, key=len)
    assert whole.startswith(b"]*M\x18")  # the dictionary
    for damaged in (whole[:-20], whole[:-8] + b"junk junk", whole.replace(b"\xb5/\xfd", b"\xb5/\xfc", 1)):
        with pytest.raises(Exception):
            list(records_of(damaged))


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(df, f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
