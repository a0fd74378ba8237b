"""Jobs on devices, on click lines written for the purpose; all values are invented."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
from collections import Counter

import pytest

from clickweave.layout import SHARED_DEVICE_ID
from clickweave.operators import devices
from clickweave.plans.jobs import erase_from_log
from tests.edge_rows import N, click_line
from tests.test_click_reports import LAYOUTS, lookups


def log(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def at(hour):
    return f'"2014-06-20 {hour:02d}:00:00"'


def test_installs_get_the_latest_click_before_them(spark):
    clicks = [
        click_line(f68="a", f20="1", f15="2", f123=at(8)),
        click_line(f68="a", f20="2", f15="1", f123=at(10), f0="x"),
        click_line(f68="a", f20="001", f15=N, f123=at(10), f0="y"),
        click_line(f68="a", f20="001", f15=N, f123=at(10), f0="y"),
        click_line(f68="A", f123=at(9)), click_line(f68=SHARED_DEVICE_ID, f123=at(1)), click_line(f68="", f123=at(1)),
        click_line(f68="a", f123='"soon"'), click_line(width=154, f68="a", f123=at(11)),
    ]
    lines = log(spark, [("2014/06/a.gz", x) for x in clicks])
    asked = [("a", 7), ("a", 8), ("a", 9), ("a", 10), ("a", 23), ("a", 23), ("b", 9), (SHARED_DEVICE_ID, 9), ("", 9), (None, 9), (None, 9)]
    times = [(device, dt.datetime(2014, 6, 20, hour)) for device, hour in asked]
    installs = spark.createDataFrame(times, "device_id string, install_time timestamp_ntz")
    got = Counter(
        (r.device_id, r.install_time.hour, r.click_time and r.click_time.hour, *tuple(r)[3:])
        for r in devices.attribute_installs(installs, lines, lookups(spark), LAYOUTS).collect()
    )
    early, late, none = (8, "1", "one", "2", None), (10, "001", "one", None, None), (None,) * 5
    clicked = {("a", 8): early, ("a", 9): early, ("a", 10): late, ("a", 23): late}
    assert got == Counter((*x, *clicked.get(x, none)) for x in asked)


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_erased_devices_leave_the_files(spark, scratch, threshold):
    """By broadcast and by shuffled joins; all other lines stay as they are, in files of the same names."""
    sha1 = hashlib.sha1(b"gone").hexdigest()
    stay = [("2014/06/a.gz", x) for x in ("", "damaged\tline\r", "damaged\tline\r", click_line(f68="GONE"), click_line(f68=N, f70=N))]
    stay += [("2014/07/b.gz", click_line(f68=SHARED_DEVICE_ID)), ("2014/07/b.gz", click_line(f70="gone", f68=""))]
    go = [click_line(f68="gone"), click_line(f70=sha1), click_line(width=80, f68="gone"), click_line(width=200, f70=sha1, f68="x")]
    lines = log(spark, stay + [(f"2014/0{5 + k % 3}/{'abc'[k % 3]}.gz", x) for k, x in enumerate(go)])
    requests = spark.createDataFrame([("gone",), ("gone",), (None,), (N,), ("",), (SHARED_DEVICE_ID,)], "device_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        left = erase_from_log(lines, requests, f"{scratch}/log")
        assert Counter(map(tuple, left.collect())) == Counter(stay)
        again = erase_from_log(left, requests, f"{scratch}/again")
        assert Counter(map(tuple, again.collect())) == Counter(stay)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    with gzip.open(f"{scratch}/log/2014/07/b.gz", "rt", newline="\n") as file:
        assert len(file.readlines()) == 2
    assert not os.path.exists(f"{scratch}/log/2014/05")


def test_publishers_share_devices(spark):
    seen = [("7", "a"), ("007", "a"), ("8", "a"), ("9", "a"), ("8", "b"), ("7", "b"), ("9", "c"), ("10", "d"), ("x", "a"), (N, "a")]
    seen += [(p, d) for p in ("7", "10") for d in (SHARED_DEVICE_ID, N, "")]
    lines = log(spark, [("2014/06/a.gz", click_line(f15=p, f68=d, f123='"soon"')) for p, d in seen * 2])
    names = spark.createDataFrame([(1, 7, "old"), (2, 7, "seven"), (3, 8, None)], "line_no long, id int, name string")
    got = {tuple(r) for r in devices.publisher_audience_overlap(lines, names).collect()}
    assert got == {(7, 8, "seven", None, 2, 2, 2), (7, 9, "seven", None, 2, 2, 1), (8, 9, None, None, 2, 2, 1)}
