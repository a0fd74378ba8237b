"""Campaign and device reports on click lines written for the purpose; all values are invented."""

from __future__ import annotations

import datetime as dt

from clickweave.layout import LOOKUP_BY_NAME, SHARED_DEVICE_ID
from clickweave.operators import reports
from tests.edge_rows import N, click_line

LAYOUTS = LOOKUP_BY_NAME["campaigns"], LOOKUP_BY_NAME["publishers"]


def lookups(spark):
    names = spark.createDataFrame([(1, 1, "old"), (2, 1, "one"), (3, 2, None)], "line_no long, id int, name string")
    return {"campaigns": names, "publishers": names}


def lines(spark, *rows):
    return spark.createDataFrame([(f"2014/0{5 + k % 3}/a.gz", row) for k, row in enumerate(rows)], "file_name string, line string")


def test_last_click_of_equal_times_is_the_greatest_line(spark):
    late = '"2014-06-20 10:00:00"'
    clicks = lines(
        spark,
        click_line(f68="a", f20="1", f15="7"),
        click_line(f68="a", f20="001", f15=N, f123=late, f0="b"),
        click_line(f68="a", f20="2", f15="1", f123=late, f0="a"),
        click_line(f68="b", f20="bad", f15="1"),
        click_line(f68="b", f20="bad", f15="1"),
        click_line(f68="b", f20="1", f123='"soon"'),
        click_line(f68=SHARED_DEVICE_ID), click_line(f68=N), click_line(f68=""), click_line(width=154, f68="c"),
    )
    got = {r.device_id: tuple(r)[1:] for r in reports.device_last_click(clicks, lookups(spark), LAYOUTS).collect()}
    noon, ten = dt.datetime(2014, 6, 15, 12), dt.datetime(2014, 6, 20, 10)
    assert got == {
        "a": (3, noon, ten, "001", "one", None, None),
        "b": (2, noon, noon, "bad", None, "1", "one"),
    }


def test_every_level_adds_up_to_all_clicks(spark):
    clicks = lines(
        spark,
        click_line(f68="a"), click_line(f68="a", f15="2"), click_line(f68=SHARED_DEVICE_ID, f104="0"),
        click_line(f68="b", f20=N), click_line(f68="b", f20="bad"), click_line(f123='"soon"'), click_line(width=156),
    )
    names = lookups(spark)
    rows = reports.campaign_daily_report(clicks, names["campaigns"], names["publishers"]).collect()
    day = dt.date(2014, 6, 15)
    got = {(r.level, r.click_date, r.campaign_id, r.publisher_id): tuple(r)[6:] for r in rows}
    assert got == {
        ("publisher", day, 1, 1): (2, 1, 1), ("publisher", day, 1, 2): (1, 1, 1), ("publisher", day, None, 1): (2, 2, 1),
        ("publisher", None, 1, 1): (1, 1, 1),
        ("campaign", day, 1, None): (3, 2, 1), ("campaign", day, None, None): (2, 2, 1), ("campaign", None, 1, None): (1, 1, 1),
        ("day", day, None, None): (5, 4, 2), ("day", None, None, None): (1, 1, 1),
    }
    assert {(r.campaign_id, r.campaign_name) for r in rows} == {(1, "one"), (None, None)}


def test_compared_rows_count_copies_and_match_nulls(spark):
    first = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), ("c", "y")], "k string, v string")
    second = spark.createDataFrame([("a", None), ("b", "x"), ("c", "Y")], "k string, v string")
    got = {tuple(r) for r in reports.compare_rows(first, second, "n", "m").collect()}
    assert got == {("a", None, 2, 1), ("c", "y", 1, 0), ("c", "Y", 0, 1)}
