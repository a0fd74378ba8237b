"""A refreshed month equals one built afresh, and only changed days are written; all values are invented."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from clickweave.operators.enrich import RELATIONAL, enrich
from clickweave.plans import month_table
from clickweave.plans.month_table import read_month, refresh_month
from tests.edge_rows import click_line
from tests.test_edge_cases import exports


def lines(spark, *rows):
    return spark.createDataFrame([(f, click_line(f123=f'"2014-06-{day:02d} 10:00:00"', **keys)) for f, day, keys in rows],
                                 "file_name string, line string")


def test_refresh_rewrites_changed_days_only(spark, scratch):
    ex = exports(spark)
    june = [("2014/06/a.gz", 1, {}), ("2014/06/a.gz", 1, {}), ("2014/06/a.gz", 2, {"f20": "999999"}), ("2014/06/a.gz", 3, {"f20": "999999"})]
    late = [("2014/07/b.gz", 3, {}), ("2014/07/b.gz", 4, {})]
    table = f"{scratch}/month"
    first = refresh_month(spark, table, 1, lines(spark, *june), {k: v.limit(0) if k == "campaign_export" else v for k, v in ex.items()})
    assert sorted((r.click_date.day, *tuple(r)[1:]) for r in first.collect()) == [(1, 2, 2, 0), (2, 1, 1, 0), (3, 1, 1, 0)]
    second = refresh_month(spark, table, 2, lines(spark, *june, *late), ex)
    assert sorted((r.click_date.day, *tuple(r)[1:]) for r in second.collect()) == [(1, 2, 0, 2), (2, 1, 0, 0), (3, 2, 1, 0), (4, 1, 1, 0)]
    (written,) = [p for p in os.listdir(table) if p.startswith("version-000002")]
    days = {p for p in os.listdir(f"{table}/{written}/rows") if p.startswith("day=")}
    assert days == {"day=2014-06-01", "day=2014-06-03", "day=2014-06-04"}

    refresh_month(spark, f"{scratch}/fresh", 1, lines(spark, *june, *late), ex)
    fresh = Counter(map(tuple, read_month(spark, f"{scratch}/fresh", 1).collect()))
    assert Counter(map(tuple, read_month(spark, table, 2).collect())) == fresh
    third = refresh_month(spark, table, 3, lines(spark, *june, *late), ex)
    assert {(r.added, r.renamed) for r in third.collect()} == {(0, 0)}
    assert Counter(map(tuple, read_month(spark, table, 3).collect())) == fresh
    with pytest.raises(FileNotFoundError, match="version 4"):
        refresh_month(spark, table, 5, lines(spark, *june), ex)


def test_stored_clicks_are_joined_with_renamed_ids_only(spark, scratch, monkeypatch):
    ex = exports(spark)
    june = lines(spark, ("2014/06/a.gz", 1, {}), ("2014/06/a.gz", 2, {"f20": "999999"}))
    table = f"{scratch}/month"
    refresh_month(spark, table, 1, june, ex)
    joined = []

    def recorded(facts, lookups, *args, **kwargs):
        joined.append(sum(df.count() for df in lookups.values()))
        return enrich(facts, lookups, *args, **kwargs)

    monkeypatch.setattr(month_table, "enrich", recorded)
    without = {**ex, "campaign_export": ex["campaign_export"].limit(0)}
    assert [(r.click_date.day, r.renamed) for r in refresh_month(spark, table, 2, june, without).orderBy("click_date").collect()] == [(1, 1), (2, 0)]
    assert joined[1] == 1 < joined[0]
    assert {r.campaign_name for r in read_month(spark, table, 2).collect()} == {None}
    with pytest.raises(ValueError, match="one name"):
        refresh_month(spark, table, 3, june, ex, RELATIONAL)
