"""Plan shape: one split per line, broadcast lookups with no shuffle of the clicks."""

from dataclasses import replace

from clickweave.layout import MONTH_GLOB
from clickweave.operators.enrich import KEEP_MISSING, RELATIONAL
from clickweave.plans.jobs import enrich_month
from clickweave.plans.tables import LineTables


def plan_text(df) -> str:
    """The executed plan; for an adaptive plan, its final form only."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_click_lines_are_split_once(spark, sf0001):
    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), replace(KEEP_MISSING, strategy="broadcast"))
    text = optimized_text(df)
    # One split for the clicks and one per lookup export.
    assert text.count("split(rtrim(") == 7


def test_event_time_is_parsed_once(spark, sf0001):
    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), replace(KEEP_MISSING, strategy="broadcast"))
    assert optimized_text(df).count("regexp_extract(") == 1


def test_broadcast_plan_does_not_shuffle_clicks(spark, sf0001):
    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), replace(KEEP_MISSING, strategy="broadcast"))
    df.collect()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_auto_strategy_broadcasts_small_lookups(spark, sf0001):
    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), KEEP_MISSING)
    df.collect()
    assert plan_text(df).count("BroadcastHashJoin") == 6


def test_auto_strategy_shuffles_when_limit_is_exceeded(spark, sf0001):
    t = LineTables(sf0001)
    opts = replace(KEEP_MISSING, broadcast_limit_bytes=0)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), opts)
    assert "Join LeftOuter" in optimized_text(df)
    # Only the short tables of hot keys are broadcast, no lookup.
    text = optimized_text(df).lower()
    assert text.count("strategy=broadcast") == text.count(" = hot_key#") > 0
    plain = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), replace(opts, split_hot_keys=False))
    assert "broadcast" not in optimized_text(plain).lower().replace("broadcastjoinhint", "")


def test_relational_plan_uses_merge_joins(spark, sf0001):
    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), replace(RELATIONAL, strategy="merge"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("SortMergeJoin") == 6


def test_month_filter_reaches_the_scan(spark, sf0001):
    lines = LineTables(sf0001).clicks(spark, MONTH_GLOB)
    text = plan_text(lines)
    assert "StringStartsWith(file_name,2014/06/)" in text
