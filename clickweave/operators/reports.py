"""Reports over the clicks of all month folders: daily totals, and each device's last click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_value
from clickweave.layout import LookupLayout
from clickweave.operators.clicks import parse_click_lines
from clickweave.operators.devices import decide_ties, device_clicks, keys_by_time, own_device
from clickweave.operators.enrich import EnrichOptions, enrich
from clickweave.operators.lookups import latest_per_id
from clickweave.session import store


def campaign_daily_report(lines: DataFrame, campaigns: DataFrame, publishers: DataFrame) -> DataFrame:
    """Clicks, unique clicks and distinct devices per day, campaign and publisher, with totals.

    Level ``publisher`` has a row per day, campaign and publisher, ``campaign``
    one per day and campaign, ``day`` one per day.  Unreadable times and keys
    that are no integers form groups of their own, so every level adds up to
    all 155-field lines.  Names are those on the lookups' last lines.
    """
    clicks = parse_click_lines(lines).select(
        F.col("event_time").cast("date").alias("click_date"),
        int_value("campaign_id").alias("campaign_id"),
        int_value("publisher_id").alias("publisher_id"),
        (F.col("is_unique") == "1").alias("unique"),
        own_device().alias("device"),
    )
    levels = [["click_date", "campaign_id", "publisher_id"], ["click_date", "campaign_id"], ["click_date"]]
    totals = clicks.groupingSets(levels, "click_date", "campaign_id", "publisher_id").agg(
        F.element_at(F.array(*map(F.lit, ("publisher", "campaign", "", "day"))), F.grouping_id().cast("int") + 1).alias("level"),
        F.count("*").alias("clicks"),
        F.count_if("unique").alias("unique_clicks"),
        F.count_distinct("device").alias("devices"),
    )
    for lookup, key, name in ((campaigns, "campaign_id", "campaign_name"), (publishers, "publisher_id", "publisher_name")):
        totals = totals.join(latest_per_id(lookup).select(F.col("id").alias(key), F.col("name").alias(name)), key, "left")
    return totals.select(
        "level", "click_date", "campaign_id", "campaign_name", "publisher_id", "publisher_name",
        "clicks", "unique_clicks", "devices",
    )


def device_last_click(
    lines: DataFrame, lookups: dict[str, DataFrame], layouts: tuple[LookupLayout, ...]
) -> DataFrame:
    """Each device's number of clicks, first and last click time, and its last click's keys and names.

    Among clicks at a device's last time the one whose line is greatest counts.
    Whole lines are compared, and shuffled, only where such clicks have different keys.
    """
    clicks = device_clicks(lines)
    devices = store(
        keys_by_time(clicks).groupBy("device_id").agg(
            F.sum("n").alias("clicks"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max_by(F.struct("low", "high"), "event_time").alias("last"),
        ),
        "devices",
    )
    tied = ~F.col("last.low").eqNullSafe(F.col("last.high"))
    open_times = devices.where(tied).select("device_id", F.col("last_time").alias("event_time"))
    decided = decide_ties(clicks, open_times).drop("event_time")
    facts = devices.join(decided, "device_id", "left").withColumn("keys", F.coalesce("decided", "last.low"))
    facts = facts.select("device_id", "clicks", "first_time", "last_time", "keys.campaign_id", "keys.publisher_id")
    columns = (
        "device_id", "clicks", "first_time", "last_time", "campaign_id", "campaign_name", "publisher_id", "publisher_name",
    )
    return enrich(facts, lookups, EnrichOptions(malformed="unmatched"), layouts, columns)


def compare_rows(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """The distinct rows that two tables with equal columns hold a different number of times.

    Adds ``first_name`` and ``second_name``, how often each table holds the row.
    """
    columns = first.columns
    rows = first.withColumn("__first", F.lit(True)).unionByName(second.withColumn("__first", F.lit(False)))
    counted = rows.groupBy(*columns).agg(
        F.count_if("__first").alias(first_name), F.count_if(~F.col("__first")).alias(second_name)
    )
    return counted.where(F.col(first_name) != F.col(second_name))
