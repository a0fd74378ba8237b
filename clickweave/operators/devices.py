"""Jobs on devices: crediting installs to clicks, shared audiences, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_value
from clickweave.layout import CLICK_POSITIONS, CLICK_WIDTH, NULL_MARKER, SHARED_DEVICE_ID, LookupLayout
from clickweave.operators.clicks import parse_click_lines
from clickweave.operators.enrich import EnrichOptions, broadcast_limit, enrich, measure_lookups
from clickweave.operators.lookups import latest_per_id
from clickweave.session import store
from clickweave.sources.fields import field, with_fields
from clickweave.sources.lines import spread_narrow_scan


def own_device(device: str | Column = "device_id") -> Column:
    """The device ID, or NULL where it is missing, empty or the one that many devices share."""
    device = F.col(device) if isinstance(device, str) else device
    return F.when(~device.isin("", NULL_MARKER, SHARED_DEVICE_ID), device)


def device_clicks(lines: DataFrame) -> DataFrame:
    """``device_id, event_time, keys, line`` of the readable clicks that name a device of their own."""
    clicks = parse_click_lines(lines, keep_line=True).withColumn("device_id", own_device())
    return clicks.where("device_id is not null and event_time is not null").select(
        "device_id", "event_time", F.struct("campaign_id", "publisher_id").alias("keys"), "line"
    )


def keys_by_time(clicks: DataFrame) -> DataFrame:
    """A row for each device and time with clicks: their number ``n``, lowest and highest keys."""
    return clicks.groupBy("device_id", "event_time").agg(
        F.count("*").alias("n"), F.min("keys").alias("low"), F.max("keys").alias("high")
    )


def decide_ties(clicks: DataFrame, times: DataFrame) -> DataFrame:
    """The keys of the greatest line at each device and time of ``times``, as ``decided``.

    Whole lines are compared, and shuffled, only for these times.
    """
    open_clicks = clicks.join(times.distinct(), ["device_id", "event_time"])
    return open_clicks.groupBy("device_id", "event_time").agg(F.max_by("keys", "line").alias("decided"))


def attribute_installs(
    installs: DataFrame, lines: DataFrame, lookups: dict[str, DataFrame], layouts: tuple[LookupLayout, ...]
) -> DataFrame:
    """Credit each install (``device_id, install_time``) to its device's latest click at or before it.

    ``lines`` is the click log.  Of clicks at one time that with the greatest line
    counts.  Returns a row for each install, repeats kept; the click's columns are
    NULL if there is none, as for installs without a device of their own.

    Clicks and installs are counted by device and second before they meet, so
    even a device with most of the clicks is a short list in time order.
    """
    clicks = device_clicks(lines)
    asked = installs.groupBy("device_id", "install_time").agg(F.count("*").alias("copies"))
    asked = store(asked.withColumn("own", own_device()), "installs")
    times = keys_by_time(clicks).select(
        F.col("device_id").alias("own"), F.col("event_time").alias("at"), F.lit(0).alias("step"),
        F.struct("event_time", "low", "high").alias("click"),
    )
    both = times.unionByName(
        asked.where("own is not null").select(
            "own", F.col("install_time").alias("at"), F.lit(1).alias("step"), "device_id", "copies"
        ),
        allowMissingColumns=True,
    )
    before = Window.partitionBy("own").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("click", F.last("click", ignorenulls=True).over(before)).where("step = 1")
    found = store(found.select("device_id", F.col("at").alias("install_time"), "copies", "click.*"), "credited")
    tied = found.where(~F.col("low").eqNullSafe(F.col("high")))
    decided = decide_ties(clicks, tied.select("device_id", "event_time"))
    found = found.join(decided, ["device_id", "event_time"], "left").withColumn("keys", F.coalesce("decided", "low"))
    found = found.select("device_id", "install_time", "copies", F.col("event_time").alias("click_time"), "keys.*")
    rest = asked.where("own is null").select("device_id", "install_time", "copies")
    facts = found.unionByName(rest, allowMissingColumns=True)
    facts = facts.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    columns = ("device_id", "install_time", "click_time", "campaign_id", "campaign_name", "publisher_id", "publisher_name")
    return enrich(facts, lookups, EnrichOptions(malformed="unmatched"), layouts, columns)


def publisher_audience_overlap(lines: DataFrame, publishers: DataFrame) -> DataFrame:
    """Each two publishers with devices in common: names, devices of each, and how many they share.

    Devices with the same set of publishers are counted together first, and pairs
    are added up within each task, so what is shuffled grows with the pairs of
    publishers and not with the clicks.
    """
    fields = with_fields(spread_narrow_scan(lines.select("line"))).where(F.size("fields") == CLICK_WIDTH)
    seen = fields.select(
        int_value(field("fields", CLICK_POSITIONS["publisher_id"])).alias("publisher"),
        own_device(field("fields", CLICK_POSITIONS["device_id"])).alias("device"),
    )
    seen = store(seen.where("publisher is not null and device is not null").distinct(), "audiences")

    sets = seen.groupBy("device").agg(F.sort_array(F.collect_set("publisher")).alias("publishers"))
    sets = sets.where(F.size("publishers") > 1).groupBy("publishers").agg(F.count("*").alias("n"))
    first = sets.select("n", "publishers", F.posexplode("publishers").alias("at", "publisher_a"))
    others = F.slice("publishers", F.col("at") + 2, F.size("publishers"))
    pairs = first.select("n", "publisher_a", F.explode(others).alias("publisher_b"))
    pairs = pairs.groupBy("publisher_a", "publisher_b").agg(F.sum("n").alias("shared_devices"))

    about = seen.groupBy("publisher").agg(F.count("*").alias("devices"))
    names = latest_per_id(publishers).select(F.col("id").alias("publisher"), "name")
    about = store(about.join(names, "publisher", "left"), "publishers")
    for side in "ab":
        pairs = pairs.join(about.select(*[F.col(c).alias(f"{c}_{side}") for c in about.columns]), f"publisher_{side}")
    return pairs.select("publisher_a", "publisher_b", "name_a", "name_b", "devices_a", "devices_b", "shared_devices")


def erase_devices(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``lines`` without those of the devices in ``requests``, a table of ``device_id``.

    A line goes if its device field is a requested ID, or its device hash field the
    lower-case hex SHA-1 of one; either is enough, at any field count.  Requests
    that are NULL, empty, the missing marker or the shared ID name no device and
    remove nothing.  Requests are broadcast if they are small enough when measured.
    """
    ids = requests.select(own_device().alias("id")).where("id is not null").distinct()
    spark = lines.sparkSession
    small = 3 * measure_lookups({"ids": ids.select(F.col("id").alias("name"))})["ids"] <= broadcast_limit(spark, EnrichOptions())
    left = with_fields(lines.select("file_name", "line"))
    for kind, key in (("device_id", F.col("id")), ("device_id_hash", F.sha1(F.col("id").cast("binary")))):
        value = field("fields", CLICK_POSITIONS[kind])
        # Lines without a device match nothing; a text that no field can hold spreads them when lines are shuffled.
        value = F.coalesce(own_device(value), F.concat(F.lit("\t"), F.monotonically_increasing_id().cast("string")))
        wanted = ids.select(key.alias("wanted"))
        wanted = F.broadcast(wanted) if small else wanted.hint("merge")
        left = left.withColumn("value", value).join(wanted, F.col("value") == F.col("wanted"), "left_anti")
    return left.select("file_name", "line")
