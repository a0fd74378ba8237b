"""Data-quality reports on accepted clicks and lookups.

Click keys are counted per distinct raw text first.  That aggregation runs
partially inside every task before the shuffle, so a hot key collapses to
one row per task and only distinct keys meet the lookup IDs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import INT_PATTERN, NULL_MARKER
from clickweave.layout import CLICK_WIDTH, LOOKUPS, MONTH, LookupLayout, TimeRange
from clickweave.operators.clicks import ntz_literal
from clickweave.operators.enrich import fits_broadcast, size_checked, stage_facts


# Bytes per (lookup, id) row assumed when sizing a broadcast of lookup IDs.
_ID_ROW_BYTES = 64


def lookup_names(spark, layouts: tuple[LookupLayout, ...] = LOOKUPS) -> DataFrame:
    """The fixed list of lookup names, so every report has one row per lookup."""
    return spark.createDataFrame([(lk.lookup,) for lk in layouts], "lookup string")


def unpivot_keys(clicks: DataFrame, layouts: tuple[LookupLayout, ...] = LOOKUPS) -> DataFrame:
    """``lookup, raw`` for each click and lookup: the key text as written."""
    pairs = F.array(*[F.struct(F.lit(lk.lookup).alias("lookup"), F.col(lk.key_column).alias("raw")) for lk in layouts])
    return clicks.select(F.inline(pairs))


def _classify(raw: Column) -> tuple[Column, Column]:
    missing = raw.isNull() | (raw == F.lit(NULL_MARKER))
    value = F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    status = F.when(missing, F.lit("missing")).when(value.isNotNull(), F.lit("int")).otherwise(F.lit("malformed"))
    return status, value


def key_counts(clicks: DataFrame, dimension: DataFrame, layouts: tuple[LookupLayout, ...] = LOOKUPS) -> DataFrame:
    """``lookup, raw, clicks, status, value, matched`` per distinct key text.

    ``matched`` is true when the integer value equals some ID of the lookup
    in ``dimension`` (``lookup, id`` rows, repeats allowed).
    """
    counted = unpivot_keys(clicks, layouts).groupBy("lookup", "raw").agg(F.count("*").alias("clicks"))
    status, value = _classify(F.col("raw"))
    counted = counted.select("lookup", "raw", "clicks", status.alias("status"), value.alias("value"))
    ids = dimension.select("lookup", F.col("id").alias("value")).distinct().select(
        "lookup", "value", F.lit(True).alias("matched")
    )
    return counted.join(size_checked(ids, _ID_ROW_BYTES), ["lookup", "value"], "left").select(
        "lookup", "raw", "clicks", "status", "value", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def match_rate(clicks: DataFrame, dimension: DataFrame, layouts: tuple[LookupLayout, ...] = LOOKUPS) -> DataFrame:
    """Per lookup: clicks whose key is missing, matched or unmatched, and the matched share.

    A malformed key counts as unmatched.  Every lookup gets a row; the share
    is NULL when there are no clicks.
    """
    keys = key_counts(clicks, dimension, layouts)
    agg = keys.groupBy("lookup").agg(
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("status") == "missing", F.col("clicks")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("matched"), F.col("clicks")).otherwise(0)).alias("matched"),
    )
    out = lookup_names(clicks.sparkSession, layouts).join(agg, "lookup", "left")
    clicks_n = F.coalesce(F.col("clicks"), F.lit(0)).cast("long")
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    matched = F.coalesce(F.col("matched"), F.lit(0)).cast("long")
    return out.select(
        "lookup",
        clicks_n.alias("clicks"),
        missing.alias("missing"),
        matched.alias("matched"),
        (clicks_n - missing - matched).alias("unmatched"),
        F.try_divide(matched.cast("double"), F.nullif(clicks_n, F.lit(0)).cast("double")).alias("match_share"),
    )


def unmatched_keys(clicks: DataFrame, dimension: DataFrame, layouts: tuple[LookupLayout, ...] = LOOKUPS) -> DataFrame:
    """Integer key values of accepted clicks that no lookup row carries.

    ``clicks`` counts the clicks carrying the value; ``spellings`` the
    distinct raw texts seen for it (``007`` and ``7`` are one value).
    """
    keys = key_counts(clicks, dimension, layouts)
    return (
        keys.where((F.col("status") == "int") & ~F.col("matched"))
        .groupBy("lookup", F.col("value").alias("key_value"))
        .agg(F.sum("clicks").cast("long").alias("clicks"), F.count("*").cast("int").alias("spellings"))
    )


def approx_distinct_unmatched_keys(
    clicks: DataFrame,
    dimension: DataFrame,
    layouts: tuple[LookupLayout, ...] = LOOKUPS,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per lookup, an estimate of the number of distinct unmatched integer key values.

    A HyperLogLog++ sketch with relative standard deviation ``relative_sd``
    (1% keeps the error under 5% with probability above 0.99); it is exact
    for small counts and reports 0 when there are none.  Where the lookup IDs
    fit a broadcast, each task drops the matched values and sketches the rest,
    so only sketches are shuffled.  Otherwise the distinct values are joined
    with the IDs first.
    """
    pairs = unpivot_keys(clicks, layouts)
    _, value = _classify(F.col("raw"))
    values = pairs.select("lookup", value.alias("value")).where(F.col("value").isNotNull())
    ids = dimension.select("lookup", F.col("id").alias("value")).distinct()
    if fits_broadcast(ids, _ID_ROW_BYTES):
        ids = F.broadcast(ids)
    else:
        # Partial in every task, so a hot key is one row per task before the join's shuffle.
        values, ids = values.distinct(), ids.hint("merge")
    unmatched = values.join(ids, ["lookup", "value"], "left_anti")
    agg = unmatched.groupBy("lookup").agg(F.approx_count_distinct("value", relative_sd).alias("distinct_keys"))
    return lookup_names(clicks.sparkSession, layouts).join(agg, "lookup", "left").select(
        "lookup", F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys")
    )


RATE_SCHEMA = "lookup string, clicks long, missing long, matched long, unmatched long, match_share double"

# Two-sided 99% normal quantile and the allowed relative error of a share.
_Z99 = 2.5758293035489004
_REL_ERROR = 0.05


def required_sample(share: float | None) -> float:
    """Clicks needed for a share estimate within 5% relative error at 99%.

    A sample without any match bounds no relative error: all clicks are needed.
    """
    if share is None:
        return 0
    if share <= 0.0:
        return math.inf
    return math.ceil(_Z99 * _Z99 * (1.0 - share) / (share * _REL_ERROR * _REL_ERROR))


def estimate_match_share(
    lines: DataFrame,
    dimension: DataFrame,
    layouts: tuple[LookupLayout, ...] = LOOKUPS,
    *,
    parse: Callable[[DataFrame], DataFrame] = lambda clicks: clicks,
    min_fraction: float = 0.01,
    min_rows: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """Each lookup's matched share estimated from a uniform random sample of clicks.

    ``parse`` turns lines into accepted clicks; only the lines drawn are
    parsed, and only they can fail it.  A Bernoulli sample of the lines holds
    at least ``min_fraction`` of the clicks, with a margin of a quarter.  If
    it has fewer than ``min_rows`` clicks, or too few for the error bound of
    a small share, a larger one is drawn, up to all lines.  ``sampled`` is
    the number of clicks used.
    """
    fraction = 1.25 * max(min_fraction, min_rows / max(1, lines.count()))
    while True:
        drawn = lines if fraction >= 1.0 else lines.sample(fraction=fraction, seed=seed)
        rows = match_rate(parse(drawn), dimension, layouts).collect()
        sampled = rows[0]["clicks"] if rows else 0
        needed = max([min_rows, *(required_sample(r["match_share"]) for r in rows)])
        if fraction >= 1.0 or needed <= sampled:
            break
        fraction *= 1.2 * needed / max(1, sampled)
    rate = lines.sparkSession.createDataFrame(rows, RATE_SCHEMA)
    return rate.select("lookup", "match_share", F.col("clicks").alias("sampled"))


def month_folder_profile(times: DataFrame, time_range: TimeRange = MONTH) -> DataFrame:
    """Per month folder: readable 155-field clicks before, inside and after ``time_range``.

    ``times`` is ``file_name, n_fields, event_time``.  The folder is the part
    of ``file_name`` before its last ``/``.
    """
    t = F.col("event_time")
    start = ntz_literal(time_range.start)
    end = ntz_literal(time_range.end)
    folder = F.regexp_extract(F.col("file_name"), r"\A(.*)/", 1)
    return (
        times.where((F.col("n_fields") == CLICK_WIDTH) & t.isNotNull())
        .groupBy(folder.alias("folder"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(t < start).alias("before"),
            F.count_if((t >= start) & (t < end)).alias("in_month"),
            F.count_if(t >= end).alias("after"),
        )
    )


def repeated_click_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that occur more than once, compared exactly.

    ``copies`` counts occurrences, ``files`` the distinct files holding the
    line and ``first_file`` the smallest such file name.  A first pass counts
    hashes only; full lines are compared, and shuffled, just where a hash
    repeats.  Counting is partial per task before the shuffle, so even a line
    repeated a billion times leaves each task as a single row.
    """
    hashed = lines.where(F.col("line") != F.lit("")).withColumn("hash", F.xxhash64("line"))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return (
        hashed.join(size_checked(repeated, _ID_ROW_BYTES), "hash", "left_semi")
        .groupBy("line")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("copies") >= 2)
    )


def hot_keys(
    clicks: DataFrame, layouts: tuple[LookupLayout, ...] = LOOKUPS, min_share: float = 0.01
) -> DataFrame:
    """Per lookup, the integer key values carried by at least ``min_share`` of the clicks.

    Hot keys are where shuffled joins skew, so this is the list to watch
    when choosing salting or skew-join settings.  Counting is partial per
    task before the shuffle.  ``share`` is the key's clicks over all clicks.
    """
    pairs = unpivot_keys(clicks, layouts)
    _, value = _classify(F.col("raw"))
    counted = pairs.select("lookup", value.alias("key_value")).groupBy("lookup", "key_value").agg(
        F.count("*").alias("clicks")
    )
    counted = stage_facts(counted, "key-counts")  # both uses below read the counts, not the clicks
    totals = counted.groupBy("lookup").agg(F.sum("clicks").alias("total"))
    return (
        counted.where(F.col("key_value").isNotNull())
        .join(totals, "lookup")
        .select("lookup", "key_value", "clicks", (F.col("clicks") / F.col("total")).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )
