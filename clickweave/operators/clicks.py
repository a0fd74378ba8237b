"""From raw click lines to typed, accepted clicks.

A line is a click when it has exactly 155 fields.  A click is accepted by
the month jobs when its event time falls in the job's range.  The field
split and the event-time parse each run once per line (see
``clickweave.sources.fields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import (
    int_status,
    lenient_time_prefix,
    null_marker,
    or_fail_unreadable,
    time_parts_of_prefix,
    timestamp_from_parts,
    unwrap,
)
from clickweave.layout import CLICK_FIELDS, CLICK_WIDTH, EVENT_TIME_POS, LOOKUPS, MONTH, TimeRange
from clickweave.sources.fields import field, with_fields
from clickweave.sources.lines import spread_narrow_scan

RAW_TIME = "event_time_raw"


def _split_clicks(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``file_name, [line], n_fields``, the thirteen raw fields and the raw time text."""
    lines = lines.select("file_name", "line")
    df = with_fields(lines if lines.isStreaming else spread_narrow_scan(lines))
    cols: list[Column | str] = ["file_name"]
    if keep_line:
        cols.append("line")
    cols.append(F.size("fields").cast("int").alias("n_fields"))
    cols += [field("fields", pos).alias(name) for name, pos, _ in CLICK_FIELDS]
    cols.append(field("fields", EVENT_TIME_POS).alias(RAW_TIME))
    return df.select(*cols)


def _pin(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as a column evaluated once, even under filters that read it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_event_time(df: DataFrame, fail_on_unreadable: bool) -> DataFrame:
    # The regular expression runs once per line in a projection; the
    # timestamp is then pinned by a generator so filters reuse it.
    df = df.select("*", lenient_time_prefix(unwrap(F.col(RAW_TIME))).alias("__time_prefix"))
    df = df.select("*", time_parts_of_prefix(F.col("__time_prefix")).alias("__time_parts"))
    parsed = timestamp_from_parts(F.col("__time_parts"))
    if fail_on_unreadable:
        parsed = or_fail_unreadable(parsed, unwrap(F.col(RAW_TIME)))
    guarded = F.when(F.col("n_fields") == CLICK_WIDTH, parsed)
    return _pin(df, guarded, "event_time").drop("__time_prefix", "__time_parts")


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal; a Python datetime would be read in the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _in_range(t: Column, time_range: TimeRange) -> Column:
    return (t >= ntz_literal(time_range.start)) & (t < ntz_literal(time_range.end))


def _named(raw: bool) -> list[Column]:
    if raw:
        return [F.col(name) for name, _, _ in CLICK_FIELDS]
    return [null_marker(name).alias(name) for name, _, _ in CLICK_FIELDS]


def parse_click_lines(lines: DataFrame, *, keep_line: bool = False) -> DataFrame:
    """Typed clicks of all lines with exactly 155 fields.

    Columns: ``file_name``, the thirteen named fields as written (quotes
    kept, the missing-value marker as NULL) and ``event_time``, NULL when the
    time is unreadable; with ``keep_line`` also ``line``.
    """
    df = _split_clicks(lines, keep_line=keep_line).where(F.col("n_fields") == CLICK_WIDTH)
    df = _with_event_time(df, fail_on_unreadable=False)
    return df.select("file_name", *_named(raw=False), "event_time", *(["line"] if keep_line else []))


def accepted_click_fields(
    lines: DataFrame, time_range: TimeRange = MONTH, *, keep_line: bool = False, strict_time: bool = True
) -> DataFrame:
    """Clicks with 155 fields and an event time in ``time_range``.

    Keys and payload keep their raw text here (the marker included) so that
    later steps can tell a missing key from a malformed one.  An unreadable
    event time in a 155-field line fails the job (or, without
    ``strict_time``, drops the line); shorter or longer lines are dropped
    before their time is read.
    """
    df = _split_clicks(lines, keep_line=keep_line).where(F.col("n_fields") == CLICK_WIDTH)
    df = _with_event_time(df, fail_on_unreadable=strict_time)
    inside = _in_range(F.col("event_time"), time_range)
    # Tying the keys to the time keeps filters on them behind the check of the
    # time, so a bad key can't hide an unreadable time.
    keys = {lk.key_column: F.when(inside, F.col(lk.key_column)) for lk in LOOKUPS}
    return df.where(inside).withColumns(keys)


def accepted_clicks(lines: DataFrame, time_range: TimeRange = MONTH) -> DataFrame:
    """Accepted clicks as the thirteen named text columns, the marker as NULL."""
    return accepted_click_fields(lines, time_range).select(*_named(raw=False))


def filter_time_range(lines: DataFrame, time_range: TimeRange = MONTH) -> DataFrame:
    """``file_name, line, event_time`` of the 155-field lines inside ``time_range``."""
    return accepted_click_fields(lines, time_range, keep_line=True).select("file_name", "line", "event_time")


def valid_keys(layout_keys: list[str]) -> Column:
    """True when every listed key column holds a strict 32-bit integer."""
    cond = F.lit(True)
    for k in layout_keys:
        cond = cond & (int_status(F.col(k)) == F.lit("int"))
    return cond


def filter_valid_keys(lines: DataFrame, time_range: TimeRange = MONTH) -> DataFrame:
    """Lines inside ``time_range`` whose six join keys are all strict integers."""
    df = accepted_click_fields(lines, time_range, keep_line=True)
    return df.where(valid_keys([lk.key_column for lk in LOOKUPS])).select("file_name", "line", "event_time")


def reject_click_lines(lines: DataFrame, time_range: TimeRange = MONTH) -> DataFrame:
    """Lines the month jobs do not accept, with the first reason that applies.

    ``width``: not exactly 155 fields; ``time``: the event time is unreadable;
    ``range``: the event time is outside ``time_range``.
    """
    df = _split_clicks(lines, keep_line=True)
    df = _with_event_time(df, fail_on_unreadable=False)
    t = F.col("event_time")
    reason = (
        F.when(F.col("n_fields") != CLICK_WIDTH, F.lit("width"))
        .when(t.isNull(), F.lit("time"))
        .when(~_in_range(t, time_range), F.lit("range"))
    )
    return df.select("file_name", "line", "n_fields", reason.alias("reason")).where(F.col("reason").isNotNull())


def click_times(lines: DataFrame) -> DataFrame:
    """``file_name, n_fields, event_time`` for every line (time NULL unless 155 fields and readable)."""
    df = _split_clicks(lines)
    df = _with_event_time(df, fail_on_unreadable=False)
    return df.select("file_name", "n_fields", "event_time")
