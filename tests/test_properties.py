"""Column rules against plain-Python versions of the same rules, on generated values.

Each test draws a few hundred values with Hypothesis and evaluates them in a
single Spark job, so the comparison covers many odd values cheaply.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_status, int_value, lenient_timestamp, unwrap
from clickweave.sources.fields import split_line

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def py_split(line: str) -> list[str]:
    fields = line.split("\t")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields


def py_int(text: str | None):
    if text is None or text == "\\N":
        return "missing", None
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        v = int(text)
        if -(2**31) <= v < 2**31:
            return "int", v
    return "malformed", None


def py_lenient(text: str):
    m = re.match(r"([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)", text, flags=re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    months = y * 12 + (mo - 1)
    base = dt.datetime(months // 12, months % 12 + 1, 1)
    return base + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)


line_text = st.lists(st.sampled_from(["", "a", "\\N", '"q"', " ", "x y", "é", "1"]), max_size=8).map("\t".join)
key_text = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,12}\Z"),
    st.sampled_from(["\\N", "", " 7", "7 ", "7.0", '"7"', "0x7", "٣", "+", "-"]),
    st.text(alphabet="0123456789+- .a", max_size=6),
)
time_text = st.builds(
    lambda y, mo, d, h, mi, s, tail: f"{y}-{mo}-{d} {h}:{mi}:{s}{tail}",
    st.integers(1900, 2100), st.integers(1, 14), st.integers(1, 40), st.integers(0, 30), st.integers(0, 70),
    st.integers(0, 70), st.sampled_from(["", ".123", " junk"]),
)


@SETTINGS
@given(lines=st.lists(line_text, min_size=50, max_size=300))
def test_split_rule_matches_python(spark, lines):
    assert evaluate(spark, lines, split_line) == [py_split(x) for x in lines]


@SETTINGS
@given(keys=st.lists(key_text, min_size=50, max_size=300))
def test_integer_rules_match_python(spark, keys):
    status = evaluate(spark, keys, int_status)
    value = evaluate(spark, keys, int_value)
    want = [py_int(k) for k in keys]
    assert status == [s for s, _ in want]
    assert [v if s == "int" else None for v, (s, _) in zip(value, want)] == [v for _, v in want]


@SETTINGS
@given(times=st.lists(time_text, min_size=50, max_size=300))
def test_lenient_times_match_calendar_arithmetic(spark, times):
    assert evaluate(spark, times, lenient_timestamp) == [py_lenient(t) for t in times]


@SETTINGS
@given(ids=st.lists(st.text(max_size=6), min_size=50, max_size=200))
def test_unwrap_matches_python(spark, ids):
    assert evaluate(spark, ids, unwrap) == [x[1:-1] if len(x) >= 2 else None for x in ids]


# Zero digits of a few scripts; a digit is zero + its value.  The last one's digits take two UTF-16 units.
SCRIPT_ZEROS = [0x30, 0x660, 0x966, 0xFF10, 0x1D7CE]


def jdk_times(spark, texts):
    """The texts as Java's own lenient date format reads them."""
    java = spark._jvm.java
    reader = java.text.SimpleDateFormat("yyyy-MM-dd HH:mm:ss")
    reader.setTimeZone(java.util.TimeZone.getTimeZone("UTC"))
    dates = [reader.parse(text, java.text.ParsePosition(0)) for text in texts]
    return [d and dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=d.getTime()) for d in dates]


def spelled(value: int, zero: int, blanks: str) -> str:
    digits = "".join(chr(zero + int(c)) for c in str(abs(value)))
    return blanks + ("-" if value < 0 else "") + digits


legacy_text = st.builds(
    lambda y, mo, d, h, mi, s, zero, blanks: "{}-{}-{} {}:{}:{}".format(
        spelled(y, zero, blanks), spelled(mo, zero, ""), spelled(d, zero, blanks), spelled(h, zero, ""),
        spelled(mi, zero, blanks), spelled(s, zero, "")
    ),
    st.integers(1900, 2100), st.integers(-20, 30), st.integers(-40, 60), st.integers(-30, 30),
    st.integers(-100, 100), st.integers(-100, 100), st.sampled_from(SCRIPT_ZEROS), st.sampled_from(["", " ", "\t "]),
)


@SETTINGS
@given(times=st.lists(legacy_text, min_size=50, max_size=300))
def test_legacy_reader_matches_the_jdk(spark, times):
    from clickweave.functions.legacy_dates import legacy_lenient_timestamp

    assert evaluate(spark, times, legacy_lenient_timestamp) == jdk_times(spark, times)


def test_odd_numbers_read_as_the_jdk_reads_them(spark):
    from clickweave.functions.legacy_dates import legacy_lenient_timestamp

    days = ["1E1", "15E-1", "-1E1", "1E", "1e1", "4294967297", "-4294967297", "1.5", "\U0001d7d3", "\u0665", "+5", ""]
    times = [f"2014-06-{day} 00:00:00" for day in days] + ["2014-06-05 00:00:1E1", "2014-06-05 00:00:7E", "2014-06-05 00:00"]
    assert evaluate(spark, times, legacy_lenient_timestamp) == jdk_times(spark, times)
