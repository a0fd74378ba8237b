"""Column functions on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_status, int_value, lenient_timestamp, null_marker, unwrap
from clickweave.functions.legacy_dates import legacy_lenient_timestamp
from clickweave.sources.fields import split_line
from clickweave.sources.lines import glob_prefix, glob_to_regex


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_rules(spark):
    values = ["7", "+7", "-7", "007", "001005", "2147483647", "-2147483648", "2147483648", " 7", "7 ", '"7"',
              "7.0", "", "\\N", None, "1e3", "0x1", "7\n"]
    status = one_col(spark, values, int_status)
    value = one_col(spark, values, int_value)
    assert status == ["int", "int", "int", "int", "int", "int", "int", "malformed", "malformed", "malformed",
                      "malformed", "malformed", "malformed", "missing", "missing", "malformed", "malformed",
                      "malformed"]
    assert value[:7] == [7, 7, -7, 7, 1005, 2147483647, -2147483648]
    assert all(v is None for v in value[7:])


def test_unwrap_is_blind(spark):
    got = one_col(spark, ['"1005"', "1005", '""', "x", "", None, "«é»"], unwrap)
    assert got == ["1005", "00", "", None, None, None, "é"]


def test_null_marker(spark):
    assert one_col(spark, ["\\N", "", "N", None], null_marker) == [None, "", "N", None]


def test_lenient_timestamps(spark):
    values = [
        "2014-06-15 12:00:00",
        "2014-6-5 7:3:9",
        "2014-06-05 07:03:09.123",
        "2014-06-31 00:00:00",
        "2014-05-32 00:00:00",
        "2014-06-30 24:00:00",
        "2014-06-01 00:00:60",
        "soon",
        "2014-06-01",
        " 2014-06-01 00:00:00",
        "",
        None,
    ]
    got = one_col(spark, values, lenient_timestamp)
    assert got == [
        dt.datetime(2014, 6, 15, 12),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        dt.datetime(2014, 7, 1),
        dt.datetime(2014, 6, 1),
        dt.datetime(2014, 7, 1),
        dt.datetime(2014, 6, 1, 0, 1),
        None,
        None,
        None,
        None,
        None,
    ]


def test_legacy_timestamps_accept_signs_blanks_and_script_digits(spark):
    values = [
        "2014-06-15 12:00:00",
        "2014--6-05 00:00:00",
        "2014-06- 5 07:03:09",
        " 2014-06-05 07:03:09",
        "\u0662\u0660\u0661\u0664-\u0660\u0666-\u0660\u0665 07:03:09",
        "2014-06-05 07:03:09 trailing",
        "+2014-06-05 07:03:09",
        "soon",
    ]
    got = one_col(spark, values, legacy_lenient_timestamp)
    assert got == [
        dt.datetime(2014, 6, 15, 12),
        dt.datetime(2013, 6, 5),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        dt.datetime(2014, 6, 5, 7, 3, 9),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a\tb\t", ["a", "b"]),
        ("a\t\tb", ["a", "", "b"]),
        ("", [""]),
        ("\t\t", [""]),
        ('"x\ty"', ['"x', 'y"']),
        ("\\N\t", ["\\N"]),
    ],
)
def test_split_rule(spark, line, fields):
    assert one_col(spark, [line], split_line) == [fields]


def test_globs():
    import re

    rx = re.compile(glob_to_regex("2014/06/*.gz").replace(r"\A", "^").replace(r"\z", "$"))
    assert rx.match("2014/06/clk-000-0000.gz")
    assert not rx.match("2014/06/sub/clk.gz")
    assert not rx.match("2014/07/clk.gz")
    assert not rx.match("2014/06/clk.gzip")
    assert glob_prefix("2014/06/*.gz") == "2014/06/"
    rx2 = re.compile(glob_to_regex("2014/0{5,6}/clk-?.gz").replace(r"\A", "^").replace(r"\z", "$"))
    assert rx2.match("2014/05/clk-1.gz") and rx2.match("2014/06/clk-2.gz") and not rx2.match("2014/07/clk-1.gz")


def test_extreme_numbers_do_not_fail(spark):
    values = ["2014--2147483648-01 00:00:00", "2014-01-01 00:00:99999999999"]
    # The low 32 bits of 99999999999 are 1215752191.
    seconds = dt.datetime(2014, 1, 1) + dt.timedelta(seconds=1215752191)
    assert one_col(spark, values, legacy_lenient_timestamp) == [None, seconds]
    assert one_col(spark, values[1:], lenient_timestamp) == [None]
    # Years beyond 9999 are valid Spark timestamps (Python's datetime cannot hold them).
    assert one_col(spark, ["99999-01-01 00:00:00"], lambda c: F.year(lenient_timestamp(c))) == [99999]
