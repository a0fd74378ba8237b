"""Small hand-built click lines and lookup exports covering the edge cases.

All values are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAB = "\t"
N = "\\N"

CLICK_DEFAULTS = {
    20: "1",
    15: "1",
    104: "1",
    68: "dev-7",
    70: "hash-7",
    120: '"Agent/1.0 (a, b)"',
    109: '"iOS"',
    110: '"7.1"',
    35: "1",
    36: "1",
    37: "1",
    105: "1",
    19: "c01",
    123: '"2014-06-15 12:00:00"',
}


def click_line(width: int = 155, last: str = "x", **changes) -> str:
    """A click line of ``width`` fields; ``changes`` map ``f<pos>`` to a value."""
    fields = ["x"] * width
    for pos, value in CLICK_DEFAULTS.items():
        if pos < width:
            fields[pos] = value
    for key, value in changes.items():
        fields[int(key[1:])] = value
    fields[width - 1] = last if width - 1 not in CLICK_DEFAULTS else fields[width - 1]
    return TAB.join(fields)


def case(name: str, width: int = 155, last: str = "x", **changes) -> str:
    return click_line(width, last, f19=name, **changes)


# (case, line) for every case that must not fail the job.
CASES = [
    ("c01", case("c01")),
    ("c02", case("c02", f123='"2014-06-01 00:00:00"')),
    ("c03", case("c03", f123='"2014-07-01 00:00:00"')),
    ("c04", case("c04", f123='"2014-05-31 23:59:59"')),
    ("c05", case("c05", f20="99")),
    ("c06", case("c06", f20=N)),
    ("c07", case("c07", f105=N)),
    ("c08", case("c08", f20="2")),
    ("c09", case("c09", f20="001")),
    ("c10", case("c10", f20="3")),
    ("c11", case("c11", f20="4")),
    ("c12", case("c12", f20="5")),
    ("c13", case("c13", f20="6")),
    ("c14", case("c14", width=154)),
    ("c15", case("c15", last="")),
    ("c16", case("c16", width=156, last="")),
    ("c17", case("c17", f123='"2014-05-32 00:00:00"')),
    ("c18", case("c18", f123='"2014-06-31 00:00:00"')),
]


def wide(values: dict[int, str], width: int) -> str:
    fields = ["y"] * width
    for pos, value in values.items():
        fields[pos] = value
    return TAB.join(fields)


CAMPAIGN_LINES = [
    wide({0: '"1"', 5: '"one"'}, 47),
    wide({0: '"2"', 5: '"old"'}, 47),
    wide({0: '"2"', 5: '"new"'}, 47),
    wide({0: '"3"', 5: N}, 47),
    wide({0: '"4"', 5: '"short"'}, 46),
    wide({0: "5", 5: '"bare"'}, 47),
    wide({0: "969", 5: '"sliced"'}, 47),
]

OTHER_EXPORTS = {
    "publisher_export": [wide({0: '"1"', 6: '"pub one"'}, 9)],
    "sub_publisher_export": [wide({0: '"1"', 2: '"subpub one"'}, 4)],
    "sub_site_export": [wide({0: '"1"', 2: '"site one"'}, 3)],
    "sub_campaign_export": [wide({0: '"1"', 2: '"subcamp one"'}, 8)],
    "country_export": [wide({0: '"1"', 1: '"NE"', 2: '"Nexteria"', 3: '"NA"'}, 4)],
}


def click_frame(spark: SparkSession, lines: list[str], file_name: str = "2014/06/clk-000-0000.gz") -> DataFrame:
    return spark.createDataFrame([(file_name, line) for line in lines], "file_name string, line string")


def export_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def exports(spark: SparkSession, campaign_lines: list[str] | None = None, **overrides) -> dict[str, DataFrame]:
    out = {"campaign_export": export_frame(spark, campaign_lines or CAMPAIGN_LINES)}
    for name, lines in OTHER_EXPORTS.items():
        out[name] = export_frame(spark, overrides.get(name, lines))
    return out
