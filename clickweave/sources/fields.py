"""Splitting raw lines into tab-separated fields.

The log's splitting rule: split on every tab with no quote handling, then
drop all trailing empty fields; a blank line gives one empty field.

The split is evaluated once per line.  Catalyst pushes filters below the
projection that splits a line and copies the split into every predicate
that reads a field; producing the array through ``explode(array(...))``
stops that, because a filter on a generator's output cannot move below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"


def split_line(line: Column | str) -> Column:
    """The fields of a line: trailing tabs removed, then split on each tab."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(c, F.lit(TAB)), TAB, -1)


def with_fields(df: DataFrame, line: str = "line", out: str = "fields") -> DataFrame:
    """Add the split fields of ``line`` as column ``out``, computed once per row."""
    return df.select("*", F.explode(F.array(split_line(line))).alias(out))


def field(fields: Column | str, pos: int) -> Column:
    """Field ``pos`` (zero-based), or NULL when the line is shorter."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, pos)


def scan_delimited(lines: DataFrame) -> DataFrame:
    """Every line as ``file_name, n_fields, fields`` by the log's splitting rule."""
    return with_fields(lines).select(
        "file_name", F.size("fields").cast("int").alias("n_fields"), "fields"
    )
