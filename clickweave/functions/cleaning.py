"""Column expressions that clean the raw text fields of the logs.

Every function takes and returns a ``Column`` built from Spark's built-in
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.layout import NULL_MARKER

# A strict 32-bit integer: optional sign, then ASCII digits only.  \A and \z
# anchor the whole value; $ would also accept a trailing line break.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Six runs of ASCII digits laid out as Y-M-D h:m:s at the start of the text.
LENIENT_TIME_PATTERN = r"\A[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"

STATUS_MISSING = "missing"
STATUS_INT = "int"
STATUS_MALFORMED = "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c: Column | str) -> Column:
    """The value, or NULL where it is the missing-value marker."""
    return F.nullif(_col(c), F.lit(NULL_MARKER))


def unwrap(c: Column | str) -> Column:
    """Drop the first and last character, whatever they are.

    Texts shorter than two characters give NULL; counting is by code point.
    """
    c = _col(c)
    n = F.char_length(c)
    return F.when(n >= 2, F.substring(c, F.lit(2), n - 2))


def int_status(raw: Column | str) -> Column:
    """Classify key text as ``missing`` (the marker or NULL), ``int`` or ``malformed``."""
    raw = _col(raw)
    return (
        F.when(raw.isNull() | (raw == F.lit(NULL_MARKER)), F.lit(STATUS_MISSING))
        .when(raw.rlike(INT_PATTERN) & raw.try_cast("int").isNotNull(), F.lit(STATUS_INT))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def int_value(raw: Column | str) -> Column:
    """The 32-bit integer a text spells by strict rules, else NULL.

    Accepts an optional sign and ASCII digits, leading zeros allowed; rejects
    blanks, padding, decimals and values outside the 32-bit range.
    """
    raw = _col(raw)
    return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))


def lenient_time_prefix(text: Column | str) -> Column:
    """The ``Y-M-D h:m:s`` digits at the start of the text, or an empty string."""
    return F.regexp_extract(_col(text), LENIENT_TIME_PATTERN, 0)


def time_parts_of_prefix(prefix: Column | str) -> Column:
    """The six numbers of a prefix from :func:`lenient_time_prefix` as ``array<int>``."""
    prefix = _col(prefix)
    pieces = F.split(prefix, "[- :]")
    return F.when(prefix != F.lit(""), F.array(*[F.get(pieces, i).try_cast("int") for i in range(6)]))


def lenient_time_parts(text: Column | str) -> Column:
    """The six numbers of a ``Y-M-D h:m:s`` prefix as ``array<int>``, NULL without one."""
    return time_parts_of_prefix(lenient_time_prefix(text))


def timestamp_from_parts(parts: Column | str) -> Column:
    """1 January of year parts[0] plus the other parts as months, days, hours, minutes, seconds."""
    parts = _col(parts)

    def part(i: int) -> Column:
        return F.get(parts, i)

    start_of_year = F.try_make_timestamp_ntz(part(0), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    offset = F.try_make_interval(
        F.lit(0), F.try_subtract(part(1), F.lit(1)), F.lit(0), F.try_subtract(part(2), F.lit(1)), part(3), part(4),
        part(5).cast("decimal(18,6)"),
    )
    return F.try_add(start_of_year, offset)


def lenient_timestamp(text: Column | str) -> Column:
    """Read ``Y-M-D h:m:s`` leniently as a zone-free timestamp.

    The text must start with six runs of ASCII digits in that layout; parts
    may be unpadded and anything after the seconds is ignored.  The result
    is 1 January of year Y plus (M-1) months, (D-1) days, h hours, m minutes
    and s seconds, so day 31 of June is 1 July and hour 24 is the next day.
    Anything else, or a value out of range, gives NULL.
    """
    return timestamp_from_parts(lenient_time_parts(text))


def or_fail_unreadable(ts: Column, text: Column) -> Column:
    """``ts``, failing the job where it is NULL, naming the unreadable ``text``."""
    return F.coalesce(
        ts,
        F.raise_error(F.concat(F.lit("unreadable event time: "), F.coalesce(text, F.lit("NULL")))).cast(
            "timestamp_ntz"
        ),
    )
