"""Reading event times the way the log's original lenient date parser did.

That parser read ``yyyy-MM-dd HH:mm:ss`` leniently: it skipped blanks and
tabs before each number, accepted a minus sign on any number and digits of
any script, rolled overflowing parts over into the next unit and ignored
anything after the seconds.  This module reproduces those rules with
built-in expressions:

1. digits of every script become ASCII digits (one ``translate``);
2. one regular expression takes the six signed numbers;
3. the numbers are added as months, days, hours, minutes and seconds to
   1 January of the year.

Results are zone-free and use the proleptic Gregorian calendar, so years
before 1583 differ from a parser that switches to the Julian calendar.
Numbers may have an exponent (``1E1`` is 10).  Of numbers outside the 32-bit
range the low 32 bits count; beyond 64 bits, the end of the 32-bit range.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _script_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit of one UTF-16 unit and the ASCII digit of equal value, by rule."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _script_digits()

_BLANKS = "[ \\t]*"
_NUMBER = "(-?[0-9]+(?:E-?[0-9]+)?)"
LEGACY_TIME_PATTERN = (
    r"\A"
    + _BLANKS + _NUMBER + "-"
    + _BLANKS + _NUMBER + "-"
    + _BLANKS + _NUMBER + " "
    + _BLANKS + _NUMBER + ":"
    + _BLANKS + _NUMBER + ":"
    + _BLANKS + _NUMBER
)


def ascii_digits(text: Column) -> Column:
    """The text with every decimal digit of any script replaced by its ASCII digit."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def legacy_lenient_timestamp(text: Column | str) -> Column:
    """A zone-free timestamp read by the legacy lenient rules, NULL when unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    norm = ascii_digits(c)

    def part(i: int) -> Column:
        number = F.regexp_extract(norm, LEGACY_TIME_PATTERN, i)
        whole = number.try_cast("decimal(38,12)").try_cast("long")
        low = F.shiftright(F.shiftleft(whole, 32), 32).cast("int")
        end = F.when(number.startswith("-"), F.lit(-(1 << 31))).otherwise(F.lit((1 << 31) - 1))
        return F.coalesce(low, end.cast("int"))

    readable = norm.rlike(LEGACY_TIME_PATTERN)
    start_of_year = F.try_make_timestamp_ntz(part(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    offset = F.try_make_interval(
        F.lit(0), F.try_subtract(part(2), F.lit(1)), F.lit(0), F.try_subtract(part(3), F.lit(1)), part(4), part(5),
        part(6).cast("decimal(18,6)"),
    )
    return F.when(readable, F.try_add(start_of_year, offset))
