"""Parsing rules for the raw text of the order export.

Both rules are whole-value matches: the text, trimmed of white space, must
have exactly the accepted shape, otherwise the result is null. They compile
to native expressions, so they stay inside whole-stage code generation. The
patterns allow for the white space, so texts are not trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})"

_WS = r"[ \t\n\x0b\f\r]*"

# Accepted date shapes: day-first with dashes or slashes, ISO.
DAY_FIRST = rf"\A{_WS}(\d{{1,2}})([-/])(\d{{1,2}})\2{_YEAR}{_WS}\z"
ISO_DATE = rf"\A{_WS}{_YEAR}-\d{{2}}-\d{{2}}{_WS}\z"

# A plain decimal: optional sign, digits with optional fraction or a fraction
# alone, optional exponent.
PLAIN_DECIMAL = rf"\A{_WS}[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?{_WS}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_day_first_date(c: str | Column) -> Column:
    """Date of a day-first text (d-M-yyyy, d/M/yyyy) or an ISO text (yyyy-MM-dd).

    Anything else, including impossible days such as 30-02-2023, two-digit
    years and trailing times, gives null.
    """
    t = _col(c)
    return F.when(t.rlike(DAY_FIRST), F.regexp_replace(t, DAY_FIRST, "$4-$3-$1").try_cast("date")).when(
        t.rlike(ISO_DATE), t.try_cast("date")
    )


def parse_plain_decimal(c: str | Column) -> Column:
    """Double of a plain decimal text; null for tokens, separators, signs and overflow."""
    t = _col(c)
    v = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)
