"""Aggregate expressions with the tie rules the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(c: str | Column) -> Column:
    """Most frequent non-null value; a tie goes to the smallest; null if all are null.

    Spark's mode keeps one counter per distinct value and merges partial maps,
    so it aggregates map-side before the shuffle.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.mode(col, deterministic=True)
