"""Chronological train/test split with an exact cut and no global sort.

The first max(1, floor(n * ratio)) lines in (order_date, row_id nulls last,
ingested_at) order train the models. A global row_number would put every
line into one task, so the cut is found instead from per-day counts, which
name the day holding the cut, and an exact rank search inside that day,
which narrows a range of sort keys with bucket counts until one line is
left. Every pass is a distributed aggregate returning at most a few
thousand counts; the lines themselves are then labelled by comparing their
sort key with the cut, a narrow projection.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlane.config import ORDER_LINE_COLUMNS

SEARCH_BUCKETS = 1024


class EmptyTestSetError(ValueError):
    """The split would leave no test rows."""


def _sort_keys(df: DataFrame) -> DataFrame:
    """Long-valued sort keys after order_date: row_id nulls last, landing time, row hash."""
    present = [c for c in ORDER_LINE_COLUMNS if c in df.columns]
    return df.withColumns(
        {
            "_k_null": F.col("row_id").isNull().cast("long"),
            "_k_id": F.coalesce(F.col("row_id"), F.lit(0)).cast("long"),
            "_k_at": F.unix_micros(F.col("ingested_at")),
            "_k_hash": F.xxhash64(*present),
        }
    )


SORT_KEYS = ("_k_null", "_k_id", "_k_at", "_k_hash")


def nth_in_order(rows: DataFrame, keys: tuple[str, ...], r: int) -> list[int]:
    """Key values of the r-th row (1-based) in ascending lexicographic key order.

    Keys are non-null longs. For each key in turn the candidate range is cut
    into SEARCH_BUCKETS buckets, the rows per bucket are counted (one
    aggregate, at most SEARCH_BUCKETS result rows), and the search continues
    in the bucket holding rank r. A 64-bit range collapses in at most seven
    rounds.
    """
    fixed: list[int] = []
    cur = rows
    for key in keys:
        bounds = cur.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        while lo < hi:
            width = -(-(hi - lo + 1) // SEARCH_BUCKETS)
            offset = F.col(key).cast("decimal(38,0)") - F.lit(lo).cast("decimal(38,0)")
            bucket = F.floor(offset / F.lit(width).cast("decimal(38,0)")).cast("long")
            counts = (
                cur.where(F.col(key).between(lo, hi))
                .groupBy(bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"))
                .orderBy("b")
                .collect()
            )
            seen = 0
            for row in counts:
                if seen + row["n"] >= r:
                    r -= seen
                    lo, hi = int(row["lo"]), int(row["hi"])
                    break
                seen += row["n"]
            else:
                raise RuntimeError("rank search lost its row")
        fixed.append(lo)
        cur = cur.where(F.col(key) == lo)
    return fixed


def time_split(prepared: DataFrame, ratio: float = 0.8) -> DataFrame:
    """The prepared lines with split 'train' or 'test'.

    Raises EmptyTestSetError when fewer than two lines would leave the test
    part empty.
    """
    n = prepared.count()
    k = max(1, int(math.floor(float(n) * float(ratio))))
    if k >= n:
        raise EmptyTestSetError(f"{n} prepared lines leave no test rows at ratio {ratio}")
    per_day = prepared.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    running = per_day.withColumn(
        "through", F.sum("n").over(Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = running.where((F.col("through") - F.col("n") < k) & (F.col("through") >= k)).first()
    cut_day = cut["order_date"]
    r = k - (cut["through"] - cut["n"])
    keyed = _sort_keys(prepared)
    day_rows = keyed.where(F.col("order_date") == F.lit(cut_day)).select(*SORT_KEYS)
    day_rows = day_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        threshold = nth_in_order(day_rows, SORT_KEYS, r)
    finally:
        day_rows.unpersist()
    key = F.struct(*[F.col(c) for c in SORT_KEYS])
    limit = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(SORT_KEYS, threshold)])
    is_train = (F.col("order_date") < F.lit(cut_day)) | (
        (F.col("order_date") == F.lit(cut_day)) & (key <= limit)
    )
    return keyed.withColumn(
        "split", F.when(is_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop(*SORT_KEYS)
