"""Numbering the rows of a large table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlane.llm.common import scratch_table


def with_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add each row's place, from 0, in the order of the given columns, nulls first.

    The rows are range partitioned, sorted and written once with their place
    in their partition; the partitions' row counts then give the offsets.
    ``order`` should end in a unique column, or rows that tie are in any order.
    """
    low = (1 << 33) - 1  # the bits of a monotonic id that count within a partition
    placed = scratch_table(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(low).alias("_at")),
        "ranked",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    # One row per partition.
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_part", "_start", "_at")
    )
