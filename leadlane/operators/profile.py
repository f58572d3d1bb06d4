"""Dashboard header figures and the selectable dimension values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dataset_profile(current: DataFrame) -> DataFrame:
    """Number of current lines and of distinct non-null product names (exact)."""
    return current.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("product_name").cast("bigint").alias("products"),
    )


def dataset_profile_approx(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As dataset_profile with a HyperLogLog++ sketch for the product count.

    The sketch has a fixed size per partition, so one pass needs bounded
    memory however many names there are; rsd 0.01 keeps the error well
    inside 5 percent.
    """
    return current.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("product_name", rsd).cast("bigint").alias("products"),
    )


def dimension_values(current: DataFrame) -> DataFrame:
    """Sorted distinct non-null products, regions and ship modes with their 1-based position.

    The values are de-duplicated (map-side) before the ranking window, which
    only sees the distinct values of each dimension.
    """
    long = current.select(
        F.explode(
            F.array(
                F.struct(F.lit("product_name").alias("dimension"), F.col("product_name").alias("value")),
                F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
                F.struct(F.lit("ship_mode").alias("dimension"), F.col("ship_mode").alias("value")),
            )
        ).alias("d")
    ).select("d.dimension", "d.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))
