"""Factory and assignment dimensions: validation, catalog and unmatched names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType



class DimensionError(ValueError):
    """A dimension table has a duplicate, null or dangling key."""


def validate_dimensions(factories: DataFrame, assignments: DataFrame) -> None:
    """Raise DimensionError unless both tables are complete and consistent.

    Checks: no null in any column, factory and product_name unique, and every
    assigned factory present in factories (names compared exactly). All
    checks run as one aggregate per table and one anti join.
    """
    f = factories.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("factory").alias("keys"),
        F.sum(
            F.when(
                F.col("factory").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(), 1
            ).otherwise(0)
        ).alias("nulls"),
    ).first()
    if f["nulls"]:
        raise DimensionError("factories has null values")
    if f["keys"] != f["n"]:
        raise DimensionError("factories names a factory twice")
    a = assignments.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("product_name").alias("keys"),
        F.sum(
            F.when(F.col("product_name").isNull() | F.col("factory").isNull(), 1).otherwise(0)
        ).alias("nulls"),
    ).first()
    if a["nulls"]:
        raise DimensionError("assignments has null values")
    if a["keys"] != a["n"]:
        raise DimensionError("assignments names a product twice")
    dangling = assignments.join(factories.select("factory"), "factory", "left_anti")
    missing = [r["factory"] for r in dangling.select("factory").distinct().limit(10).collect()]
    if missing:
        raise DimensionError(f"assignments name factories missing from factories: {missing}")


def factory_dimensions(factories: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each product's current factory with its location, after validating both tables."""
    validate_dimensions(factories, assignments)
    return assignments.join(factories, "factory", "inner").select(
        "product_name", "factory", "latitude", "longitude"
    )


def product_catalog(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assigned products that occur with a division, with that division and the factory.

    The division is the one of the line with the smallest row_id (nulls
    last), then the earliest landing, then the smallest division; min_by
    keeps one candidate per product and partition before the shuffle.
    """
    order = F.struct(
        F.col("row_id").isNull().alias("no_id"),
        F.col("row_id"),
        F.col("ingested_at"),
        F.col("division"),
    )
    first_division = (
        current.where(F.col("division").isNotNull())
        .groupBy("product_name")
        .agg(F.min_by("division", order).alias("division"))
    )
    return first_division.join(
        assignments.select("product_name", "factory"), "product_name", "inner"
    ).select("division", "product_name", "factory")


@F.pandas_udf(StringType())
def _loose_name(names: pd.Series) -> pd.Series:
    """Name folded for a loose match: trimmed, lower-cased, NFC-normalised."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().lower())
    )


def unassigned_products(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Product names in current lines with no exact assignment, with a loose match if unique.

    Lines are counted per name first, so the Python folding runs only on
    distinct names, never per line.
    """
    per_name = current.groupBy("product_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    assigned = assignments.select(F.col("product_name").alias("_assigned"))
    unmatched = per_name.join(
        assigned, F.col("product_name") == F.col("_assigned"), "left_anti"
    )
    folded = unmatched.withColumn("_loose", _loose_name("product_name"))
    targets = assignments.select(
        F.col("product_name").alias("_assigned"), _loose_name("product_name").alias("_loose")
    )
    matches = (
        folded.join(targets, "_loose", "left")
        .groupBy("product_name", "lines")
        .agg(
            F.count("_assigned").alias("_n"),
            F.max("_assigned").alias("_any"),
        )
    )
    return matches.select(
        "product_name",
        "lines",
        F.when(F.col("_n") == 1, F.col("_any")).alias("nearest_assigned"),
    )
