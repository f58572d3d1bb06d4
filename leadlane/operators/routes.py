"""Route statistics, per-product baselines and the selection filter.

A route is a (product_name, region, ship_mode, factory) group; a null is a
group value like any other. All statistics are hash aggregates whose partial
buffers are merged map-side, so a product holding a third of the lines is
combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlane.config import ROUTE_KEYS
from leadlane.functions.stats import most_frequent


def route_summary(prepared: DataFrame) -> DataFrame:
    """Per route: lead-time mean and sample std, mean measures and margin, order count."""
    return prepared.groupBy(*ROUTE_KEYS).agg(
        F.avg("lead_time_days").alias("lead_time_days_mean"),
        F.stddev_samp("lead_time_days").alias("lead_time_days_std"),
        F.avg("sales").alias("sales_mean"),
        F.avg("units").alias("units_mean"),
        F.avg("gross_profit").alias("gross_profit_mean"),
        F.avg("profit_margin").alias("profit_margin_mean"),
        F.count("row_id").cast("bigint").alias("order_count"),
    )


def route_lead_time_trend(prepared: DataFrame, months_before: int = 12) -> DataFrame:
    """Per route and month of order, the mean lead time against that of the months before.

    Lines are summed up by route and month first, so the window sees one row
    per month. Every line of the earlier months weighs the same. Without any,
    or if their mean is 0, ``slowdown`` is null.
    """
    monthly = prepared.groupBy(*ROUTE_KEYS, F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("lines"), F.sum("lead_time_days").alias("days")
    )
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy(*ROUTE_KEYS).orderBy(number).rangeBetween(-months_before, -1)
    earlier = monthly.withColumns(
        {
            "earlier_lines": F.coalesce(F.sum("lines").over(before), F.lit(0)),
            "earlier_mean_lead_time_days": F.sum("days").over(before) / F.sum("lines").over(before),
            "mean_lead_time_days": F.col("days") / F.col("lines"),
        }
    )
    return earlier.select(
        *ROUTE_KEYS,
        "month",
        "lines",
        "mean_lead_time_days",
        "earlier_lines",
        "earlier_mean_lead_time_days",
        F.try_divide("mean_lead_time_days", "earlier_mean_lead_time_days").alias("slowdown"),
    )


def route_baseline(prepared: DataFrame) -> DataFrame:
    """Per product: most frequent factory, region and ship mode, mean margin, lines."""
    return prepared.groupBy("product_name").agg(
        most_frequent("factory").alias("current_factory"),
        most_frequent("region").alias("region"),
        most_frequent("ship_mode").alias("ship_mode"),
        F.avg("profit_margin").alias("mean_margin"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def confidence_from_sigma(sigma, scale_days: float = 100.0):
    """1 / (1 + sigma / scale) clamped into [0, 1]."""
    c = F.lit(1.0) / (F.lit(1.0) + sigma / F.lit(float(scale_days)))
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def scenario_confidence(prepared: DataFrame, scale_days: float = 100.0) -> DataFrame:
    """Per product: population std of lead time and the confidence derived from it."""
    return (
        prepared.groupBy("product_name")
        .agg(F.stddev_pop("lead_time_days").alias("sigma"))
        .withColumn("scenario_confidence", confidence_from_sigma(F.col("sigma"), scale_days))
    )


def route_selection(
    prepared: DataFrame,
    product_name: str,
    region: str | None = None,
    ship_mode: str | None = None,
) -> DataFrame:
    """Prepared lines of one product, optionally of one region and one ship mode.

    An absent or empty region or ship mode applies no filter. Matching is
    exact; a null never matches a given value. The filter is a plain
    conjunction, so it reaches the Parquet scan as pushed predicates.
    """
    cond = F.col("product_name") == F.lit(product_name)
    if region:
        cond = cond & (F.col("region") == F.lit(region))
    if ship_mode:
        cond = cond & (F.col("ship_mode") == F.lit(ship_mode))
    return prepared.where(cond)
