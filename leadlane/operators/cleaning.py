"""Cleaning and enrichment of current order lines into the prepared table.

The order of the steps matters and is fixed: parse the dates and drop lines
without both; derive lead time, calendar and factory; parse the measures,
derive the margin and drop lines missing a measure; clamp lead time and the
measures to their own 1st and 99th percentiles computed over every line left;
finally keep lines whose clamped lead time is not negative. The margin comes
from the unclamped values and is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlane.config import CLIPPED, MEASURES, MISSING_TEXTS, ORDER_LINE_COLUMNS, UNKNOWN_FACTORY
from leadlane.functions.parsing import parse_day_first_date, parse_plain_decimal
from leadlane.operators.quantiles import quantiles_and_rows

# Text columns of an export.
EXPORT_TEXTS = ("ship_mode", "division", "region", "product_id", "product_name")

PREPARED_COLUMNS = ORDER_LINE_COLUMNS + (
    "lead_time_days",
    "profit_margin",
    "order_year",
    "order_month",
    "order_day_of_week",
    "factory",
)


def with_dates(lines: DataFrame) -> DataFrame:
    """Parse order_date and ship_date texts into dates and derive lead_time_days."""
    return lines.withColumns(
        {
            "order_date": parse_day_first_date("order_date"),
            "ship_date": parse_day_first_date("ship_date"),
        }
    ).withColumn(
        "lead_time_days", F.datediff("ship_date", "order_date").cast("double")
    )


def with_measures(lines: DataFrame) -> DataFrame:
    """Parse the four measure texts into doubles; malformed values become null."""
    return lines.withColumns({m: parse_plain_decimal(m) for m in MEASURES})


def margin(sales: Column, gross_profit: Column) -> Column:
    """Gross profit over sales, 0 where sales is 0, null where an input is missing."""
    return F.when(sales == 0, F.lit(0.0)).otherwise(gross_profit / sales)


def with_margin(lines: DataFrame) -> DataFrame:
    """Add profit_margin from parsed sales and gross_profit."""
    return lines.withColumn("profit_margin", margin(F.col("sales"), F.col("gross_profit")))


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add order year, month and weekday (Monday 0) of a parsed order_date."""
    d = F.col("order_date")
    return lines.withColumns(
        {
            "order_year": F.year(d).cast("int"),
            "order_month": F.month(d).cast("int"),
            "order_day_of_week": F.weekday(d).cast("int"),
        }
    )


def assign_factory(lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach the factory of each line's product, or 'Unknown'.

    Names match exactly, code point for code point.
    """
    dim = assignments.select(
        F.col("product_name").alias("_assigned_product"), F.col("factory").alias("_assigned_factory")
    )
    joined = lines.join(
        dim, F.col("product_name") == F.col("_assigned_product"), "left"
    )
    return joined.withColumn(
        "factory", F.coalesce(F.col("_assigned_factory"), F.lit(UNKNOWN_FACTORY))
    ).drop("_assigned_product", "_assigned_factory")


def _parsed(current: DataFrame) -> DataFrame:
    """Lines with parsed dates and measures, for filters on them.

    The values pass through a generator, which filters are not moved across;
    otherwise each filter would parse the texts once more.
    """
    found = ("order_date", "ship_date", *CLIPPED)
    parsed = with_measures(with_dates(current))
    others = [c for c in parsed.columns if c not in found]
    return parsed.select(*others, F.inline(F.array(F.struct(*found)))).select(*parsed.columns)


def _complete_unassigned(current: DataFrame) -> DataFrame:
    complete = _parsed(current).where(" AND ".join(f"{c} IS NOT NULL" for c in ("order_date", "ship_date", *MEASURES)))
    return with_margin(with_calendar(complete))


def complete_lines(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Lines whose two dates and four measures all parse, with derived columns, unclamped."""
    return assign_factory(_complete_unassigned(current), assignments)


def clipped_values(current: DataFrame) -> DataFrame:
    """Lead time and measures of the complete lines; the factory lookup does not affect them, so it is skipped."""
    return _complete_unassigned(current).select(*CLIPPED)


def complete_bounds(current: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip bounds of the complete lines."""
    return clip_bounds_wide(clipped_values(current), lower, upper)


def clip_bounds_wide(complete: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """One row holding the exact lower and upper quantile of each clipped column and n.

    Quantiles interpolate linearly at position (n - 1) * p. They and the
    count take two passes over the lines (operators.quantiles); the ten
    bounds are then one literal row.
    """
    cols = list(CLIPPED)
    q, n = quantiles_and_rows(complete, cols, [lower, upper])
    fields = ["rows bigint"]
    values: list = [n]
    for c in cols:
        fields += [f"lo_{c} double", f"hi_{c} double"]
        values += [q[(c, lower)], q[(c, upper)]]
    return complete.sparkSession.createDataFrame([tuple(values)], ", ".join(fields))


def clip_bounds_wide_approx(
    complete: DataFrame, lower: float = 0.01, upper: float = 0.99, accuracy: int = 20000
) -> DataFrame:
    """As clip_bounds_wide with Greenwald-Khanna sketches of fixed size.

    The rank error is at most n / accuracy, so accuracy 20000 keeps fewer
    than 0.001 * n values between a returned bound and the exact one, and
    every returned bound is a value of the column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CLIPPED:
        aggs.append(F.percentile_approx(F.col(c), [lower, upper], accuracy).alias(f"q_{c}"))
    wide = complete.agg(*aggs)
    out = [F.col("rows")]
    for c in CLIPPED:
        out.append(F.col(f"q_{c}")[0].cast("double").alias(f"lo_{c}"))
        out.append(F.col(f"q_{c}")[1].cast("double").alias(f"hi_{c}"))
    return wide.select(*out)


def bounds_long(wide: DataFrame) -> DataFrame:
    """One row per clipped column: measure, lower, upper, rows."""
    pairs = ", ".join(f"'{c}', lo_{c}, hi_{c}" for c in CLIPPED)
    return wide.selectExpr(
        f"stack({len(CLIPPED)}, {pairs}) AS (measure, lower, upper)", "CAST(rows AS BIGINT) AS rows"
    )


def clamp(complete: DataFrame, wide_bounds: DataFrame) -> DataFrame:
    """Clamp each clipped column into its own bounds; drops no row, creates and fills no null.

    The bounds are one row, so the cross join is a broadcast of one row.
    """
    b = wide_bounds.drop("rows")
    joined = complete.crossJoin(F.broadcast(b))
    clamped = joined.withColumns(
        {
            c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.col(f"lo_{c}")), F.col(f"hi_{c}")))
            for c in CLIPPED
        }
    )
    return clamped.drop(*[f"lo_{c}" for c in CLIPPED], *[f"hi_{c}" for c in CLIPPED])


def prepare_lines(lines: DataFrame, assignments: DataFrame, bounds: DataFrame) -> DataFrame:
    """Complete lines clamped into the given bounds, without those of negative lead time; all columns kept."""
    return clamp(complete_lines(lines, assignments), bounds).where(F.col("lead_time_days") >= 0)


def prepare_orders(
    current: DataFrame, assignments: DataFrame, lower: float = 0.01, upper: float = 0.99, bounds: DataFrame | None = None
) -> DataFrame:
    """The prepared order-line table every model and report reads.

    The bounds come from every complete line, before any split or filter;
    pass them if they are known already.
    """
    if bounds is None:
        bounds = complete_bounds(current, lower, upper)
    return prepare_lines(current, assignments, bounds).select(*PREPARED_COLUMNS)


def prepare_export(lines: DataFrame, assignments: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Order lines of an exported CSV as prepared lines, with the columns that the export has.

    The export writes missing texts as one of several tokens, which become
    null; the bounds come from these lines alone, and every line is kept,
    whether or not its row_id repeats.
    """
    texts = {c: F.when(~F.col(c).isin(*MISSING_TEXTS), F.col(c)) for c in EXPORT_TEXTS}
    cleaned = lines.withColumns(texts)
    derived = PREPARED_COLUMNS[len(ORDER_LINE_COLUMNS) :]
    return prepare_lines(cleaned, assignments, complete_bounds(cleaned, lower, upper)).select(*lines.columns, *derived)


def prepare_rejects(
    current: DataFrame, assignments: DataFrame, lower: float = 0.01, upper: float = 0.99, bounds: DataFrame | None = None
) -> DataFrame:
    """Current lines the prepared table drops, each with the first rule that drops it."""
    parsed = _parsed(current)
    bad_date = F.col("order_date").isNull() | F.col("ship_date").isNull()
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | F.col(m).isNull()
    early = parsed.where(bad_date | bad_measure).select(
        "row_id",
        "ingested_at",
        F.when(bad_date, F.lit("bad_date")).otherwise(F.lit("bad_measure")).alias("reason"),
    )
    complete = complete_lines(current, assignments)
    if bounds is None:
        bounds = complete_bounds(current, lower, upper)
    late = (
        clamp(complete, bounds)
        .where(F.col("lead_time_days") < 0)
        .select("row_id", "ingested_at", F.lit("negative_lead_time").alias("reason"))
    )
    return early.unionByName(late)
