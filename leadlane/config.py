"""Column names and tunable defaults shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The twelve column names of the order-system CSV export, in export order.
EXPORT_HEADER = (
    "Row ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Division",
    "Region",
    "Product ID",
    "Product Name",
    "Sales",
    "Units",
    "Gross Profit",
    "Cost",
)

# Our snake_case names for the export columns, in the same order.
EXPORT_COLUMNS = (
    "row_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "division",
    "region",
    "product_id",
    "product_name",
    "sales",
    "units",
    "gross_profit",
    "cost",
)

# Texts that stand for a missing value in an export.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# All columns of the order-line landing log, in table order.
ORDER_LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "site_id",
    "division",
    "region",
    "product_id",
    "product_name",
    "sales",
    "units",
    "gross_profit",
    "cost",
    "order_note",
    "ingested_at",
)

ORDER_LINE_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, "
    "ship_mode string, customer_id bigint, site_id bigint, division string, "
    "region string, product_id string, product_name string, sales string, "
    "units string, gross_profit string, cost string, order_note string, "
    "ingested_at timestamp"
)

ORDER_UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, line_no int, line string, received_at timestamp"
)

MEASURES = ("sales", "units", "gross_profit", "cost")
CLIPPED = ("lead_time_days",) + MEASURES

CATEGORICAL_FEATURES = ("division", "region", "ship_mode", "product_name", "product_id", "factory")
NUMERIC_FEATURES = (
    "sales",
    "units",
    "gross_profit",
    "cost",
    "profit_margin",
    "order_year",
    "order_month",
    "order_day_of_week",
)
LABEL = "lead_time_days"

UNKNOWN_FACTORY = "Unknown"

MODEL_ORDER = ("linear_regression", "random_forest", "gradient_boosting")

RECOMMENDATION_COLUMNS = (
    "product_name",
    "region",
    "ship_mode",
    "current_factory",
    "recommended_factory",
    "current_predicted_lead_time",
    "recommended_predicted_lead_time",
    "lead_time_reduction_pct",
    "profit_impact_proxy",
    "risk_score",
    "composite_score",
    "scenario_confidence",
)

ROUTE_KEYS = ("product_name", "region", "ship_mode", "factory")


@dataclass(frozen=True)
class Defaults:
    """Parameters of the jobs; the values are those the planning tool uses."""

    clip_lower: float = 0.01
    clip_upper: float = 0.99
    train_ratio: float = 0.8
    speed_weight: float = 0.7
    top_n: int = 5
    confidence_scale_days: float = 100.0
    risk_penalty: float = 5.0
    high_risk_threshold: float = 0.6
    n_clusters: int = 5
    cluster_starts: int = 10
    seed: int = 42
    forest_trees: int = 120
    forest_depth: int = 10
    forest_min_leaf: int = 4
    boosting_rounds: int = 120
    boosting_depth: int = 2
    boosting_learning_rate: float = 0.05
    # Models fitted side by side, and megabytes of split statistics that each task of the forest may hold.
    parallel_fits: int = 3
    tree_buffer_mb: int = 64
