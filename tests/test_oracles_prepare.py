"""Cleaning, profile, dimension and route jobs against DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from leadlane.plans import jobs, jobs_sql
from tests.compare import assert_same

CASES = [
    ("current_order_lines", jobs_sql.CURRENT_ORDER_LINES_SQL),
    ("order_line_versions", jobs_sql.ORDER_LINE_VERSIONS_SQL),
    ("order_lead_times", jobs_sql.ORDER_LEAD_TIMES_SQL),
    ("coerce_numeric", jobs_sql.COERCE_NUMERIC_SQL),
    ("line_margins", jobs_sql.LINE_MARGINS_SQL),
    ("order_calendar", jobs_sql.ORDER_CALENDAR_SQL),
    ("assign_factory", jobs_sql.ASSIGN_FACTORY_SQL),
    ("clip_bounds", jobs_sql.CLIP_BOUNDS_SQL),
    ("winsorize_measures", jobs_sql.WINSORIZE_MEASURES_SQL),
    ("prepare_orders", jobs_sql.PREPARE_ORDERS_SQL),
    ("prepare_rejects", jobs_sql.PREPARE_REJECTS_SQL),
    ("route_selection", jobs_sql.ROUTE_SELECTION_SQL),
    ("time_split", jobs_sql.TIME_SPLIT_SQL),
    ("dataset_profile", jobs_sql.DATASET_PROFILE_SQL),
    ("dimension_values", jobs_sql.DIMENSION_VALUES_SQL),
    ("product_catalog", jobs_sql.PRODUCT_CATALOG_SQL),
    ("factory_dimensions", jobs_sql.FACTORY_DIMENSIONS_SQL),
    ("unassigned_products", jobs_sql.UNASSIGNED_PRODUCTS_SQL),
    ("route_summary", jobs_sql.ROUTE_SUMMARY_SQL),
    ("route_lead_time_trend", jobs_sql.ROUTE_LEAD_TIME_TREND_SQL),
    ("products_ordered_together", jobs_sql.PRODUCTS_ORDERED_TOGETHER_SQL),
    ("route_baseline", jobs_sql.ROUTE_BASELINE_SQL),
    ("scenario_confidence", jobs_sql.SCENARIO_CONFIDENCE_SQL),
    ("location_distances", jobs_sql.LOCATION_DISTANCES_SQL),
    ("candidate_factory_distances", jobs_sql.CANDIDATE_FACTORY_DISTANCES_SQL),
    ("impute_categorical", jobs_sql.IMPUTE_CATEGORICAL_SQL),
    ("impute_numeric", jobs_sql.IMPUTE_NUMERIC_SQL),
    ("standardize", jobs_sql.STANDARDIZE_SQL),
    ("one_hot_encode", jobs_sql.ONE_HOT_ENCODE_SQL),
    ("streaming_route_lead_time", jobs_sql.STREAMING_ROUTE_LEAD_TIME_SQL),
    ("expand_scenarios", jobs_sql.EXPAND_SCENARIOS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    n = assert_same(getattr(jobs, name)(spark, sf001), sf001, sql, rel=1e-9, abs_tol=1e-7)
    assert n > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, rel=1e-9, abs_tol=1e-7)
