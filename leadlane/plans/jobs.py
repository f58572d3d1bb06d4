"""Job entry points: each takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables as Parquet (order_lines,
order_uploads, ship_sites, factories, assignments; for planning also
factory_capacity, scenario_requests, recommendation_log). Stage outputs that
several jobs share are materialised once per run by the workspace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlane.operators import baskets, cleaning, current, dimensions, geo, planning, profile, routes
from leadlane.plans.workspace import workspace_for
from leadlane.sources.tables import table_path, write_table

# The product, region and ship mode of the interactive selection example.
EXAMPLE_PRODUCT = "Cocoa Crunch Bar"
EXAMPLE_REGION = "East"
EXAMPLE_SHIP_MODE = "Ground"


def _ws(spark: SparkSession, data_dir: str):
    return workspace_for(spark, data_dir)


# Current lines and their audit --------------------------------------------


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current version of every order line."""
    return _ws(spark, data_dir).current_lines


def order_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids that landed more than once, with copies and distinct versions."""
    return current.order_line_versions(_ws(spark, data_dir).table("order_lines"))


# Parsing and derived columns -------------------------------------------------


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed order and ship dates of current lines and the lead time in days."""
    lines = cleaning.with_dates(_ws(spark, data_dir).current_lines)
    return lines.select("row_id", "ingested_at", "order_date", "ship_date", "lead_time_days")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures of current lines as doubles; malformed values null."""
    lines = cleaning.with_measures(_ws(spark, data_dir).current_lines)
    return lines.select("row_id", "ingested_at", "sales", "units", "gross_profit", "cost")


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin of each current line."""
    lines = cleaning.with_margin(cleaning.with_measures(_ws(spark, data_dir).current_lines))
    return lines.select("row_id", "ingested_at", "profit_margin")


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order year, month and weekday of each current line."""
    lines = cleaning.with_calendar(cleaning.with_dates(_ws(spark, data_dir).current_lines))
    return lines.select("row_id", "ingested_at", "order_year", "order_month", "order_day_of_week")


def assign_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current factory of each current line's product, or 'Unknown'."""
    ws = _ws(spark, data_dir)
    lines = cleaning.assign_factory(ws.current_lines, ws.table("assignments"))
    return lines.select("row_id", "ingested_at", "product_name", "factory")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return cleaning.complete_lines(ws.current_lines, ws.table("assignments"))


def clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentile bounds of lead time and the measures."""
    return cleaning.bounds_long(_ws(spark, data_dir).clip_bounds)


def clip_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip bounds from bounded-memory quantile sketches."""
    d = _ws(spark, data_dir).defaults
    return cleaning.bounds_long(
        cleaning.clip_bounds_wide_approx(_complete(spark, data_dir), d.clip_lower, d.clip_upper)
    )


def winsorize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines with lead time and measures clamped into their bounds."""
    clamped = cleaning.clamp(_complete(spark, data_dir), _ws(spark, data_dir).clip_bounds)
    return clamped.select(
        "row_id", "ingested_at", "lead_time_days", "sales", "units", "gross_profit", "cost"
    )


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the prepared order-line table."""
    return _ws(spark, data_dir).prepared


def prepare_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dropped lines with the first rule that drops them."""
    return _ws(spark, data_dir).rejects


def route_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lines of the example product in the example region."""
    sel = routes.route_selection(_ws(spark, data_dir).prepared, EXAMPLE_PRODUCT, EXAMPLE_REGION, None)
    return sel.select(
        "row_id", "ingested_at", "product_name", "region", "ship_mode", "factory", "lead_time_days"
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared line labelled 'train' or 'test' by the chronological cut."""
    return _ws(spark, data_dir).split.select("row_id", "ingested_at", "order_date", "split")


# Profiles, dimensions and routes -----------------------------------------------


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current lines and distinct product names."""
    return profile.dataset_profile(_ws(spark, data_dir).current_lines)


def dataset_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and sketched distinct product names."""
    return profile.dataset_profile_approx(_ws(spark, data_dir).current_lines)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct products, regions and ship modes."""
    return profile.dimension_values(_ws(spark, data_dir).current_lines)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned products with their division and factory."""
    ws = _ws(spark, data_dir)
    return dimensions.product_catalog(ws.current_lines, ws.table("assignments"))


def factory_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated product-to-factory assignments with factory locations."""
    ws = _ws(spark, data_dir)
    return dimensions.factory_dimensions(ws.table("factories"), ws.table("assignments"))


def unassigned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product names with no exact assignment."""
    ws = _ws(spark, data_dir)
    return dimensions.unassigned_products(ws.current_lines, ws.table("assignments"))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time and measure statistics of every route."""
    return _ws(spark, data_dir).route_summary


def route_lead_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's lead time by month against the twelve months before."""
    return routes.route_lead_time_trend(_ws(spark, data_dir).prepared)


def route_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: usual factory, region, ship mode and mean margin."""
    return routes.route_baseline(_ws(spark, data_dir).prepared)


def scenario_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: lead-time spread and confidence."""
    ws = _ws(spark, data_dir)
    return routes.scenario_confidence(ws.prepared, ws.defaults.confidence_scale_days)


def location_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every ship-to site to every factory."""
    ws = _ws(spark, data_dir)
    return geo.location_distances(ws.table("ship_sites"), ws.table("factories"))


def candidate_factory_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and factory, the mean distance of its lines' sites."""
    ws = _ws(spark, data_dir)
    return geo.candidate_factory_distances(
        ws.prepared, ws.table("ship_sites"), ws.table("factories"), routes.route_baseline(ws.prepared)
    )




# Features and models -------------------------------------------------------------


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).split.where(F.col("split") == "train")


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training value of each categorical feature."""
    from leadlane.operators.features import categorical_fill

    return categorical_fill(_train(spark, data_dir))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median of each numeric feature."""
    from leadlane.operators.features import numeric_fill

    return numeric_fill(_train(spark, data_dir))


def impute_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched training median of each numeric feature."""
    from leadlane.operators.features import numeric_fill

    return numeric_fill(_train(spark, data_dir), approximate=True)


def _train_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    from leadlane.operators.features import impute

    st = _ws(spark, data_dir).feature_stats
    return impute(_train(spark, data_dir), st.cat_fill, st.num_fill)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vocabulary of each categorical feature."""
    from leadlane.operators.features import vocabulary

    return vocabulary(_train_imputed(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population std of each numeric feature."""
    from leadlane.operators.features import scaling

    return scaling(_train_imputed(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every prepared line as an array of doubles."""
    from leadlane.operators.features import features_as_array

    f = _ws(spark, data_dir).featurized
    return features_as_array(f).select("row_id", "ingested_at", "split", "features")


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    test = ws.featurized.where(F.col("split") == "test")
    return ws.suite.models[name].transform(test).select("row_id", "ingested_at", "lead_time_days", "prediction")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the minimum-norm least-squares model."""
    return _test_predictions(spark, data_dir, "linear_regression")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the random forest."""
    return _test_predictions(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the boosted trees."""
    return _test_predictions(spark, data_dir, "gradient_boosting")


def train_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the three models with the champion flagged."""
    ws = _ws(spark, data_dir)
    ws.champion_model
    return ws.suite.leaderboard


def lead_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion prediction of every prepared line."""
    ws = _ws(spark, data_dir)
    name = ws.suite.champion
    scored = ws.suite.models[name].transform(ws.featurized)
    return scored.select(
        "row_id", "ingested_at", "split", "lead_time_days", F.lit(name).alias("model"), "prediction"
    )


def lead_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the champion's kind of model on each year, learned from the years before it."""
    return _ws(spark, data_dir).backtest


def lead_time_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the champion predicts without the information in each feature."""
    from leadlane.operators.drivers import lead_time_drivers as drivers

    ws = _ws(spark, data_dir)
    return drivers(ws.split.where("split = 'test'"), ws.champion_model, ws.defaults.seed)


# Scenarios and recommendations ----------------------------------------------------


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared line paired with each factory it could move to."""
    from leadlane.operators.scenarios import expand_scenarios as expand

    ws = _ws(spark, data_dir)
    return expand(ws.prepared, ws.factory_names).select(
        "row_id", "ingested_at", "product_name", "current_factory", "candidate_factory"
    )


def mean_predicted_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and factory, the champion's mean prediction there."""
    from leadlane.operators.scenarios import mean_predicted_lead_time as mean_pred

    ws = _ws(spark, data_dir)
    return mean_pred(ws.scenario_totals, routes.route_baseline(ws.prepared))


def recommend_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alternative factories of every product."""
    return _ws(spark, data_dir).recommendations(("product_name",))


def recommend_reassignments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alternative factories of every product and region."""
    return _ws(spark, data_dir).recommendations(("product_name", "region"))


def recommend_reassignments_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alternative factories of every product and ship mode."""
    return _ws(spark, data_dir).recommendations(("product_name", "ship_mode"))


def recommend_reassignments_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alternative factories of every product, region and ship mode."""
    return _ws(spark, data_dir).recommendations(("product_name", "region", "ship_mode"))


def recommend_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for the example product shipped by the example ship mode."""
    from leadlane.operators.scenarios import recommend_for_selection as for_selection

    ws = _ws(spark, data_dir)
    d = ws.defaults
    return for_selection(
        ws.prepared, ws.scenario_totals, EXAMPLE_PRODUCT, None, EXAMPLE_SHIP_MODE, d.speed_weight, d.top_n
    )


# Report tables ----------------------------------------------------------------------


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each product's best move."""
    from leadlane.operators import reports

    ws = _ws(spark, data_dir)
    return reports.kpi_overview(ws.recommendations(), len(ws.factory_names))


def lead_time_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lead times in long form for charting."""
    from leadlane.operators import reports

    return reports.lead_time_by_scenario(_ws(spark, data_dir).recommendations())


def assignment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current against recommended assignment of each product."""
    from leadlane.operators import reports

    return reports.assignment_comparison(_ws(spark, data_dir).recommendations())


def risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk panel of each product's best move."""
    from leadlane.operators import reports

    ws = _ws(spark, data_dir)
    return reports.risk_assessment(ws.recommendations(), ws.defaults.high_risk_threshold)


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked report with rounded scores."""
    from leadlane.operators import reports

    return reports.recommendation_report(_ws(spark, data_dir).recommendations())


def scenario_lead_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simulator table, rounded to 2 decimals."""
    from leadlane.operators import reports

    return reports.scenario_lead_time_table(_ws(spark, data_dir).recommendations())


def factory_load_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory: lines made today, gained and lost if every product takes its best move."""
    from leadlane.operators import reports

    ws = _ws(spark, data_dir)
    return reports.factory_load_shift(
        ws.recommendations(), routes.route_baseline(ws.prepared), ws.factory_names
    )


def recommendations_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as one UTF-8 CSV and return it read back as text."""
    from leadlane.operators import reports
    from leadlane.sources.export_csv import read_csv_text, write_csv

    ws = _ws(spark, data_dir)
    report = reports.recommendation_report(ws.recommendations())
    path = ws.path("report_csv")
    write_csv(reports.report_as_text(report), path)
    return read_csv_text(spark, path)


# Planning -----------------------------------------------------------------------------


def answer_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every saved planner request, from models trained once."""
    ws = _ws(spark, data_dir)
    d = ws.defaults
    return planning.answer_requests(
        ws.table("scenario_requests"), ws.prepared, ws.scenario_totals,
        d.speed_weight, d.top_n, d.risk_penalty, d.confidence_scale_days,
    )


def factory_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factory's load after all best moves against its capacity; also writes the flagged moves."""
    ws = _ws(spark, data_dir)
    capacity = ws.table("factory_capacity")
    moves = write_table(
        planning.factory_moves(ws.prepared, ws.recommendations(), capacity), ws.path(f"factory_moves/{uuid.uuid4().hex}")
    )
    return planning.factory_capacity_check(moves, ws.table("factories"), capacity)


def reassignment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products move to which factory if no factory may exceed its capacity."""
    ws = _ws(spark, data_dir)
    return planning.reassignment_plan(
        ws.recommendations(), routes.route_baseline(ws.prepared), ws.table("factory_capacity")
    )


def factory_closure_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the products of each factory could be made if it closed."""
    ws = _ws(spark, data_dir)
    return planning.factory_closure_plan(
        ws.recommendations(), routes.route_baseline(ws.prepared), ws.table("factories"), ws.table("factory_capacity")
    )


def customer_plan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's predicted lead time today and under the joint plan."""
    ws = _ws(spark, data_dir)
    return planning.customer_plan_impact(ws.prepared, reassignment_plan(spark, data_dir), ws.champion_model)


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers order together, and whether they are made apart."""
    ws = _ws(spark, data_dir)
    return baskets.products_ordered_together(ws.current_lines, ws.table("assignments"))


def recommendation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's best move against the one that the previous run published."""
    ws = _ws(spark, data_dir)
    return planning.recommendation_drift(ws.recommendations(), ws.table("recommendation_log"))


def ship_date_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected ship dates of lines that have no readable one."""
    ws = _ws(spark, data_dir)
    return planning.ship_date_forecast(ws.current_lines, ws.table("assignments"), ws.clip_bounds, ws.champion_model)


def prepare_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files, taken as one export, as prepared lines."""
    ws = _ws(spark, data_dir)
    d = ws.defaults
    return ws.write(
        lambda: cleaning.prepare_export(ws.upload_parsed, ws.table("assignments"), d.clip_lower, d.clip_upper).drop(
            "received_at"
        ),
        "prepared_exports",
    )


# Route clusters -----------------------------------------------------------------------


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with their k-means cluster, numbered by ascending mean lead time."""
    return _ws(spark, data_dir).route_clusters


def cluster_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's first twenty routes in cluster order."""
    from leadlane.operators.clusters import cluster_focus as focus

    return focus(_ws(spark, data_dir).route_clusters)


def route_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each route cluster."""
    from leadlane.operators.clusters import route_cluster_profiles as profiles

    return profiles(_ws(spark, data_dir).route_clusters)


# Uploaded files -------------------------------------------------------------------------


def upload_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines as order-line records; also writes the quarantine."""
    ws = _ws(spark, data_dir)
    ws.upload_quarantine
    return ws.upload_parsed


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines that cannot be read, with the reason."""
    return _ws(spark, data_dir).upload_quarantine


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines by status and ids known or new."""
    from leadlane.operators.uploads import upload_file_summary as summary

    ws = _ws(spark, data_dir)
    return summary(ws.table("order_uploads"), ws.table("order_lines"))


def upload_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with accepted upload lines merged in; latest version wins."""
    return _ws(spark, data_dir).merged_lines


# Streams -----------------------------------------------------------------------------------


def streaming_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines kept up to date by a stream over the landing log."""
    from leadlane.streaming.order_ingest import landing_stream, run_order_ingest

    ws = _ws(spark, data_dir)
    stream = landing_stream(spark, table_path(data_dir, "order_lines"))
    return run_order_ingest(
        spark, stream, ws.path("stream/current_order_lines"), ws.path("stream/order_ingest_checkpoint")
    )


def streaming_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines parsed by a stream; the quarantine is written alongside."""
    from leadlane.streaming.upload_ingest import run_upload_ingest, upload_stream

    ws = _ws(spark, data_dir)
    stream = upload_stream(spark, table_path(data_dir, "order_uploads"))
    parsed, _ = run_upload_ingest(spark, stream, ws.path("stream/uploads"), ws.path("stream/upload_checkpoint"))
    return parsed


def streaming_route_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route lead-time statistics maintained by a stream over the landing log."""
    from leadlane.streaming.order_ingest import landing_stream
    from leadlane.streaming.route_lead_time import run_route_lead_time

    ws = _ws(spark, data_dir)
    stream = landing_stream(spark, table_path(data_dir, "order_lines"))
    return run_route_lead_time(
        spark, stream, ws.table("assignments"), ws.path("stream/routes"), ws.path("stream/route_checkpoint")
    )


# The scheduled refresh -------------------------------------------------------------------


def nightly_reassignment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads, prepare, retrain, score, cluster and publish the report."""
    from leadlane.plans.refresh import default_run_dir, nightly_refresh

    return nightly_refresh(spark, data_dir, default_run_dir(spark, data_dir, ""))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F"}]
