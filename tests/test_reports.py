"""Report tables, recommendation grains and sketches on hand-made rows; all names are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlane.config import CLIPPED, NUMERIC_FEATURES, RECOMMENDATION_COLUMNS
from leadlane.operators import cleaning, features, profile, routes, scenarios


@pytest.fixture(scope="module")
def recs(spark):
    row = ("bolt", "East", "Air", "a", "b", 10.125, 7.375, 27.16049, 1.23456, 0.12345, 9.87654, 0.98765, 1)
    second = ("bolt", "East", "Air", "a", "c", 10.125, 9.0, 11.1111, 0.5, 0.2, 3.3333, 0.98765, 2)
    kinds = ["string"] * 5 + ["double"] * 7
    schema = ", ".join(f"{c} {k}" for c, k in zip(RECOMMENDATION_COLUMNS, kinds)) + ", rank int"
    return spark.createDataFrame([row, second], schema)


@pytest.fixture(scope="module")
def scored(spark):
    """Lines of one product on two routes, and what a model predicts for them at two plants."""
    lines = [("East", "Ground", 4.0, 0.5), ("East", "Ground", 8.0, 0.5), ("West", "Air", 6.0, 0.2)]
    prepared = spark.createDataFrame(
        [("bolt", r, m, "a", days, margin) for r, m, days, margin in lines],
        "product_name string, region string, ship_mode string, factory string, lead_time_days double, profit_margin double",
    )
    totals = [("East", "Ground", "a", 20.0, 2), ("East", "Ground", "b", 10.0, 2), ("West", "Air", "a", 4.0, 1), ("West", "Air", "b", 5.0, 1)]
    return prepared, spark.createDataFrame(
        [("bolt", r, m, "a", f, total, n) for r, m, f, total, n in totals],
        "product_name string, region string, ship_mode string, current_factory string, candidate_factory string, "
        "prediction_sum double, lines long",
    )


@pytest.mark.parametrize("dims", [["region"], ["ship_mode"], ["region", "ship_mode"]])
def test_each_grain_scores_its_own_lines(scored, dims):
    got = {r.region: r for r in scenarios.recommend(*scored, ["product_name", *dims]).collect()}
    east, west = got["East"], got["West"]
    assert (east.ship_mode, west.ship_mode) == ("Ground", "Air")
    assert (east.current_predicted_lead_time, east.recommended_predicted_lead_time) == (10.0, 5.0)
    assert (east.lead_time_reduction_pct, east.profit_impact_proxy) == pytest.approx((50.0, 25.0))
    assert east.scenario_confidence == pytest.approx(1 / 1.02)
    assert (west.lead_time_reduction_pct, west.profit_impact_proxy, west.risk_score) == pytest.approx((-25.0, -5.0, 0.05))


def test_a_selection_is_its_row_of_the_grain(scored):
    one = scenarios.recommend_for_selection(*scored, "bolt", None, "Ground").collect()
    grain = scenarios.recommend(*scored, ["product_name", "ship_mode"]).where("ship_mode = 'Ground'").collect()
    assert [r.asDict() for r in one] == [r.asDict() for r in grain] and len(one) == 1


def test_mean_prediction_weighs_routes_by_lines(scored):
    prepared, totals = scored
    got = scenarios.mean_predicted_lead_time(totals, routes.route_baseline(prepared)).collect()
    means = {r.factory: [v for v in r if isinstance(v, float)] for r in got}
    assert means == {"a": [8.0], "b": [5.0]}


def test_sketches_stay_within_their_error(spark):
    n = 20_000
    values = spark.range(n).select(
        (F.col("id") * 7919 % n).cast("double").alias("v"), F.concat(F.lit("part "), F.col("id") % 500).alias("product_name")
    )
    wide = values.select("product_name", *[F.col("v").alias(c) for c in {*CLIPPED, *NUMERIC_FEATURES}])
    for r in features.numeric_fill(wide, approximate=True).collect():
        assert abs(r.fill_value - n / 2) <= n / 1000
    bounds = cleaning.clip_bounds_wide_approx(wide, 0.01, 0.99).first().asDict()
    for c in CLIPPED:
        assert abs(bounds[f"lo_{c}"] - 0.01 * n) <= n / 1000 and abs(bounds[f"hi_{c}"] - 0.99 * n) <= n / 1000
    sketched = profile.dataset_profile_approx(wide).first()
    assert sketched[0] == n and abs(sketched[1] - 500) <= 50
