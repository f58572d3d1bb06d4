"""Hand-computed cases for the cleaning, statistics, scoring and report rules.

All order lines, products and factories here are made up for the tests.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from leadlane.operators import cleaning, clusters, features, models, routes, scenarios
from leadlane.operators.split import EmptyTestSetError, time_split
from tests.rows import assignments, factories, order_lines

FACTORIES = ["plant_a", "plant_b", "plant_c", "plant_d", "plant_e"]

# A made-up export with one impossible date, one malformed unit count, a
# negative lead time and an unassigned product.
DIRTY_CSV = """Row ID,Order Date,Ship Date,Ship Mode,Division,Region,Product ID,Product Name,Sales,Units,Gross Profit,Cost
1,01-01-2024,05-01-2024,Air,bolt,East,RB,red bolt,10,2,4,6
2,03-04-2024,05-04-2024,Road,gear,West,HG,hot gear,0,1,-3,3
3,31-02-2024,05-03-2024,Air,bolt,East,RB,red bolt,10,2,4,6
4,01-01-2024,03-01-2024,Air,bolt,East,RB,red bolt,10,abc,4,6
5,10-01-2024,07-01-2024,Road,bolt,West,RB,red bolt,20,4,8,12
6,28-02-2024,01-03-2024,Road,rod,,OR,old rod,1000,9,500,500
"""


def test_percentiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) * 5 for v in (1, 2, 3, 10)], ", ".join(
        f"{c} double" for c in ("lead_time_days", "sales", "units", "gross_profit", "cost")))
    b = cleaning.clip_bounds_wide(df).first()
    assert b.lo_lead_time_days == pytest.approx(1.03)
    assert b.hi_lead_time_days == pytest.approx(9.79)


def test_negative_lead_time_lifted_when_lower_bound_positive(spark):
    rows = [{"ship_date": "01-01-2024", "order_date": "06-01-2024"}]
    rows += [{"order_date": "01-01-2024", "ship_date": "04-01-2024"} for _ in range(200)]
    prepared = cleaning.prepare_orders(order_lines(spark, rows), assignments(spark, {"red bolt": "plant_a"}))
    vals = [r.lead_time_days for r in prepared.collect()]
    assert len(vals) == 201 and set(vals) == {3.0}


def test_date_and_number_rules(spark):
    from leadlane.functions.parsing import parse_day_first_date, parse_plain_decimal

    texts = ["5-3-2024", " 05/03/2024 ", "2024-03-05", "30-02-2023", "05-03-24", "01-01-2024 10:00", "TBD", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_first_date("t").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-03-05"] * 3 + [None] * 6
    nums = [" 12.50 ", "-3", ".5", "1e3", "1,234.50", "$17.64", "NaN", "N/A", "#VALUE!", "-", "1e999", None]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    got = [r.v for r in df.select(parse_plain_decimal("t").alias("v")).collect()]
    assert got == [12.5, -3.0, 0.5, 1000.0] + [None] * 8


def test_a_day_first_date_is_reordered_in_one_step(spark):
    from leadlane.functions.parsing import parse_day_first_date

    # Two checks of its shape, one reordering and the plain reading of an ISO date.
    assert str(parse_day_first_date("landed_text")).count("landed_text") == 4


def test_time_split_cuts_inside_a_day_by_row_id(spark):
    rows = [{"order_date": "01-01-2024", "ship_date": "02-01-2024"} for _ in range(10)]
    prepared = cleaning.prepare_orders(order_lines(spark, rows), assignments(spark, {}))
    split = {r.row_id: r.split for r in time_split(prepared).collect()}
    assert sorted(k for k, v in split.items() if v == "train") == list(range(1, 9))
    with pytest.raises(EmptyTestSetError):
        time_split(prepared.where("row_id = 1"))


def test_time_split_is_chronological_and_complete(spark, sf0001):
    from leadlane.plans.workspace import Workspace

    ws = Workspace(spark, sf0001, out_dir=None)
    split = time_split(ws.prepared).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    assert len(train) == max(1, math.floor(len(split) * 0.8))
    assert train.order_date.max() <= test.order_date.min()


def test_mode_prefers_smallest_on_tie(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "region string")
    from leadlane.functions.stats import most_frequent

    assert df.agg(most_frequent("region")).first()[0] == "a"


def test_median_and_scaling(spark):
    cols = features.NUMERIC_FEATURES
    vals = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([tuple([v] * len(cols)) for v in vals], ", ".join(f"{c} double" for c in cols))
    fills = {r.feature: r.fill_value for r in features.numeric_fill(df).collect()}
    assert fills["sales"] == pytest.approx(2.5)
    sc = {r.feature: (r.mean, r.scale) for r in features.scaling(df.where("sales IS NOT NULL")).collect()}
    assert sc["units"] == pytest.approx((4.0, 3.535534), rel=1e-6)


def test_one_hot_unseen_value_is_all_zeros(spark):
    stats = features.FeatureStats(
        cat_fill={c: "a" for c in features.CATEGORICAL_FEATURES},
        num_fill={c: 0.0 for c in features.NUMERIC_FEATURES},
        vocab={c: ["a", "b", "c"] for c in features.CATEGORICAL_FEATURES},
        mean={c: 0.0 for c in features.NUMERIC_FEATURES},
        scale={c: 1.0 for c in features.NUMERIC_FEATURES},
    )
    schema = ", ".join(
        [f"{c} string" for c in features.CATEGORICAL_FEATURES] + [f"{c} double" for c in features.NUMERIC_FEATURES]
    )
    df = spark.createDataFrame([tuple(["c"] * 6 + [0.0] * 8), tuple(["zz"] * 6 + [0.0] * 8)], schema)
    model = features.feature_pipeline(stats, df)
    vecs = [r.features.toArray().tolist() for r in model.transform(df).collect()]
    assert vecs[0][:3] == [0.0, 0.0, 1.0]
    assert vecs[1][:18] == [0.0] * 18
    assert len(vecs[0]) == stats.size == 26


def test_route_std_and_confidence(spark):
    rows = [
        {"order_date": "01-01-2024", "ship_date": "16-03-2024"},
        {"order_date": "01-01-2024", "ship_date": "05-05-2024"},
    ]
    lines = order_lines(spark, rows)
    dated = cleaning.with_dates(lines).withColumn("factory", F.lit("plant_a"))
    dated = cleaning.with_margin(cleaning.with_measures(dated))
    assert [r.lead_time_days for r in dated.collect()] == [75.0, 125.0]
    s = routes.route_summary(dated).first()
    assert s.lead_time_days_std == pytest.approx(35.355339)
    c = routes.scenario_confidence(dated).first()
    assert c.sigma == pytest.approx(25.0) and c.scenario_confidence == pytest.approx(0.8)
    one = routes.route_summary(dated.limit(1)).first()
    assert one.lead_time_days_std is None
    assert routes.scenario_confidence(dated.limit(1)).first().scenario_confidence == 1.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "lead_time_days double, prediction double")
    m = models.regression_metrics(df, "x").first()
    assert (m.rmse, m.mae, m.r2) == pytest.approx((1.0, 0.5, 0.2))
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "lead_time_days double, prediction double")
    assert models.regression_metrics(flat, "x").first().r2 == 1.0
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "lead_time_days double, prediction double")
    assert models.regression_metrics(off, "x").first().r2 == 0.0
    assert models.regression_metrics(flat.limit(1), "x").first().r2 is None


def test_one_route_is_cluster_zero(spark):
    df = spark.createDataFrame(
        [("p", "East", "Ground", "plant_a", 3.0, None, 1.0, 1.0, 1.0, 0.5, 1)],
        "product_name string, region string, ship_mode string, factory string, lead_time_days_mean double, "
        "lead_time_days_std double, sales_mean double, units_mean double, gross_profit_mean double, "
        "profit_margin_mean double, order_count long",
    )
    assert [r.route_cluster for r in clusters.route_clusters(df).collect()] == [0]


def _stub_model():
    return SQLTransformer(
        statement="SELECT *, CASE factory WHEN 'plant_a' THEN 100.0 WHEN 'plant_b' THEN 80.0 "
        "WHEN 'plant_c' THEN 100.0 WHEN 'plant_d' THEN 120.0 ELSE 300.0 END AS prediction FROM __THIS__"
    )


def _scenario_inputs(spark):
    rows = [
        {"order_date": "01-01-2024", "ship_date": "16-03-2024", "sales": "10", "gross_profit": "5"},
        {"order_date": "01-01-2024", "ship_date": "05-05-2024", "sales": "10", "gross_profit": "5"},
    ]
    dated = cleaning.with_dates(order_lines(spark, rows)).withColumn("factory", F.lit("plant_a"))
    prepared = cleaning.with_margin(cleaning.with_measures(dated))
    totals = scenarios.scenario_totals(prepared, FACTORIES, _stub_model())
    return prepared, totals


def test_selection_without_rows_is_empty_with_columns(spark):
    prepared, totals = _scenario_inputs(spark)
    out = scenarios.recommend_for_selection(prepared, totals, "no such product")
    assert out.count() == 0 and len(out.columns) == 13


def test_nonpositive_baseline_scores_minus_penalty(spark):
    prepared, _ = _scenario_inputs(spark)
    zero = SQLTransformer(statement="SELECT *, 0.0 AS prediction FROM __THIS__")
    totals = scenarios.scenario_totals(prepared, FACTORIES, zero)
    recs = scenarios.recommend(prepared, totals, ["product_name"]).orderBy("rank").collect()
    assert [r.recommended_factory for r in recs] == FACTORIES[1:]
    assert all(r.composite_score == pytest.approx(-5 * r.risk_score) for r in recs)


def test_fields_are_split_outside_quotes(spark):
    import csv

    from leadlane.operators.uploads import _unquote, split_fields

    # Lines made up for the test; one has a hundred thousand quotes.
    lines = ['a,b', '"a,b",c', '"x ""y"", z",,', "", '"a\rb",c', '\x01,"\x01,0"', '"' + '""' * 50_000 + '",end']
    rows = spark.createDataFrame([(t,) for t in lines], "t string").select(F.transform(split_fields(F.col("t")), _unquote).alias("f"))
    wanted = [next(csv.reader([t], strict=True)) or [""] if "\r" not in t else ["a\rb", "c"] for t in lines]
    assert [r.f for r in rows.collect()] == wanted


@pytest.mark.parametrize("kind", ["skewed", "wide", "close", "tiny", "many"])
def test_quantiles_match_numpy(spark, kind):
    import numpy as np

    from leadlane.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    vals = {
        "skewed": np.concatenate([rng.lognormal(3, 2, 5000), -rng.exponential(5, 1000), np.full(300, 7.25)]),
        "wide": np.concatenate([10.0 ** rng.uniform(-300, 300, 500), -(10.0 ** rng.uniform(-300, 300, 500))]),
        "close": np.nextafter(1e9, np.arange(40) % 2 * 2e9),
        "tiny": np.arange(50) * 5e-324,
        "many": np.arange(1_200_000) * 0.37,
    }[kind]
    if kind == "many":
        df = spark.range(len(vals)).selectExpr("id * 0.37D as a", "cast(null as double) as b")
    else:
        df = spark.createDataFrame([(float(v), None) for v in vals] + [(None, None)], "a double, b double")
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs)
    ordered = np.sort(vals)
    for q in probs:
        at = (len(vals) - 1) * q
        low, high = ordered[int(at)], ordered[min(int(at) + 1, len(vals) - 1)]
        assert got[("a", q)] == pytest.approx(low + (at - int(at)) * (high - low), rel=1e-9, abs=0)
        assert got[("b", q)] is None


def test_places_within_groups(spark):
    from leadlane.operators.ranking import with_place

    rows = [(g, f"{i * 7919 % 5000:05d}") for g, n in (("a", 5000), ("b", 1), ("c", 300)) for i in range(n)]
    df = spark.createDataFrame(rows, "feature string, category string").repartition(5)
    found = {(r.feature, r.category): r.slot for r in with_place(df, "feature", "category", "slot").collect()}
    expected = {}
    for g in "abc":
        expected |= {(g, c): i for i, c in enumerate(sorted(c for f, c in rows if f == g))}
    assert found == expected
    assert with_place(df.limit(0), "feature", "category", "slot").count() == 0


def test_only_values_near_a_quantile_are_grouped(spark):
    from leadlane.operators.quantiles import near_wanted

    df = spark.range(1000).selectExpr("CAST(id AS DOUBLE) AS a", "IF(id < 5, NULL, 1000D - id) AS b")
    near = near_wanted(df, [(("a", 0.5), 499.5, 498.0, 501.0), (("b", 1.0), 994.0, 993.0, None)])
    assert sorted(map(tuple, near.collect())) == [(0, 498.0), (0, 499.0), (0, 500.0), (0, 501.0), (1, 993.0), (1, 994.0), (1, 995.0)]


def test_quantiles_of_many_equal_values(spark):
    from leadlane.operators.quantiles import quantiles_and_rows

    df = spark.range(200_000).selectExpr("id % 1000 * 1.5D as a", "if(id % 2 = 0, 3.0D, null) as b")
    found, rows = quantiles_and_rows(df, ["a", "b"], [0.01, 0.5])
    assert rows == 200_000
    assert found == {("a", 0.01): pytest.approx(14.985), ("a", 0.5): pytest.approx(749.25), ("b", 0.01): 3.0, ("b", 0.5): 3.0}


def test_filters_do_not_parse_texts_again(spark):
    lines = order_lines(spark, [{}, {"order_date": "31-02-2024"}, {"units": "abc"}])
    complete = cleaning.complete_lines(lines, assignments(spark, {"red bolt": "plant_a"}))
    assert [r.row_id for r in complete.collect()] == [1]
    # One pattern for each of four measures, two for each of two dates.
    assert complete._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 8
