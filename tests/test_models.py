"""Models and clustering on planted data with known structure.

The products, factories and lead times here are generated for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from leadlane.config import Defaults
from leadlane.operators import clusters, models


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 2000
    product = rng.choice(6, size=n, p=[0.4, 0.2, 0.15, 0.1, 0.1, 0.05])
    factory = np.array([0, 0, 0, 1, 1, 2])[product]
    z = rng.standard_normal(n)
    y = np.array([10.0, 20.0, 40.0])[factory] + product + 2 * z + rng.standard_normal(n)
    rows = [(int(p), int(f), float(zz), float(yy), "train" if i < 1600 else "test")
            for i, (p, f, zz, yy) in enumerate(zip(product, factory, z, y))]
    df = spark.createDataFrame(rows, "product int, factory int, z double, lead_time_days double, split string")
    for k in range(6):
        df = df.withColumn(f"p{k}", (F.col("product") == k).cast("double"))
    for k in range(3):
        df = df.withColumn(f"f{k}", (F.col("factory") == k).cast("double"))
    cols = [f"p{k}" for k in range(6)] + [f"f{k}" for k in range(3)] + ["z"]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df), cols


def test_linear_model_is_minimum_norm(planted):
    df, cols = planted
    train = df.where("split = 'train'")
    model = models.fit_model("linear_regression", train, Defaults())
    coef = model.stages[0].coefficients.toArray()
    pdf = train.select(*cols, "lead_time_days").toPandas()
    x = pdf[cols].to_numpy()
    x = x - x.mean(axis=0)
    y = pdf.lead_time_days.to_numpy() - pdf.lead_time_days.mean()
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    f = [cols.index(f"f{k}") for k in range(3)]
    assert coef[f[1]] - coef[f[0]] == pytest.approx(ref[f[1]] - ref[f[0]], abs=1e-4)
    assert coef[f[2]] - coef[f[0]] == pytest.approx(ref[f[2]] - ref[f[0]], abs=1e-4)
    resid = model.transform(train).select(F.avg(F.col("prediction") - F.col("lead_time_days"))).first()[0]
    assert abs(resid) < 1e-6


@pytest.mark.parametrize("name", ["linear_regression", "random_forest", "gradient_boosting"])
def test_each_model_beats_the_training_mean(planted, name):
    df, _ = planted
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    d = Defaults(forest_trees=20, boosting_rounds=60)
    model = models.fit_model(name, train, d)
    m = models.regression_metrics(model.transform(test), name).first()
    mean = train.agg(F.avg("lead_time_days")).first()[0]
    base = test.select(F.sqrt(F.avg((F.col("lead_time_days") - F.lit(mean)) ** 2))).first()[0]
    assert m.rmse < base
    assert 0 <= m.mae <= m.rmse
    if name == "random_forest":
        lo, hi = train.agg(F.min("lead_time_days"), F.max("lead_time_days")).first()
        p = model.transform(test).agg(F.min("prediction"), F.max("prediction")).first()
        assert lo <= p[0] and p[1] <= hi


def test_champion_tie_goes_to_earlier_model():
    rows = [{"model": "random_forest", "rmse": 1.0}, {"model": "linear_regression", "rmse": 1.0},
            {"model": "gradient_boosting", "rmse": 2.0}]
    assert models.pick_champion(rows) == "linear_regression"


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, centre in enumerate([5.0, 50.0, 500.0]):
        for i in range(10):
            v = centre * (1 + 0.01 * rng.standard_normal())
            rows.append((f"p{g}", f"r{i}", "Ground", "plant", v, v / 10, v, v / 5, v / 3, 0.1 * g, 10 * (g + 1)))
    df = spark.createDataFrame(
        rows,
        "product_name string, region string, ship_mode string, factory string, lead_time_days_mean double, "
        "lead_time_days_std double, sales_mean double, units_mean double, gross_profit_mean double, "
        "profit_margin_mean double, order_count long",
    )
    out = clusters.route_clusters(df, n_clusters=3).toPandas()
    by_group = out.groupby("product_name").route_cluster.agg(lambda s: sorted(set(s)))
    assert by_group.to_dict() == {"p0": [0], "p1": [1], "p2": [2]}
    profiles = clusters.route_cluster_profiles(clusters.route_clusters(df, n_clusters=3)).toPandas()
    assert profiles.routes.sum() == 30 and profiles.orders.sum() == out.order_count.sum()
    focus = clusters.cluster_focus(clusters.route_clusters(df, n_clusters=3), limit=4).toPandas()
    assert (focus.groupby("product_name").size() == 4).all()
    first = focus[focus.position == 1].set_index("product_name").lead_time_days_mean
    assert all(first[p] == out[out.product_name == p].lead_time_days_mean.max() for p in first.index)


def test_first_boosting_round_is_scaled_too(planted):
    df, _ = planted
    train = df.where("split = 'train'")
    model = models.fit_model("gradient_boosting", train, Defaults(boosting_rounds=1))
    mean = train.agg(F.avg("lead_time_days")).first()[0]
    step, residual = model.transform(train).agg(
        F.max(F.abs(F.col("prediction") - mean)), F.max(F.abs(F.col("lead_time_days") - mean))
    ).first()
    assert 0 < step <= 0.05 * residual + 1e-9


def test_least_squares_with_ten_thousand_features(spark):
    """Products and factories as indicators, far more than a matrix of all pairs of features could hold."""
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(5)
    products, factories, n = 9990, 9, 30000
    width = products + factories + 1
    effect, base = rng.normal(size=products), rng.normal(size=factories) * 10
    product = np.r_[np.arange(products), rng.integers(0, products, n - products)]
    z = rng.standard_normal(n)
    y = effect[product] + base[product % factories] + 3 * z
    rows = [
        (Vectors.sparse(width, [int(p), int(products + p % factories), width - 1], [1.0, 1.0, float(v)]), float(t))
        for p, v, t in zip(product, z, y)
    ]
    train = spark.createDataFrame(rows, ["features", "lead_time_days"]).repartition(8)
    model = models.fit_model("linear_regression", train, Defaults())
    worst = model.transform(train).select(F.max(F.abs(F.col("prediction") - F.col("lead_time_days")))).first()[0]
    assert worst < 1e-4
    coef = model.stages[0].coefficients.toArray()
    # The smallest coefficients give each factory what its products have in common.
    for f in range(factories):
        assert coef[products + f] == pytest.approx(coef[:products][f::factories].sum(), abs=1e-4)


def test_boosting_matches_trees_fitted_one_by_one(planted):
    from pyspark.ml.regression import DecisionTreeRegressor

    df, _ = planted
    train = df.where("split = 'train'")
    d = Defaults(boosting_rounds=17)
    found = models.fit_model("gradient_boosting", train, d).transform(train).toPandas().prediction.to_numpy()
    rows = train.withColumn("left", F.col("lead_time_days") - train.agg(F.avg("lead_time_days")).first()[0])
    tree = DecisionTreeRegressor(labelCol="left", predictionCol="step", maxDepth=d.boosting_depth, seed=d.seed)
    for _ in range(d.boosting_rounds):
        rows = tree.fit(rows).transform(rows).withColumn("left", F.col("left") - 0.05 * F.col("step")).drop("step")
        rows = rows.sparkSession.createDataFrame(rows.collect(), rows.schema)
    expected = (rows.toPandas().eval("lead_time_days - left")).to_numpy()
    assert found == pytest.approx(expected, abs=0.5)
    assert np.corrcoef(found, expected)[0, 1] > 0.999


def test_forest_is_as_good_as_one_grown_by_mllib(planted):
    """Trees keep their depth and leaf size, and explain as much as MLlib's own forest."""
    from pyspark.ml.regression import RandomForestRegressor

    from leadlane.operators.forest import grow
    from leadlane.operators.sparse_rows import sparse_rows

    df, cols = planted
    train = df.where("split = 'train'")
    rows = sparse_rows(train, "features", "lead_time_days")
    forest, _ = grow(rows, len(cols), trees=6, depth=5, min_leaf=4, seed=42, buffer_mb=1)
    leaves = (forest.rows > 0) & (forest.feature < 0)
    assert forest.rows[leaves].min() >= 4
    assert np.where(leaves, forest.rows, 0).sum(axis=1) == pytest.approx(forest.rows[:, 0])
    assert forest.rows[:, 0] == pytest.approx(1600, rel=0.1) and len(set(forest.rows[:, 0])) > 1

    d = Defaults(forest_trees=12)
    mine = models.fit_model("random_forest", train, d)
    other = RandomForestRegressor(
        labelCol="lead_time_days", numTrees=12, maxDepth=10, minInstancesPerNode=4, featureSubsetStrategy="all", seed=1
    ).fit(train)
    test = df.where("split = 'test'")
    found, expected = (models.regression_metrics(m.transform(test), "forest").first().rmse for m in (mine, other))
    assert found == pytest.approx(expected, rel=0.1)
