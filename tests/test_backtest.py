"""The yearly backtest on generated order lines whose lead times follow a known rule."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlane.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES, Defaults
from leadlane.operators.backtest import lead_time_backtest


@pytest.fixture(scope="module")
def prepared(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        plant = i % 3
        sales = float(rng.uniform(1, 100))
        days = 5.0 + 10 * plant + 0.1 * sales + float(rng.normal())
        rows.append((days, f"part {i % 6}", f"plant {plant}", sales, 2021 + i // 150))
    made = spark.createDataFrame(
        rows, "lead_time_days double, product_name string, factory string, sales double, order_year int"
    )
    texts = {c: F.lit("x") for c in CATEGORICAL_FEATURES if c not in made.columns}
    texts["division"] = F.lit(None).cast("string")
    return made.withColumns(texts | {c: F.lit(1.0) for c in NUMERIC_FEATURES if c not in made.columns})


def test_each_year_is_predicted_from_the_years_before(prepared):
    got = lead_time_backtest(prepared, "linear_regression", Defaults()).orderBy("order_year").collect()
    assert [(r.order_year, r.train_rows, r.test_rows) for r in got] == [(2022, 150, 150), (2023, 300, 150), (2024, 450, 150)]
    lines = prepared.select("order_year", "lead_time_days").toPandas()
    for r in got:
        mean = lines[lines.order_year < r.order_year].lead_time_days.mean()
        off = lines[lines.order_year == r.order_year].lead_time_days - mean
        assert r.baseline_rmse == pytest.approx(float(np.sqrt((off**2).mean())))
        assert 0 <= r.mae <= r.rmse < 1.5 < r.baseline_rmse and r.r2 > 0.9


def test_later_years_change_nothing(prepared):
    first = lead_time_backtest(prepared.where("order_year < 2023"), "linear_regression", Defaults()).collect()
    changed = prepared.withColumn("lead_time_days", F.expr("if(order_year > 2022, 999D, lead_time_days)"))
    again = lead_time_backtest(changed, "linear_regression", Defaults()).where("order_year = 2022").first()
    assert len(first) == 1 and tuple(again)[:4] == tuple(first[0])[:4]
    assert tuple(again)[4:] == pytest.approx(tuple(first[0])[4:])


def test_one_year_has_nothing_to_learn_from(prepared):
    assert lead_time_backtest(prepared.where("order_year = 2021"), "linear_regression", Defaults()).count() == 0
