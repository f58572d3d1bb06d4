"""Testing a kind of lead-time model on past years."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, Defaults
from leadlane.operators.features import feature_pipeline, learn_stats
from leadlane.operators.models import fit_model, regression_metrics

COLUMNS = (
    "order_year int, model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, "
    "baseline_rmse double"
)


def lead_time_backtest(prepared: DataFrame, model: str, defaults: Defaults) -> DataFrame:
    """Errors of a model on each order year, learned from all years before it.

    Fill values, vocabulary, scaling and model are learned anew for every
    year, so nothing is predicted from its own year or a later one.
    baseline_rmse is the error of always predicting the mean lead time of the
    training rows. The earliest year has nothing to learn from and no row.
    """
    lines = prepared.select(LABEL, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    years = sorted(r[0] for r in lines.select("order_year").distinct().collect())

    def test_year(year: int) -> tuple:
        train, test = lines.where(F.col("order_year") < year), lines.where(F.col("order_year") == year)
        features = feature_pipeline(learn_stats(train), train)
        ready = features.transform(train).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, mean = ready.agg(F.count("*"), F.avg(LABEL)).first()
            scored = fit_model(model, ready, defaults).transform(features.transform(test))
            found = regression_metrics(scored, model).first()
        finally:
            ready.unpersist()
        error = test.agg(F.sqrt(F.avg((F.col(LABEL) - F.lit(mean)) ** 2))).first()[0]
        return (year, model, rows, found["test_rows"], found["rmse"], found["mae"], found["r2"], error)

    with ThreadPoolExecutor(max_workers=defaults.parallel_fits) as pool:
        results = list(pool.map(test_year, years[1:]))
    return prepared.sparkSession.createDataFrame(results, COLUMNS)
