"""Lead-time models: least squares, random forest and gradient boosting on MLlib.

All three read the same frozen feature vector. The fitted model and the
feature pipeline together form one PipelineModel that adds a `prediction`
column, so any scoring job can apply the champion to any DataFrame with the
prepared columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import LABEL, MODEL_ORDER, Defaults
from leadlane.operators.boosting import as_model, boosted_trees
from leadlane.operators.forest import fit_forest
from leadlane.operators.least_squares import fit_least_squares


def fit_random_forest(train: DataFrame, defaults: Defaults, features_col: str = "features") -> PipelineModel:
    """Bootstrap forest of regression trees, every feature tried at every split."""
    d = defaults
    forest = fit_forest(
        train, features_col, LABEL, d.forest_trees, d.forest_depth, d.forest_min_leaf, d.seed, d.tree_buffer_mb
    )
    return PipelineModel(stages=[forest])


def fit_gradient_boosting(train: DataFrame, defaults: Defaults, features_col: str = "features") -> PipelineModel:
    """Boosted depth-limited trees on squared error, starting from the training mean.

    Every round fits one tree to what the trees so far leave unexplained and
    adds it scaled by the learning rate, the first one included (MLlib's own
    booster adds its first tree whole).
    """
    mean = train.agg(F.avg(LABEL)).first()[0]
    centred = train.select(features_col, (F.col(LABEL) - F.lit(float(mean))).alias("_rest"))
    rate = defaults.boosting_learning_rate
    trees, bins = boosted_trees(centred, features_col, "_rest", defaults.boosting_rounds, defaults.boosting_depth, rate)
    boosted = as_model(train.sparkSession, trees, bins, rate, features_col, "_boost")
    add_mean = SQLTransformer(
        statement=f"SELECT * EXCEPT (_boost), _boost + CAST({float(mean)!r} AS DOUBLE) AS prediction FROM __THIS__"
    )
    return PipelineModel(stages=[boosted, add_mean])


def fit_model(name: str, train: DataFrame, defaults: Defaults, features_col: str = "features") -> PipelineModel:
    """Fit one of the three named models on featurised training rows."""
    if name == "linear_regression":
        return PipelineModel(stages=[fit_least_squares(train, features_col)])
    if name == "random_forest":
        return fit_random_forest(train, defaults, features_col)
    if name == "gradient_boosting":
        return fit_gradient_boosting(train, defaults, features_col)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_ORDER}")


def regression_metrics(scored: DataFrame, model: str) -> DataFrame:
    """One row: test_rows, rmse, mae and r2 of prediction against the label.

    r2 = 1 - SSE / SST with SST about the labels' own mean; with SST = 0 it is
    1 for a perfect fit and 0 otherwise; null below two rows.
    """
    e = F.col("prediction") - F.col(LABEL)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst"),
    )
    n, sse, sst = F.col("n"), F.col("sse"), F.col("sst")
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return agg.select(
        F.lit(model).alias("model"),
        n.cast("bigint").alias("test_rows"),
        F.sqrt(sse / n).alias("rmse"),
        F.col("mae"),
        r2.alias("r2"),
    )


@dataclass
class SuiteResult:
    """Fitted models by name, the leaderboard and the champion's name."""

    models: dict
    leaderboard: DataFrame
    champion: str


def pick_champion(rows: list[dict]) -> str:
    """Lowest rmse; a tie goes to the earlier model in the fixed model order."""
    order = {m: i for i, m in enumerate(MODEL_ORDER)}
    best = min(rows, key=lambda r: (r["rmse"], order.get(r["model"], len(order))))
    return best["model"]
