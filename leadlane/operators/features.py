"""Lead-time features learned from the training rows.

Categorical features are filled with their most frequent training value and
one-hot encoded over the training vocabulary (no slot dropped; an unseen
value encodes as all zeros). Numeric features are filled with their exact
training median and standardised with the training mean and population
standard deviation (1 where that is 0). The fitted statistics are a few
hundred numbers; they are collected once and frozen into an ordinary
PipelineModel (SQLTransformer, StringIndexerModel, OneHotEncoder,
VectorAssembler) that every scoring job applies as native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadlane.functions.stats import most_frequent
from leadlane.operators.quantiles import exact_quantiles
from leadlane.operators.ranking import with_place


def categorical_fill(train: DataFrame) -> DataFrame:
    """One row per categorical feature with its most frequent training value."""
    wide = train.agg(*[most_frequent(c).alias(c) for c in CATEGORICAL_FEATURES])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CATEGORICAL_FEATURES)
    return wide.selectExpr(f"stack({len(CATEGORICAL_FEATURES)}, {pairs}) AS (feature, fill_value)")


def numeric_fill(train: DataFrame, approximate: bool = False, accuracy: int = 20000) -> DataFrame:
    """One row per numeric feature with its training median.

    Exact medians interpolate at position (n - 1) / 2; the approximate form uses a fixed-size quantile
    sketch whose rank error is below n / accuracy.
    """
    if approximate:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in NUMERIC_FEATURES]
        wide = train.agg(*aggs)
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in NUMERIC_FEATURES)
        return wide.selectExpr(f"stack({len(NUMERIC_FEATURES)}, {pairs}) AS (feature, fill_value)")
    q = exact_quantiles(train, list(NUMERIC_FEATURES), [0.5])
    rows = [(c, q[(c, 0.5)]) for c in NUMERIC_FEATURES]
    return train.sparkSession.createDataFrame(rows, "feature string, fill_value double")


def _fill_map(df: DataFrame) -> dict:
    return {r["feature"]: r["fill_value"] for r in df.collect()}


def impute(df: DataFrame, cat_fill: dict, num_fill: dict) -> DataFrame:
    """Fill categorical and numeric nulls with the learned values."""
    cols = {}
    for c in CATEGORICAL_FEATURES:
        if cat_fill.get(c) is not None:
            cols[c] = F.coalesce(F.col(c), F.lit(cat_fill[c]))
    for c in NUMERIC_FEATURES:
        v = num_fill.get(c)
        base = F.col(c).cast("double")
        cols[c] = F.coalesce(base, F.lit(float(v))) if v is not None else base
    return df.withColumns(cols)


def vocabulary(train_imputed: DataFrame) -> DataFrame:
    """(feature, category, slot): distinct training values, slot in code-point order.

    Values are de-duplicated map-side first, then ranked range by range.
    """
    long = train_imputed.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
                    for c in CATEGORICAL_FEATURES
                ]
            )
        ).alias("v")
    ).select("v.feature", "v.category")
    distinct = long.where(F.col("category").isNotNull()).distinct()
    return with_place(distinct, "feature", "category", "slot").withColumn("slot", F.col("slot").cast("int"))


def scaling(train_imputed: DataFrame) -> DataFrame:
    """(feature, mean, scale): training mean and population std, 1 where the std is 0."""
    aggs = []
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = train_imputed.agg(*aggs)
    pairs = ", ".join(
        f"'{c}', m_{c}, CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1.0 ELSE s_{c} END"
        for c in NUMERIC_FEATURES
    )
    return wide.selectExpr(f"stack({len(NUMERIC_FEATURES)}, {pairs}) AS (feature, mean, scale)")


# Indexer labels must be non-empty, while an empty text is a category of its
# own; every category is therefore indexed with this prefix.
LABEL_PREFIX = "="


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class FeatureStats:
    """The learned statistics, small enough to keep on the driver."""

    cat_fill: dict = field(default_factory=dict)
    num_fill: dict = field(default_factory=dict)
    vocab: dict = field(default_factory=dict)
    mean: dict = field(default_factory=dict)
    scale: dict = field(default_factory=dict)

    @property
    def size(self) -> int:
        return sum(len(v) for v in self.vocab.values()) + len(NUMERIC_FEATURES)


def learn_stats(train: DataFrame, approximate_median: bool = False) -> FeatureStats:
    """Learn fills, vocabulary and scaling from the training rows only."""
    cat_fill = _fill_map(categorical_fill(train))
    num_fill = _fill_map(numeric_fill(train, approximate_median))
    imputed = impute(train, cat_fill, num_fill)
    vocab: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in vocabulary(imputed).orderBy("feature", "slot").collect():
        vocab[r["feature"]].append(r["category"])
    sc = {r["feature"]: (r["mean"], r["scale"]) for r in scaling(imputed).collect()}
    return FeatureStats(
        cat_fill=cat_fill,
        num_fill=num_fill,
        vocab=vocab,
        mean={k: v[0] for k, v in sc.items()},
        scale={k: v[1] for k, v in sc.items()},
    )


def feature_pipeline(stats: FeatureStats, schema_source: DataFrame, output_col: str = "features") -> PipelineModel:
    """Freeze the statistics into a PipelineModel that adds the feature vector.

    Vector layout: for each categorical feature in order, one slot per
    vocabulary entry; then the eight standardised numeric features.
    """
    select = ["*"]
    for c in CATEGORICAL_FEATURES:
        fill = stats.cat_fill.get(c)
        expr = f"CAST(`{c}` AS STRING)"
        if fill is not None:
            expr = f"coalesce({expr}, {_sql_str(fill)})"
        select.append(f"concat('{LABEL_PREFIX}', {expr}) AS `_f_{c}`")
    for c in NUMERIC_FEATURES:
        fill = stats.num_fill.get(c)
        expr = f"CAST(`{c}` AS DOUBLE)"
        if fill is not None:
            expr = f"coalesce({expr}, CAST({float(fill)!r} AS DOUBLE))"
        mean = stats.mean.get(c) or 0.0
        scale = stats.scale.get(c) or 1.0
        select.append(
            f"({expr} - CAST({float(mean)!r} AS DOUBLE)) / CAST({float(scale)!r} AS DOUBLE) AS `_z_{c}`"
        )
    sql = SQLTransformer(statement="SELECT " + ", ".join(select) + " FROM __THIS__")
    encoded_features = [c for c in CATEGORICAL_FEATURES if stats.vocab[c]]  # without values there are no slots
    indexers = [
        StringIndexerModel.from_labels(
            [LABEL_PREFIX + v for v in stats.vocab[c]], inputCol=f"_f_{c}", outputCol=f"_i_{c}", handleInvalid="keep"
        )
        for c in encoded_features
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_i_{c}" for c in encoded_features],
        outputCols=[f"_v_{c}" for c in encoded_features],
        dropLast=True,
        handleInvalid="error",
    )
    assembler = VectorAssembler(
        inputCols=[f"_v_{c}" for c in encoded_features] + [f"_z_{c}" for c in NUMERIC_FEATURES],
        outputCol=output_col,
        handleInvalid="keep",
    )
    temporary = (
        [f"`_f_{c}`" for c in CATEGORICAL_FEATURES]
        + [f"`_i_{c}`" for c in encoded_features]
        + [f"`_v_{c}`" for c in encoded_features]
        + [f"`_z_{c}`" for c in NUMERIC_FEATURES]
    )
    cleanup = SQLTransformer(
        statement="SELECT * EXCEPT (" + ", ".join(temporary) + ") FROM __THIS__"
    )
    staged = PipelineModel(stages=[sql, *indexers])
    encoded = encoder.fit(staged.transform(schema_source.limit(0)))
    return PipelineModel(stages=[sql, *indexers, encoded, assembler, cleanup])


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace the vector column with array<double> for tables and reports."""
    return df.withColumn(col, vector_to_array(F.col(col)))


__all__ = [
    "FeatureStats",
    "Pipeline",
    "categorical_fill",
    "feature_pipeline",
    "features_as_array",
    "impute",
    "learn_stats",
    "numeric_fill",
    "scaling",
    "vocabulary",
]
