"""What-if scoring: every product and route re-predicted at every other factory.

Each prepared line is paired with its own factory and every factory of the
dimension by an explode over one array of the factory names, so there is no
shuffle before scoring. The champion
model scores the pairs in the same stage, and a partial hash aggregate
reduces them to prediction totals per (product, region, ship mode, current
factory, candidate factory) before the only shuffle. Every grain of
recommendation, and the per-product mean predictions, roll up from these
totals, which have at most routes x factories rows.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlane.functions.stats import most_frequent
from leadlane.operators.routes import confidence_from_sigma

SELECTION_KEYS = ("product_name", "region", "ship_mode")


def factory_names(factories: DataFrame) -> list[str]:
    """Sorted factory names of the dimension."""
    return sorted(r["factory"] for r in factories.where("factory is not null").select("factory").distinct().collect())


def _with_names(prepared: DataFrame, names: list[str]) -> DataFrame:
    """The lines with all factory names as ``_names``, joined from a single row."""
    row = prepared.sparkSession.createDataFrame([(names,)], "_names array<string>")
    return prepared.crossJoin(F.broadcast(row))


def expand_scenarios(prepared: DataFrame, names: list[str]) -> DataFrame:
    """Each prepared line paired with every factory other than its current one.

    A line at 'Unknown' pairs with all factories. Only the factory changes.
    """
    others = F.filter("_names", lambda f: f != F.col("factory"))
    return _with_names(prepared, names).select(
        *prepared.columns, F.explode(others).alias("candidate_factory")
    ).withColumnRenamed("factory", "current_factory")


def scenario_totals(prepared: DataFrame, names: list[str], model: Transformer) -> DataFrame:
    """Sum and count of the model's predictions per route and candidate factory.

    The candidate set of a line is its own factory plus every factory of the
    dimension; its factory column is replaced by the candidate before scoring.
    """
    candidates = F.array_distinct(F.concat(F.array("factory"), "_names"))
    paired = _with_names(prepared, names).select(
        *prepared.columns, F.explode(candidates).alias("candidate_factory")
    ).withColumn("current_factory", F.col("factory")).withColumn("factory", F.col("candidate_factory"))
    scored = model.transform(paired)
    return scored.groupBy(*SELECTION_KEYS, "current_factory", "candidate_factory").agg(
        F.sum("prediction").alias("prediction_sum"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def mean_predicted_lead_time(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per product and factory (each factory, plus the current one), the mean prediction."""
    per = totals.groupBy("product_name", "candidate_factory").agg(
        (F.sum("prediction_sum") / F.sum("lines")).alias("mean_prediction"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    base = baseline.select("product_name", "current_factory")
    joined = per.join(base, _null_safe(per, base, ["product_name"]), "left").select(
        per["product_name"], "candidate_factory", "current_factory", "lines", "mean_prediction"
    )
    return joined.select(
        "product_name",
        F.col("candidate_factory").alias("factory"),
        F.coalesce(F.col("candidate_factory") == F.col("current_factory"), F.lit(False)).alias("is_current"),
        "lines",
        "mean_prediction",
    )


def selection_stats(prepared: DataFrame, keys: list[str], scale_days: float = 100.0) -> DataFrame:
    """Per selection: current factory, modes of unselected dimensions, margin, confidence."""
    aggs = [most_frequent("factory").alias("current_factory")]
    for dim in ("region", "ship_mode"):
        if dim not in keys:
            aggs.append(most_frequent(dim).alias(dim))
    aggs += [
        F.avg("profit_margin").alias("mean_margin"),
        F.stddev_pop("lead_time_days").alias("sigma"),
    ]
    stats = prepared.groupBy(*keys).agg(*aggs)
    return stats.withColumn("scenario_confidence", confidence_from_sigma(F.col("sigma"), scale_days))


def score_candidates(prepared: DataFrame, totals: DataFrame, keys: list[str], scale_days: float = 100.0) -> DataFrame:
    """Every alternative factory of every selection with its reduction, profit proxy and risk.

    reduction = (cur - rec) / cur * 100 if cur > 0 else 0, proxy = margin x
    reduction, risk = clamp(1 - confidence + max(0, -proxy) / 100, 0, 1).
    """
    preds = totals.groupBy(*keys, "candidate_factory").agg(
        (F.sum("prediction_sum") / F.sum("lines")).alias("mean_prediction")
    )
    stats = selection_stats(prepared, keys, scale_days)
    joined = preds.join(stats, _null_safe(preds, stats, keys), "inner").select(
        *[preds[k] for k in keys], *[c for c in stats.columns if c not in keys], "candidate_factory",
        "mean_prediction",
    )
    sel = Window.partitionBy(*keys)
    with_cur = joined.withColumn(
        "current_predicted_lead_time",
        F.max(F.when(F.col("candidate_factory") == F.col("current_factory"), F.col("mean_prediction"))).over(sel),
    )
    cands = with_cur.where(
        (F.col("candidate_factory") != F.col("current_factory"))
        & F.col("mean_prediction").isNotNull()
        & ~F.isnan("mean_prediction")
    )
    cur, rec = F.col("current_predicted_lead_time"), F.col("mean_prediction")
    reduction = F.when(cur > 0, (cur - rec) / cur * F.lit(100.0)).otherwise(F.lit(0.0))
    scored = cands.withColumn("lead_time_reduction_pct", reduction)
    scored = scored.withColumn("profit_impact_proxy", F.col("mean_margin") * F.col("lead_time_reduction_pct"))
    risk = (
        F.lit(1.0)
        - F.col("scenario_confidence")
        + F.greatest(F.lit(0.0), -F.col("profit_impact_proxy")) / F.lit(100.0)
    )
    return scored.withColumn("risk_score", F.least(F.greatest(risk, F.lit(0.0)), F.lit(1.0)))


def rank_candidates(
    scored: DataFrame, group: list[str], weight: Column, top_n: Column, risk_penalty: float, ids: tuple[str, ...] = ()
) -> DataFrame:
    """The ``top_n`` best candidates of each group by composite score, after the ``ids`` columns.

    composite = w x reduction + (1 - w) x proxy - penalty x risk. Ranked on
    the composite rounded to 9 decimals, descending, ties by factory name.
    """
    scored = scored.withColumn(
        "composite_score",
        weight * F.col("lead_time_reduction_pct")
        + (F.lit(1.0) - weight) * F.col("profit_impact_proxy")
        - F.lit(float(risk_penalty)) * F.col("risk_score"),
    )
    order = Window.partitionBy(*group).orderBy(
        F.round("composite_score", 9).desc(), F.col("candidate_factory").asc()
    )
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select(
        *ids,
        "product_name",
        "region",
        "ship_mode",
        "current_factory",
        F.col("candidate_factory").alias("recommended_factory"),
        "current_predicted_lead_time",
        F.col("mean_prediction").alias("recommended_predicted_lead_time"),
        "lead_time_reduction_pct",
        "profit_impact_proxy",
        "risk_score",
        "composite_score",
        "scenario_confidence",
        "rank",
    )


def recommend(
    prepared: DataFrame,
    totals: DataFrame,
    keys: list[str],
    speed_weight: float = 0.7,
    top_n: int = 5,
    risk_penalty: float = 5.0,
    scale_days: float = 100.0,
) -> DataFrame:
    """Top alternative factories per selection by composite score."""
    scored = score_candidates(prepared, totals, list(keys), scale_days)
    return rank_candidates(scored, list(keys), F.lit(float(speed_weight)), F.lit(int(top_n)), risk_penalty)


def recommend_for_selection(
    prepared: DataFrame,
    totals: DataFrame,
    product_name: str,
    region: str | None = None,
    ship_mode: str | None = None,
    speed_weight: float = 0.7,
    top_n: int = 5,
) -> DataFrame:
    """Recommendations for one product, optionally narrowed to a region and a ship mode.

    An absent or empty filter is not applied, and the output shows that
    dimension's most frequent value instead. The filters are applied to the
    prepared lines and to the prediction totals before any aggregation.
    """
    keys = ["product_name"]
    cond = F.col("product_name") == F.lit(product_name)
    if region:
        keys.append("region")
        cond = cond & (F.col("region") == F.lit(region))
    if ship_mode:
        keys.append("ship_mode")
        cond = cond & (F.col("ship_mode") == F.lit(ship_mode))
    return recommend(prepared.where(cond), totals.where(cond), keys, speed_weight, top_n)
