"""K-means clustering of shipping routes and the route panel tables.

The route summary has one row per distinct route key, so its size follows
the number of routes, not of order lines. MLlib's k-means runs over it
distributed; the best of several seeded starts is kept by training cost.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Partitions of the routes while k-means runs over them. The number can decide
# which starts are drawn, so it is the same at every size.
ROUTE_PARTITIONS = 8

ROUTE_FEATURES = (
    "lead_time_days_mean",
    "lead_time_days_std",
    "sales_mean",
    "units_mean",
    "gross_profit_mean",
    "profit_margin_mean",
    "order_count",
)


def _standardised(summary: DataFrame) -> DataFrame:
    filled = summary.withColumns({f"_x_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ROUTE_FEATURES})
    stats = filled.agg(
        *[F.avg(f"_x_{c}").alias(f"m_{c}") for c in ROUTE_FEATURES],
        *[F.stddev_pop(f"_x_{c}").alias(f"s_{c}") for c in ROUTE_FEATURES],
    )
    joined = filled.crossJoin(F.broadcast(stats))
    cols = {}
    for c in ROUTE_FEATURES:
        s = F.col(f"s_{c}")
        scale = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        cols[f"_x_{c}"] = (F.col(f"_x_{c}") - F.col(f"m_{c}")) / scale
    scaled = joined.withColumns(cols).drop(*[f"m_{c}" for c in ROUTE_FEATURES], *[f"s_{c}" for c in ROUTE_FEATURES])
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in ROUTE_FEATURES], outputCol="_features")
    return assembler.transform(scaled).drop(*[f"_x_{c}" for c in ROUTE_FEATURES])


def route_clusters(
    summary: DataFrame,
    n_clusters: int = 5,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    partitions: int = ROUTE_PARTITIONS,
) -> DataFrame:
    """The route summary with route_cluster, numbered by ascending mean lead time.

    Features are the seven route measures, nulls as 0, standardised over
    routes with the population std (1 where it is 0). k = min(n_clusters,
    routes); with one cluster every route is 0.
    """
    routes = summary.count()
    k = min(int(n_clusters), routes)
    if k <= 1:
        return summary.withColumn("route_cluster", F.lit(0).cast("int"))
    data = _standardised(summary).repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit(i: int):
            km = KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="_features", predictionCol="_label")
            model = km.fit(data)
            return model.summary.trainingCost, i, model

        # Starts are independent jobs over a small table; run them side by side.
        with ThreadPoolExecutor(max_workers=min(int(starts), 8)) as pool:
            fitted = list(pool.map(fit, range(int(starts))))
        best = min(fitted, key=lambda t: (t[0], t[1]))[2]
        labelled = best.transform(data).drop("_features")
        order = labelled.groupBy("_label").agg(F.avg("lead_time_days_mean").alias("_m"))
        renumber = order.withColumn(
            "route_cluster", (F.row_number().over(Window.orderBy("_m", "_label")) - 1).cast("int")
        ).drop("_m")
        out = labelled.join(F.broadcast(renumber), "_label").drop("_label")
        return out.select(*summary.columns, "route_cluster")
    finally:
        data.unpersist()


def cluster_focus(clusters: DataFrame, limit: int = 20) -> DataFrame:
    """Per product, its first routes by cluster, slowest first, then route key."""
    w = Window.partitionBy("product_name").orderBy(
        F.col("route_cluster").asc(),
        F.col("lead_time_days_mean").desc(),
        F.col("region").asc_nulls_first(),
        F.col("ship_mode").asc_nulls_first(),
        F.col("factory").asc_nulls_first(),
    )
    return clusters.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= int(limit)
    )


def route_cluster_profiles(clusters: DataFrame) -> DataFrame:
    """Per cluster: routes, orders and unweighted mean features in original units."""
    return clusters.groupBy("route_cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("routes"),
        F.sum("order_count").cast("bigint").alias("orders"),
        *[
            F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(
                "order_count_mean" if c == "order_count" else c
            )
            for c in ROUTE_FEATURES
        ],
    )
