"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import UNKNOWN_FACTORY
from leadlane.operators.cleaning import assign_factory


def products_ordered_together(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how much more often than by chance, and where they are made.

    Orders with the same set of products are counted first, so pairs are made
    once per distinct set, however many orders repeat it and however many
    lines an order has. Lines without a product only count as orders.
    ``made_apart`` is null if a product's factory isn't known.
    """
    orders = current.where("product_name is not null").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_name")).alias("products")
    )
    baskets = orders.groupBy("products").agg(F.count("*").alias("orders"))
    sold = baskets.select("orders", F.explode("products").alias("product_name"))
    per_product = assign_factory(sold.groupBy("product_name").agg(F.sum("orders").alias("orders")), assignments)
    pairs = (
        baskets.select("orders", "products", F.posexplode("products").alias("place", "product_a"))
        .select("orders", "product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    for side in "ab":
        names = {"product_name": f"product_{side}", "factory": f"factory_{side}", "orders": f"orders_{side}"}
        pairs = pairs.join(per_product.withColumnsRenamed(names), f"product_{side}")
    known = (F.col("factory_a") != UNKNOWN_FACTORY) & (F.col("factory_b") != UNKNOWN_FACTORY)
    all_orders = current.agg(F.count_distinct("order_id")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "factory_a",
        "factory_b",
        F.when(known, F.col("factory_a") != F.col("factory_b")).alias("made_apart"),
        "orders_a",
        "orders_b",
        "orders_together",
        (F.col("orders_together") / F.col("orders_a") * all_orders / F.col("orders_b")).alias("lift"),
    )
