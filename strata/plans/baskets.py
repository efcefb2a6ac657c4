"""Market-basket report: products bought together in the same order.

Pairs are formed only among products that can still reach the support threshold: a
product in fewer than ``min_orders`` orders cannot be in a frequent pair (the Apriori
property), so it is dropped before pairing. Orders are first reduced to their distinct
products, so repeated lines never inflate counts. Large orders are split into blocks of
products so that pairing one huge order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.staging import Staging
from strata.plans.gold import build_star


def pairs_from(order_products: DataFrame, min_orders: int = 2, block: int = 256) -> DataFrame:
    """Unordered product pairs (a < b) contained together in at least ``min_orders`` orders.

    ``order_products`` has columns ``order_number`` and ``product_key``. An order with more
    than ``block`` distinct products is split into hash blocks of its products, and each
    pair of blocks is joined under its own key (order, block i, block j), so no task pairs
    more than ``block`` x ``block`` products of one order however large the order is.
    Orders up to ``block`` products form a single block and are not replicated.
    """
    # Counts, support and pairs all start from the distinct products of an order: build them once.
    contents = Staging(order_products.sparkSession).keep(
        order_products.where(F.col("order_number").isNotNull()).select("order_number", "product_key").distinct())
    all_orders = contents.select("order_number").distinct().count()
    baskets = contents.where(F.col("product_key").isNotNull())
    frequent = (baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") >= min_orders).select("product_key"))
    kept = baskets.join(frequent, "product_key", "left_semi")
    sizes = kept.groupBy("order_number").agg(F.count(F.lit(1)).alias("__d"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("__d") / F.lit(block))).cast("int")
    placed = (kept.join(sizes.where(F.col("__d") >= 2), "order_number")
              .withColumn("__blocks", blocks)
              .withColumn("__blk", F.pmod(F.xxhash64("product_key"), F.col("__blocks")).cast("int")))
    a = placed.select("order_number", F.col("product_key").alias("__a"), F.col("__blk").alias("__i"),
                      F.explode(F.sequence(F.col("__blk"), F.col("__blocks") - 1)).alias("__j"))
    b = placed.select("order_number", F.col("product_key").alias("__b"), F.col("__blk").alias("__j"),
                      F.explode(F.sequence(F.lit(0), F.col("__blk"))).alias("__i"))
    joined = a.join(b, ["order_number", "__i", "__j"]).where((F.col("__i") < F.col("__j")) | (F.col("__a") < F.col("__b")))
    pairs = (joined.select(F.least("__a", "__b").alias("product_a"), F.greatest("__a", "__b").alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return pairs.select("product_a", "product_b", F.col("orders").cast("long"),
                        (F.col("orders") / F.lit(float(max(all_orders, 1)))).cast("double").alias("support"))


def product_pairs_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought in the same order, with order counts and support."""
    fact = build_star(spark, root).fact(customer_keys=False)
    return pairs_from(fact.select("order_number", "product_key"), min_orders)
