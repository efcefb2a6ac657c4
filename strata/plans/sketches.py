"""Approximate reports that stay cheap and bounded in memory on very large facts.

* Distinct customers per month use mergeable HyperLogLog sketches (``hll_sketch_agg``).
* Quantiles of line amounts use ``percentile_approx`` (a mergeable quantile summary).
* Heavy-hitter products come from a frequent-items sketch (``approx_top_k``); only the
  few candidates it keeps, a number set by the threshold, are then counted exactly.* Customers gained, kept and lost between quarters come from theta sketches, which can be
  intersected: one pass over the lines, one sketch per quarter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import build_star
from strata.plans.oracle import with_steps
from strata.plans.silver import silver_sales

# HyperLogLog precision (log2 of the register count): relative standard error near 0.8%.
HLL_LG_K = 14
# Relative accuracy parameter of percentile_approx: rank error at most lines / 10000.
QUANTILE_ACCURACY = 10000
# Theta sketch size (log2): exact up to 16,384 customers a quarter, then a standard error below 0.8%.
THETA_LG_K = 14


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers and exact line count per order month."""
    fact = build_star(spark, root).fact(product_keys=False)
    rows = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return (rows.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).alias("approx_customers")))


def approx_sales_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product category."""
    fact = build_star(spark, root).fact(["category_name"], product_keys=False, customer_keys=False)
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (fact.where(F.col("sales_amount").isNotNull()).groupBy("category_name")
           .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q")))
    return agg.select("category_name", "lines", *[F.col("__q")[i].cast("long").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Values of ``column`` holding at least ``threshold`` of all rows, with exact counts and shares."""
    # Ten times as many values as can pass, from a summary ten times larger still.
    k = math.ceil(10 / threshold)
    top, total = df.agg(F.expr(f"approx_top_k(`{column}`, {k}, {10 * k})"), F.count(F.lit(1))).first()
    known = [r[0] for r in top or [] if r[0] is not None]
    candidates = df.sparkSession.createDataFrame([(v,) for v in known], df.select(column).schema)
    exact = (df.join(F.broadcast(candidates), column, "left_semi")
             .groupBy(column).agg(F.count(F.lit(1)).alias("approx_lines")))
    return (exact.where(F.col("approx_lines") >= F.lit(threshold * total))
            .select(column, F.col("approx_lines").cast("long"),
                    (F.col("approx_lines") / F.lit(float(max(total, 1)))).alias("share")))


def approx_top_products(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``threshold`` of all cleaned sales lines."""
    return heavy_hitters(silver_sales(spark, root), "sls_prd_key", threshold)


def customer_base_changes_from(sales: DataFrame) -> DataFrame:
    """Customers active per quarter, and how many were gained, kept and lost against the quarter before."""
    active = sales.where("sls_order_dt is not null and sls_cust_id is not null")
    quarters = active.groupBy(F.trunc("sls_order_dt", "quarter").alias("order_quarter")).agg(
        F.theta_sketch_agg("sls_cust_id", F.lit(THETA_LG_K)).alias("now"))
    before = quarters.select(F.add_months("order_quarter", 3).alias("order_quarter"), F.col("now").alias("before"))

    def size(sketch) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    kept = F.theta_intersection("now", "before")
    counted = quarters.join(before, "order_quarter", "left").select(
        "order_quarter", size("now").alias("active"), size(kept).alias("kept"), size("before").alias("before"))
    return counted.select("order_quarter", "active", F.greatest(F.col("active") - F.col("kept"), F.lit(0)).alias("gained"),
                          "kept", F.greatest(F.col("before") - F.col("kept"), F.lit(0)).alias("lost"))


def customer_base_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, customers active, gained, kept and lost against the quarter before."""
    return customer_base_changes_from(silver_sales(spark, root))


CUSTOMER_BASE_CHANGES_SQL = with_steps("""
WITH active AS (
  SELECT DISTINCT date_trunc('quarter', sls_order_dt)::DATE AS q, sls_cust_id AS c
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
), kept AS (
  SELECT a.q, count(*) AS n FROM active a JOIN active b ON a.c = b.c AND b.q = (a.q - INTERVAL 3 MONTH)::DATE GROUP BY a.q
), sizes AS (SELECT q, count(*) AS n FROM active GROUP BY q)
SELECT s.q AS order_quarter, s.n AS active, s.n - coalesce(k.n, 0) AS gained, coalesce(k.n, 0) AS kept,
       coalesce(b.n, 0) - coalesce(k.n, 0) AS lost
FROM sizes s LEFT JOIN kept k ON k.q = s.q LEFT JOIN sizes b ON b.q = (s.q - INTERVAL 3 MONTH)::DATE
""", "silver_sales")
