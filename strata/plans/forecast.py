"""Monthly revenue forecast per product category.

Monthly revenue per category is fitted with a least-squares linear trend over month
index (Spark's ``regr_slope`` / ``regr_intercept`` aggregates, one pass, no per-group
Python), and the trend is extended ``horizon`` months past the last month with sales.
Months without sales inside a category's history count as zero revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import build_star
from strata.plans.reports import by_product_attributes


def monthly_category_revenue(star) -> DataFrame:
    """Revenue per (category, month of order), combined per product number before products are looked up."""
    per_number = by_product_attributes(star, ["category_name"], F.trunc("sls_order_dt", "month").alias("order_month"))
    return (per_number.where(F.col("order_month").isNotNull()).groupBy("category_name", "order_month")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))


def trend_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecasts for the ``horizon`` months after the last month in ``monthly``."""
    idx = (F.year("order_month") * 12 + F.month("order_month") - 1).cast("double")
    indexed = monthly.withColumn("__t", idx)
    last = int(indexed.agg(F.max("__t")).first()[0] or 0)
    # From a category's own first month on, months without sales count as zero revenue.
    starts = indexed.groupBy("category_name").agg(F.min("__t").cast("int").alias("__first"))
    grid = starts.select("category_name", F.explode(F.sequence("__first", F.lit(last))).alias("__ti"))
    full = (grid.join(indexed.select("category_name", F.col("__t").cast("int").alias("__ti"), "revenue"),
                      ["category_name", "__ti"], "left")
            .select("category_name", F.col("__ti").cast("double").alias("__t"),
                    F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")))
    fit = full.groupBy("category_name").agg(
        F.regr_slope("revenue", "__t").alias("slope"),
        F.regr_intercept("revenue", "__t").alias("intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg("revenue").alias("__mean"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = fit.select("category_name", "slope", "intercept", "history_months", "__mean", steps)
    t = F.lit(float(last)) + F.col("step")
    value = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("__mean"))
    month = F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))
    return out.select("category_name", month.alias("forecast_month"), F.col("step").cast("int").alias("months_ahead"),
                      F.round(F.greatest(value, F.lit(0.0))).cast("long").alias("revenue_forecast"),
                      F.coalesce("slope", F.lit(0.0)).alias("monthly_trend"),
                      F.col("history_months").cast("long"))


def monthly_revenue_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Revenue forecast per product category for the next ``horizon`` months."""
    return trend_forecast(monthly_category_revenue(build_star(spark, root)), horizon)
