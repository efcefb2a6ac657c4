"""Checks that explain or question revenue: month-by-month reconciliation and outlying lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import rules
from strata.plans import increments, silver
from strata.plans.gold import customer_attributes, product_attributes
from strata.sources.tables import read_sources


def _matches(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with several dimension rows and their number; every other line stays single."""
    return (dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{key}"))
            .agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How source amounts become gold revenue per order month: repairs, old versions, repeated matches.

    ``source_amount + repair_effect + product_effect + customer_effect = gold_amount`` holds
    in every month. ``superseded_amount`` is the part of the cleaned amount in lines that a
    later version replaces.
    """
    sources = read_sources(spark, root)
    tables = silver.silver_tables(sources)
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    raw = sources["sales_details"]
    source = raw.groupBy(F.trunc(rules.compact_date("sls_order_dt"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("source_lines"), F.sum("sls_sales").alias("source_amount"))

    products = _matches(product_attributes(tables["prd_info"], tables["px_cat_g1v2"]), "product_number", "__p")
    customers = _matches(customer_attributes(tables["cust_info"], tables["cust_az12"], tables["loc_a101"]),
                         "customer_id", "__c")
    p, c, amount = F.coalesce("__p", F.lit(1)), F.coalesce("__c", F.lit(1)), F.col("sls_sales")
    lines = (tables["sales_details"].join(products, F.col("sls_prd_key") == F.col("__product_number"), "left")
             .join(customers, F.col("sls_cust_id") == F.col("__customer_id"), "left"))
    gold = lines.groupBy(month).agg(
        F.sum(p * c).alias("gold_lines"), F.sum(amount).alias("silver_amount"),
        F.sum(amount * p * c).alias("gold_amount"), F.sum(amount * (p - 1)).alias("product_effect"))
    latest = silver.clean_sales(increments.merge_sales_lines(raw)).groupBy(month).agg(F.sum(amount).alias("latest_amount"))

    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [source, gold, latest])
    totals = parts.groupBy("order_month").agg(
        *[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in parts.columns if x != "order_month"])
    return totals.select(
        "order_month", "source_lines", "gold_lines", "source_amount", "silver_amount", "gold_amount",
        (F.col("silver_amount") - F.col("source_amount")).alias("repair_effect"),
        (F.col("silver_amount") - F.col("latest_amount")).alias("superseded_amount"),
        "product_effect",
        (F.col("gold_amount") - F.col("silver_amount") - F.col("product_effect")).alias("customer_effect"))


def _reaching(counts: DataFrame, key: str, value: str, rank) -> DataFrame:
    """Per key, the ``value`` in whose count the row number ``rank`` falls, and the rows ``before`` it."""
    up_to = F.sum("n").over(Window.partitionBy(key).orderBy(value))
    return counts.withColumn("before", up_to - F.col("n")).withColumn("rank", rank).where(
        (F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n")))


def lower_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median``, the lower of two middle values, of positive whole numbers.

    Equal values are counted before they move. The block of 65,536 numbers that holds the
    median is found first, then the median within it, so that no task sorts the rows of a
    frequent key.
    """
    counts = rows.where(F.col(value) > 0).groupBy(key, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.shiftright("value", 16))
    blocks = counts.groupBy(key, "block").agg(F.sum("n").alias("n"))
    middle = F.floor((F.sum("n").over(Window.partitionBy(key)) + 1) / 2)
    block = _reaching(blocks, key, "block", middle).select(key, "block", (F.col("rank") - F.col("before")).alias("inner"))
    return _reaching(counts.join(block, [key, "block"]), key, "value", F.col("inner")).select(
        key, F.col("value").alias("median"))


def implausible_sales_lines(spark: SparkSession, root: str, factor: int = 100) -> DataFrame:
    """Sales lines whose amount is more than ``factor`` times the median amount of their product."""
    sales = silver.silver_sales(spark, root)
    typical = lower_median(sales, "sls_prd_key", "sls_sales").withColumnRenamed("median", "typical_amount")
    return (sales.join(typical, "sls_prd_key").where(F.col("sls_sales") > F.col("typical_amount") * factor)
            .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_price",
                    "sls_sales", "typical_amount",
                    (F.col("sls_sales").cast("double") / F.col("typical_amount")).alias("ratio")))
