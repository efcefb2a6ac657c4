"""Streaming jobs over the sales extract of a source folder, restartable from checkpoints.

Each job keeps its sink and checkpoint below the session's checkpoint folder, keyed by
the source folder, so running a job again resumes from its checkpoint and returns the
same final table instead of reprocessing or duplicating rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from strata.plans import silver
from strata.plans.gold import product_attributes
from strata.session import work_dir
from strata.sources.tables import read_source
from strata.streaming import first_lines, paired, sales


def _paths(spark: SparkSession, name: str, root: str, source: str = "sales_details") -> tuple[str, str, str]:
    base = work_dir(spark, f"streams/{name}/{hashlib.sha1(root.encode()).hexdigest()[:12]}")
    return f"{root.rstrip('/')}/{source}*.parquet", f"{base}/table", f"{base}/checkpoint"


def stream_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines streamed through the silver cleaning into an append-only table."""
    source, table, checkpoint = _paths(spark, "sales_ingest", root)
    sales.ingest_sales_stream(spark, source, table, checkpoint)
    return spark.read.parquet(table)


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines and revenue of cleaned sales lines, maintained by a streaming aggregate."""
    source, table, checkpoint = _paths(spark, "monthly_revenue", root)
    sales.monthly_revenue_stream(spark, source, table, checkpoint)
    return spark.read.parquet(table)


def stream_windowed_revenue_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per extraction day from a stream with a three-day watermark for late lines."""
    source, table, checkpoint = _paths(spark, "windowed_revenue", root)
    sales.windowed_revenue_stream(spark, source, table, checkpoint)
    return spark.read.parquet(table)


def sales_by_category_month_stream(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category and order month from a stream joined to the product dimension."""
    source, table, checkpoint = _paths(spark, "category_month", root)
    products = product_attributes(silver.silver_products(spark, root), read_source(spark, root, "px_cat_g1v2"))
    sales.category_revenue_stream(spark, source, products, table, checkpoint)
    return spark.read.parquet(table)


def stream_first_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line once as it streams in; copies sent again within 30 days are ignored."""
    source, table, checkpoint = _paths(spark, "first_lines", root)
    first_lines.first_lines_stream(spark, source, table, checkpoint)
    return first_lines.read_first_lines(spark, table)


def stream_sales_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sales lines with the customer lines delivered within three days of them, as both arrive."""
    source, table, checkpoint = _paths(spark, "sales_with_customers", root, "extract_lines")
    paired.pair_stream(spark, source, table, checkpoint)
    return paired.read_pairs(spark, source, table)
