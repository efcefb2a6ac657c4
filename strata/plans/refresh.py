"""The daily run: delivered files through bronze, silver and gold, published together.

Every run builds a release folder with all layers and records its number last. Readers
take the newest recorded release, so a fact never meets dimensions of another run, and
a stop at any point leaves the previous release in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import increments, loads, silver
from strata.sources import deliveries, schemas
from strata.sources.tables import next_version, read_sources, read_table, record_version


def refresh_from_deliveries(spark: SparkSession, root: str, releases: str) -> str:
    """Build and record the next release below ``releases``; returns its warehouse folder."""
    version, warehouse = next_version(spark, releases)
    parsed = deliveries.parse_deliveries(increments.read_extract_lines(spark, root))
    sales = schemas.bronze_name("sales_details")
    landed = loads.publish({
        sales: lambda: increments.incremental_sales_load(spark, root),
        "rejected_lines": lambda: deliveries.to_report(parsed).where("NOT accepted"),
    }, warehouse, "bronze")
    tables = silver.silver_tables(read_sources(spark, root)) | {"cust_info": increments.upsert_customers(spark, root)}
    if landed[0][1] == "ok":
        tables["sales_details"] = silver.clean_sales(read_table(spark, loads.table_path(warehouse, "bronze", sales)))
    cleaned = loads.publish({schemas.bronze_name(s): (lambda df=df: df) for s, df in tables.items()}, warehouse, "silver")
    status = landed + cleaned + loads.run_gold(spark, warehouse, upstream=landed + cleaned)
    failed = [f"{name}: {error}" for name, state, _, error in status if state != "ok"]
    if failed:
        raise RuntimeError("the release is not complete; " + "; ".join(failed))
    record_version(spark, releases, version)
    return warehouse


def daily_delivery_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact after taking every delivered customer and sales file through all layers."""
    warehouse = refresh_from_deliveries(spark, root, increments.state_for(spark, "daily_refresh", root))
    return read_table(spark, loads.table_path(warehouse, "gold", "fact_sales"))
