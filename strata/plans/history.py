"""Product version history: rebuilt validity ranges and point-in-time lookups.

Raw end dates are unreliable (many close before they open), so each version's range is
rebuilt from the start of the next version of the same product. Versions are numbered in
one global order, so "the next version" is the row at the next position: an equi-join on a
unique position instead of a window over each product, which would put all versions of a
very large product into one task. Sales can then be
resolved to the version valid on their order date instead of the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import dense_key
from strata.operators.lookup import range_lookup
from strata.plans import silver
from strata.sources.tables import read_sources


def _positioned_versions(products: DataFrame) -> DataFrame:
    """Kept versions with a global position and their product's first and last positions.

    Positions number all versions 1..N in (product number, start, id) order without a
    single-task window, so a product's versions occupy consecutive positions. First and
    last positions come from a hash aggregate per product (partial, then final), so a
    product with very many versions is never gathered into one task.
    """
    kept = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    order = [F.col("prd_key").asc(), F.col("prd_start_dt").asc(), F.col("prd_id").asc()]
    numbered = dense_key(kept.select("prd_id", "prd_key", "prd_start_dt", "prd_cost"), "__pos", order).df
    bounds = numbered.groupBy("prd_key").agg(F.min("__pos").alias("__first"), F.max("__pos").alias("__last"))
    return numbered.join(bounds, "prd_key")


def _neighbour(positioned: DataFrame, step: int, columns) -> DataFrame:
    """Attach ``columns`` of the row ``step`` positions away (an equi-join on a unique key)."""
    other = positioned.select((F.col("__pos") - step).alias("__pos"),
                              *[F.col(c).alias(f"__n_{c}") for c in columns])
    return positioned.join(other, "__pos", "left")


def version_history_from(products: DataFrame) -> DataFrame:
    """Versions per product number with ``valid_from``, ``valid_to``, number and current flag.

    Versions are ordered by start date then id; a version is valid until the day before
    the next one starts, the last one without end. Two versions starting on one day give
    the earlier id an empty range.
    """
    positioned = _positioned_versions(products)
    with_next = _neighbour(positioned, 1, ["prd_start_dt"])
    is_last = F.col("__pos") == F.col("__last")
    return with_next.select(
        "prd_id", F.col("prd_key").alias("product_number"),
        (F.col("__pos") - F.col("__first") + 1).cast("int").alias("version_no"),
        F.col("prd_start_dt").alias("valid_from"),
        F.when(~is_last, F.date_sub(F.col("__n_prd_start_dt"), 1)).alias("valid_to"),
        is_last.alias("is_current"),
        "prd_cost",
    )


def product_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version with rebuilt validity dates, version number and current flag."""
    return version_history_from(silver.silver_products(spark, root))


def cost_changes_from(products: DataFrame) -> DataFrame:
    """Cost change of each version against the version before it of the same product."""
    positioned = _positioned_versions(products)
    with_prev = _neighbour(positioned, -1, ["prd_cost"]).where(F.col("__pos") > F.col("__first"))
    change = (F.col("prd_cost") - F.col("__n_prd_cost")).cast("int")
    return with_prev.select(
        "prd_id", F.col("prd_key").alias("product_number"), "prd_start_dt",
        F.col("__n_prd_cost").alias("prev_cost"), "prd_cost", change.alias("change"),
        F.when(F.col("__n_prd_cost") != 0, change.cast("double") / F.col("__n_prd_cost").cast("double"))
        .alias("pct_change"))


def product_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cost change of each product version against its predecessor."""
    return cost_changes_from(silver.silver_products(spark, root))


def point_in_time_from(sales: DataFrame, history: DataFrame, history_rows: int | None = None) -> DataFrame:
    """Each sales line with the product version valid on its order date, and the margin at its cost."""
    resolved = range_lookup(sales, history, "sls_prd_key", "product_number", "sls_order_dt",
                            "valid_from", "valid_to", ["prd_id", "prd_cost"], right_rows=history_rows)
    margin = F.col("sls_sales") - F.col("prd_cost").cast("long") * F.col("sls_quantity").cast("long")
    return resolved.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id",
                           F.col("prd_cost").alias("unit_cost"), margin.alias("margin"))


def fact_sales_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines resolved to the product version valid on the order date."""
    src = read_sources(spark, root, ["sales_details", "prd_info"])
    history = version_history_from(silver.clean_products(src["prd_info"]))
    return point_in_time_from(silver.clean_sales(src["sales_details"]), history, history.count())
