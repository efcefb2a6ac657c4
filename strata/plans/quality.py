"""Data-quality jobs: table profiles, the gold quality report, source scorecards and audits.

Each audit explains one cleansing or conforming step in numbers, so a user can see what
the silver and gold layers did to every extract. All of them are aggregations; joins are
made against pre-aggregated, per-key tables so that hot keys are combined before any
shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import profile
from strata.operators.staging import Staging
from strata.plans import silver
from strata.plans.gold import build_star
from strata.sources.schemas import SOURCES
from strata.sources.tables import read_source, read_sources


# --- generic profiles, shown on one source table each --------------------------------

def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, min and max per numeric or text column of the sales lines."""
    return profile.summary_stats(read_source(spark, root, "sales_details"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, NULL and distinct counts and statistics per column of the sales lines."""
    return profile.table_profile(read_source(spark, root, "sales_details"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of the ERP demographics, as one row."""
    return profile.null_counts(read_source(spark, root, "cust_az12"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """CRM customer ids that occur in more than one row, with their counts."""
    return profile.duplicate_keys(read_source(spark, root, "cust_info"), ["cst_id"])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The sales lines with whole-row repeats removed."""
    return profile.distinct_rows(read_source(spark, root, "sales_details"))


def distinct_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct ERP location rows in a fixed order, for inspection."""
    return profile.distinct_sample(read_source(spark, root, "loc_a101"), n)


def snake_case_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ERP category table with its column names conformed to lower snake case."""
    return profile.snake_case_columns(read_source(spark, root, "px_cat_g1v2"))


def load_metadata_stamp(spark: SparkSession, root: str, load_date: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers stamped with a ``dwh_load_date`` column."""
    return profile.stamp_load_date(silver.silver_customers(spark, root), load_date)


# --- gold report -----------------------------------------------------------------------

GOLD_KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "fact_sales": "order_number"}


def quality_report(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per (table, column): type, counts, statistics and duplicate key values of the key column."""
    parts = [profile.quality_profile(df, keys.get(name)).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def gold_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the three gold tables, with duplicate counts of each table's key."""
    star = build_star(spark, root)
    # The fact is built once, since the profile and the search for repeated keys both read all of it.
    tables = {"dim_customer": star.dim_customer, "dim_product": star.dim_product,
              "fact_sales": Staging(spark).keep(star.fact())}
    return quality_report(tables, GOLD_KEYS)


# --- raw-source scorecard --------------------------------------------------------------

def scorecard_row(name: str, df: DataFrame) -> DataFrame:
    """One quality row for a raw table keyed on its first column, from one chain of aggregates.

    Whole-row groups (with their repeat counts) are grouped again by key, and a final
    aggregate over the keys gives rows, distinct rows, NULL keys, duplicated key values and
    blank text cells. Each step combines rows inside every task before its shuffle.
    """
    key = df.columns[0]
    text = [f.name for f in df.schema.fields if profile.is_text(f.dataType)]
    blanks = reduce(lambda a, b: a + b,
                    [F.when(F.col(c).isNotNull() & (F.trim(F.col(c)) == ""), 1).otherwise(0) for c in text], F.lit(0))
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = groups.groupBy(key).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct"),
                                      F.sum(blanks * F.col("__n")).alias("__blank"))
    zero = F.lit(0).cast("long")
    return per_key.agg(
        F.coalesce(F.sum("__rows"), zero).alias("rows"),
        F.coalesce(F.sum("__rows") - F.sum("__distinct"), zero).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__rows"))), zero).alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("__rows") > 1), 1)).alias("duplicate_key_values"),
        F.coalesce(F.sum("__blank"), zero).alias("blank_text_cells"),
    ).select(F.lit(name).alias("table_name"), *[F.col(c).cast("long") for c in
                                                ("rows", "repeated_rows", "null_keys", "duplicate_key_values",
                                                 "blank_text_cells")])


def source_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw source: rows, exact repeats, NULL keys, duplicated keys, blank text cells."""
    sources = read_sources(spark, root)
    return reduce(DataFrame.unionByName, [scorecard_row(n, sources[n]) for n in SOURCES])


# --- gates and audits --------------------------------------------------------------------

def key_duplicates(check: str, df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` in two or more rows, labelled with ``check``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key_value"), "occurrences"))


def natural_key_gate_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys that would multiply rows in the star's lookups; empty means the gate passes."""
    checks = [
        key_duplicates("customer_id", tables["cust_info"], "cst_id"),
        key_duplicates("demographics_cid", tables["cust_az12"], "CID"),
        key_duplicates("location_cid", tables["loc_a101"], "CID"),
        key_duplicates("open_product_number", tables["prd_info"].where(F.col("prd_end_dt").isNull()), "prd_key"),
        key_duplicates("category_id", tables["px_cat_g1v2"], "ID"),
    ]
    return reduce(DataFrame.unionByName, checks)


def natural_key_gate(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate natural keys in the silver tables that the star's lookups would multiply."""
    return natural_key_gate_from(silver.silver_tables(read_sources(spark, root)))


def customer_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id with several raw rows: row counts, the kept creation date and whether it tied."""
    raw = read_source(spark, root, "cust_info").where(F.col("cst_id").isNotNull())
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_date = (distinct.groupBy("cst_id", "cst_create_date")
                .agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct")))
    per_id = per_date.groupBy("cst_id").agg(
        F.sum("__rows").cast("long").alias("raw_rows"),
        F.sum("__distinct").cast("long").alias("distinct_rows"),
        F.max("cst_create_date").alias("kept_create_date"),
        F.max_by("__distinct", "cst_create_date").alias("__at_max"))
    tied = F.when(F.col("kept_create_date").isNotNull(), F.col("__at_max") >= 2).otherwise(F.col("distinct_rows") >= 2)
    return (per_id.where(F.col("raw_rows") >= 2)
            .select("cst_id", "raw_rows", "distinct_rows", "kept_create_date", tied.alias("tied")))


def country_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw country spelling beside its standardised value and row count."""
    raw = read_source(spark, root, "loc_a101")
    counts = raw.groupBy(F.col("CNTRY").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    std = rules.decode("raw_country", rules.COUNTRY_SYNONYMS, keep_unmapped=True)
    return counts.select("raw_country", std.alias("standardized"), F.col("rows").cast("long"))


def gender_source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers counted by CRM gender against ERP gender, with the gender the dimension resolves."""
    customers = silver.silver_customers(spark, root)
    demo = silver.silver_demographics(spark, root)
    pairs = customers.join(demo, customers["cst_key"] == demo["CID"], "left").select(
        F.col("cst_gndr").alias("crm_gender"), F.col("GEN").alias("erp_gender"))
    return (pairs.groupBy("crm_gender", "erp_gender").agg(F.count(F.lit(1)).alias("customers"))
            .select("crm_gender", "erp_gender", rules.first_known(["crm_gender", "erp_gender"]).alias("resolved"),
                    "customers"))


REPAIRS = ["amount_replaced", "amount_filled", "amount_nulled", "price_derived", "price_nulled",
           "order_date_unparsed", "ship_date_unparsed", "due_date_unparsed", "bad_date_sequence"]


def repair_flags(raw: DataFrame) -> DataFrame:
    """Raw sales lines with one boolean per cleansing repair, computed row for row."""
    new_amount = rules.repair_amount("sls_sales", "sls_quantity", "sls_price")
    new_price = rules.repair_price(new_amount, "sls_quantity", "sls_price")
    order, ship, due = (rules.compact_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    raw_amount, raw_price = F.col("sls_sales").cast("long"), F.col("sls_price")
    flags = {
        "amount_replaced": new_amount.isNotNull() & raw_amount.isNotNull() & (new_amount != raw_amount),
        "amount_filled": raw_amount.isNull() & new_amount.isNotNull(),
        "amount_nulled": raw_amount.isNotNull() & new_amount.isNull(),
        "price_derived": (raw_price.isNull() | (raw_price <= 0)) & new_price.isNotNull(),
        "price_nulled": new_price.isNull(),
        "order_date_unparsed": F.col("sls_order_dt").isNotNull() & order.isNull(),
        "ship_date_unparsed": F.col("sls_ship_dt").isNotNull() & ship.isNull(),
        "due_date_unparsed": F.col("sls_due_dt").isNotNull() & due.isNull(),
        "bad_date_sequence": ~rules.in_order(order, ship, due),
    }
    return raw.select(*[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])


def repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many sales lines each cleansing repair changed, and their share of all lines."""
    flags = repair_flags(read_source(spark, root, "sales_details"))
    agg = flags.agg(F.count(F.lit(1)).alias("__all"), *[F.count_if(F.col(r)).alias(r) for r in REPAIRS])
    rows = F.array(*[F.struct(F.lit(r).alias("repair"), F.col(r).cast("long").alias("lines")) for r in REPAIRS])
    out = agg.select(F.col("__all"), F.inline(rows))
    return (out.where(F.col("lines") > 0)
            .select("repair", "lines", (F.col("lines") / F.col("__all")).cast("double").alias("share")))


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose product or customer does not resolve in the star, by reason."""
    src = read_sources(spark, root, ["sales_details", "prd_info", "cust_info"])
    sales = silver.clean_sales(src["sales_details"])
    products = silver.clean_products(src["prd_info"])
    customers = silver.clean_customers(src["cust_info"])
    by_product = (sales.groupBy("sls_prd_key")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("revenue")))
    product_status = (products.where(F.col("prd_key").isNotNull()).groupBy("prd_key")
                      .agg(F.max(F.col("prd_end_dt").isNull()).alias("__has_open")))
    p = by_product.join(product_status, by_product["sls_prd_key"] == product_status["prd_key"], "left")
    p_reason = (F.when(F.col("sls_prd_key").isNull(), "null_key")
                .when(F.col("prd_key").isNull(), "unknown")
                .when(~F.col("__has_open"), "no_open_version"))
    by_customer = (sales.groupBy("sls_cust_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("revenue")))
    known = customers.select(F.col("cst_id")).distinct()
    c = by_customer.join(known, by_customer["sls_cust_id"] == known["cst_id"], "left")
    c_reason = (F.when(F.col("sls_cust_id").isNull(), "null_key")
                .when(F.col("cst_id").isNull(), "unknown"))
    parts = [
        p.select(F.lit("product").alias("key_kind"), p_reason.alias("reason"), "lines", "revenue"),
        c.select(F.lit("customer").alias("key_kind"), c_reason.alias("reason"), "lines", "revenue"),
    ]
    both = reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())
    return both.groupBy("key_kind", "reason").agg(F.sum("lines").cast("long").alias("lines"),
                                                  F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))


def category_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Category ids of products that the ERP category table does not list, with what they affect."""
    src = read_sources(spark, root, ["prd_info", "px_cat_g1v2", "sales_details"])
    products = silver.clean_products(src["prd_info"])
    listed = src["px_cat_g1v2"].select(F.col("ID").alias("cat_id")).distinct()
    gaps = products.where(F.col("cat_id").isNotNull()).join(listed, "cat_id", "left_anti")
    per_cat = gaps.groupBy("cat_id").agg(F.count(F.lit(1)).alias("product_versions"),
                                         F.countDistinct("prd_key").alias("products"))
    sales_per_key = (silver.clean_sales(src["sales_details"]).groupBy("sls_prd_key")
                     .agg(F.count(F.lit(1)).alias("__lines")))
    gap_keys = gaps.where(F.col("prd_key").isNotNull()).select("cat_id", "prd_key").distinct()
    sold = (gap_keys.join(sales_per_key, gap_keys["prd_key"] == sales_per_key["sls_prd_key"])
            .groupBy("cat_id").agg(F.sum("__lines").alias("sales_lines")))
    return (per_cat.join(sold, "cat_id", "left")
            .select("cat_id", F.col("product_versions").cast("long"), F.col("products").cast("long"),
                    F.coalesce(F.col("sales_lines"), F.lit(0)).cast("long").alias("sales_lines")))
