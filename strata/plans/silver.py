"""Silver layer: one cleaner per source, each a ``DataFrame -> DataFrame`` transform.

Cleaners that only rewrite columns (products, sales, demographics, locations) are a
single projection with no shuffle. Customers need one shuffle on ``cst_id`` to keep the
newest row per id. Rules that read another rule's output (the price reads the repaired
amount) are put in a later projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators.dedup import drop_null_keys, latest_per_key
from strata.sources.tables import read_source

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Columns after the creation date that break ties between versions of one customer.
CUSTOMER_TIE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_version_order(extra=()):
    """Newest creation date first (NULL dates last), then the raw text columns ascending."""
    return ([F.col("cst_create_date").desc_nulls_last(), *extra]
            + [F.col(c).asc_nulls_last() for c in CUSTOMER_TIE_COLUMNS])


def decode_customer_columns(df: DataFrame) -> DataFrame:
    """Decode gender and marital status and tidy the two name columns of CRM customers."""
    return df.withColumns({
        "cst_firstname": rules.clean_name("cst_firstname"),
        "cst_lastname": rules.clean_name("cst_lastname"),
        "cst_marital_status": rules.decode_prefix("cst_marital_status", rules.CRM_MARITAL_PREFIXES),
        "cst_gndr": rules.decode_prefix("cst_gndr", rules.CRM_GENDER_PREFIXES),
    })


def clean_customers(df: DataFrame) -> DataFrame:
    """CRM customers: drop rows without id, keep the newest row per id, decode codes and names."""
    kept = latest_per_key(drop_null_keys(df, ["cst_id"]), ["cst_id"], customer_version_order())
    out = decode_customer_columns(kept)
    return out.select(F.col("cst_id").cast("long"), "cst_key", "cst_firstname", "cst_lastname",
                      "cst_marital_status", "cst_gndr", "cst_create_date")


def clean_products(df: DataFrame) -> DataFrame:
    """CRM product versions: split the key, default cost, decode line, flag the date range."""
    return df.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        rules.key_segment("prd_key", 1, 5, replace=("-", "_")).alias("cat_id"),
        rules.key_segment("prd_key", 7).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost").cast("int"), F.lit(0)).alias("prd_cost"),
        rules.decode("prd_line", rules.PRODUCT_LINES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
        rules.in_order("prd_start_dt", "prd_end_dt").alias("is_valid_dates"),
        rules.is_open("prd_end_dt").alias("active_flag"),
    )


def clean_sales(df: DataFrame) -> DataFrame:
    """CRM sales lines: repair amount then price, parse the three dates, flag their order."""
    amount = rules.repair_amount("sls_sales", "sls_quantity", "sls_price")
    staged = df.select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        rules.compact_date("sls_order_dt").alias("sls_order_dt"),
        rules.compact_date("sls_ship_dt").alias("sls_ship_dt"),
        rules.compact_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        F.col("sls_price").alias("__raw_price"),
        "sls_extract_ts",
    )
    return staged.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity",
        rules.repair_price("sls_sales", "sls_quantity", "__raw_price").alias("sls_price"),
        rules.in_order("sls_order_dt", "sls_ship_dt", "sls_due_dt").alias("is_valid_date_sequence"),
        "sls_extract_ts",
    )


def clean_demographics(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: strip the NAS prefix, decode gender, flag and null out bad birth dates."""
    return df.select(
        rules.strip_prefix("CID", "NAS").alias("CID"),
        rules.only_before("BDATE", as_of).alias("BDATE"),
        rules.decode("GEN", rules.ERP_GENDER_SYNONYMS).alias("GEN"),
        rules.plausible_age("BDATE", as_of).alias("is_valid_BDATE"),
    )


def clean_locations(df: DataFrame) -> DataFrame:
    """ERP locations: remove dashes from ids and standardise country names."""
    return df.select(
        rules.strip_chars("CID", "-").alias("CID"),
        rules.decode("CNTRY", rules.COUNTRY_SYNONYMS, keep_unmapped=True).alias("CNTRY"),
    )


def silver_tables(sources: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables from the raw sources, keyed by source name."""
    return {
        "cust_info": clean_customers(sources["cust_info"]),
        "prd_info": clean_products(sources["prd_info"]),
        "sales_details": clean_sales(sources["sales_details"]),
        "cust_az12": clean_demographics(sources["cust_az12"], as_of),
        "loc_a101": clean_locations(sources["loc_a101"]),
        "px_cat_g1v2": sources["px_cat_g1v2"],
    }


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM customers, one row per customer id."""
    return clean_customers(read_source(spark, root, "cust_info"))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM product versions, every version kept."""
    return clean_products(read_source(spark, root, "prd_info"))


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM sales lines, every line kept."""
    return clean_sales(read_source(spark, root, "sales_details"))


def silver_demographics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP demographics, one row per input row."""
    return clean_demographics(read_source(spark, root, "cust_az12"), as_of)


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP locations, one row per input row."""
    return clean_locations(read_source(spark, root, "loc_a101"))
