"""Declared schemas of the six CRM and ERP source extracts.

Sources are always read with these schemas rather than inferred ones: inference costs
an extra pass over every file and silently changes types when a column is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUST_INFO = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])

PRD_INFO = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.DateType()),
    T.StructField("prd_end_dt", T.DateType()),
])

# Sales lines as delivered in CSV files; the landed table adds the extraction time.
SALES_DELIVERED = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])

SALES_DETAILS = T.StructType(SALES_DELIVERED.fields + [
    T.StructField("sls_extract_ts", T.TimestampNTZType()),
])

CUST_AZ12 = T.StructType([
    T.StructField("CID", T.StringType()),
    T.StructField("BDATE", T.DateType()),
    T.StructField("GEN", T.StringType()),
])

LOC_A101 = T.StructType([
    T.StructField("CID", T.StringType()),
    T.StructField("CNTRY", T.StringType()),
])

PX_CAT_G1V2 = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("CAT", T.StringType()),
    T.StructField("SUBCAT", T.StringType()),
    T.StructField("MAINTENANCE", T.StringType()),
])

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Source name -> (source system, declared schema).
SOURCES = {
    "cust_info": ("crm", CUST_INFO),
    "prd_info": ("crm", PRD_INFO),
    "sales_details": ("crm", SALES_DETAILS),
    "cust_az12": ("erp", CUST_AZ12),
    "loc_a101": ("erp", LOC_A101),
    "px_cat_g1v2": ("erp", PX_CAT_G1V2),
}


def bronze_name(source: str) -> str:
    """The bronze (and silver) table name of a source, e.g. ``source_crm_cust_info``."""
    system, _ = SOURCES[source]
    return f"source_{system}_{source}"
