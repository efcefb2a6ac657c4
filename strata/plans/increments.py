"""Incremental loads: delivered files, exactly-once appends and merges by key.

* Delivered CSV lines are parsed with a declared schema per file kind; rejected lines
  are kept with a reason (quarantine) and counted per file.
* New sales files are appended to the bronze sales table exactly once. Each file's rows
  go to their own partition folder, overwritten as a unit if a run is repeated, and a
  ledger of applied files is committed after the data. Readers see a file only once it
  is in the ledger, so a stop at any point followed by a rerun leaves the same table.
* Customer and sales-line merges keep, per key, the greatest row under a total order.
  Taking a maximum is associative, commutative and idempotent, so the result does not
  depend on how rows are batched, in what order batches arrive, or on repeats.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key, tie_break
from strata.plans import silver
from strata.session import work_dir
from strata.sources import deliveries, master_files
from strata.sources.schemas import EXTRACT_LINES, SALES_DETAILS
from strata.sources.tables import (commit_version, merge_buckets, read_buckets, read_current, read_source,
                                   read_with_schema, write_table)

LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("applied_at", T.TimestampType())])


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_with_schema(spark, f"{root.rstrip('/')}/extract_lines.parquet", EXTRACT_LINES)


def ingest_delivered_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the delivered files: kind, outcome, reason and typed values as JSON.

    Accepted sales and customer lines are written as typed bronze tables beside a table of
    the rejected lines, all below the job's state folder.
    """
    parsed = deliveries.parse_deliveries(read_extract_lines(spark, root))
    land_deliveries(parsed, state_for(spark, "delivered", root))
    return deliveries.to_report(parsed)


def land_deliveries(parsed: DataFrame, folder: str) -> None:
    """Write parsed lines below ``folder``: ``delivered_sales``, ``delivered_customers`` and ``rejected_lines``."""
    tables = {"delivered_sales": deliveries.accepted_sales(parsed),
              "delivered_customers": deliveries.accepted_customers(parsed),
              "rejected_lines": parsed.where("not accepted").select("file_name", "line_no", "kind", "reason")}
    for name, rows in tables.items():
        write_table(rows, f"{folder}/bronze/{name}")


def ingest_master_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of delivered product and ERP files: outcome, known columns and unknown ones beside them.

    Accepted lines are written as typed bronze tables, with unknown columns in a list, and
    rejected ones with their reason, all below the job's state folder.
    """
    lines = read_with_schema(spark, f"{root.rstrip('/')}/master_lines.parquet", EXTRACT_LINES)
    parsed = master_files.parse_master_lines(lines)
    folder = f"{state_for(spark, 'master_files', root)}/bronze"
    for table in master_files.TARGETS:
        write_table(master_files.typed_rows(parsed, table), f"{folder}/{table}")
    write_table(parsed.where("reason is not null").select("file_name", "line_no", "target_table", "reason"),
                f"{folder}/rejected_lines")
    accepted = F.col("reason").isNull()
    return parsed.select("file_name", "line_no", "target_table", accepted.alias("accepted"), "reason",
                         F.when(accepted, F.col("known")).alias("known_values"),
                         *[F.when(accepted, F.col(c)).alias(c) for c in ("extra_names", "extra_values")])


def quarantine_summary_from(parsed: DataFrame) -> DataFrame:
    """Lines per delivered file and outcome ('accepted' or the rejection reason)."""
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason"))
    return parsed.groupBy("file_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))


def delivery_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, how many lines were accepted or rejected, by reason."""
    return quarantine_summary_from(deliveries.parse_deliveries(read_extract_lines(spark, root)))


# --- exactly-once sales appends ----------------------------------------------------------

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def applied_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger of delivered files already applied (empty before the first run)."""
    ledger = f"{state_dir}/ledger"
    if _exists(spark, ledger):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def apply_sales_deliveries(spark: SparkSession, delivered: DataFrame, state_dir: str) -> list[str]:
    """Append the accepted lines of not-yet-applied sales files; return the files applied now.

    ``delivered`` holds accepted sales rows with their ``file_name``. Data is written per
    file with dynamic partition overwrite, then the ledger rows of those files are
    committed in one write; a file's rows count only once its ledger row exists.
    """
    done = applied_files(spark, state_dir).select("file_name")
    pending = delivered.join(done, "file_name", "left_anti")
    # The list of pending files has one entry per delivered file, not per line.
    names = sorted(r[0] for r in pending.select("file_name").distinct().collect())
    if not names:
        return []
    (pending.select(*SALES_DETAILS.fieldNames(), F.col("file_name").alias("delivery"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(f"{state_dir}/data"))
    ledger_rows = spark.createDataFrame([(n,) for n in names], "file_name string") \
        .withColumn("applied_at", F.current_timestamp())
    ledger_rows.write.mode("append").parquet(f"{state_dir}/ledger")
    return names


def appended_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sales rows of every file in the ledger; rows of unrecorded files are invisible."""
    done = applied_files(spark, state_dir).select(F.col("file_name").alias("delivery"))
    if not _exists(spark, f"{state_dir}/data"):
        return spark.createDataFrame([], SALES_DETAILS)
    schema = T.StructType(SALES_DETAILS.fields + [T.StructField("delivery", T.StringType())])
    data = spark.read.schema(schema).parquet(f"{state_dir}/data")
    return data.join(done, "delivery", "left_semi").select(*SALES_DETAILS.fieldNames())


def state_for(spark: SparkSession, name: str, root: str) -> str:
    """The folder in which a job over the sources under ``root`` keeps its tables."""
    return work_dir(spark, f"{name}/{hashlib.sha1(root.encode()).hexdigest()[:12]}")


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """The bronze sales table with every delivered sales file appended exactly once."""
    state = state_for(spark, "sales_deliveries", root)
    parsed = deliveries.parse_deliveries(read_extract_lines(spark, root))
    apply_sales_deliveries(spark, deliveries.accepted_sales(parsed), state)
    existing = read_source(spark, root, "sales_details")
    return existing.unionByName(appended_sales(spark, state))


# --- merges by key -------------------------------------------------------------------------

def customer_candidates(raw: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Raw CRM rows and delivered customer lines, with the file and line of delivered ones."""
    base = raw.select(*[F.col(c) for c in raw.columns],
                      F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"))
    if delivered is None:
        return base
    return base.unionByName(delivered.select(*raw.columns, "file_name", "line_no"))


def customer_version_order():
    """Newest date first; on a tie delivered lines (later file, then later line) beat raw rows."""
    return silver.customer_version_order(extra=[F.col("file_name").desc_nulls_last(), F.col("line_no").desc_nulls_last()])


def merge_customers(candidates: DataFrame) -> DataFrame:
    """One cleaned row per customer id: the best candidate by ``customer_version_order``."""
    kept = latest_per_key(candidates.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_version_order())
    return silver.decode_customer_columns(kept).select(
        F.col("cst_id").cast("long"), "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date")


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver customer table after merging the CRM extract and every delivered customer line by id."""
    table = state_for(spark, "customers", root)
    delivered = deliveries.accepted_customers(deliveries.parse_deliveries(read_extract_lines(spark, root)))
    merge_customer_delivery(spark, table, delivered, read_source(spark, root, "cust_info"))
    return read_buckets(spark, table, CUSTOMER_STATE_SCHEMA).drop("file_name", "line_no")


def sales_line_order(rows: DataFrame):
    """Latest extraction first; ties by every other column ascending, NULLs last."""
    return [F.col("sls_extract_ts").desc_nulls_last()] + tie_break(
        rows, exclude=["sls_ord_num", "sls_prd_key", "sls_extract_ts"])


def merge_sales_lines(*batches: DataFrame) -> DataFrame:
    """One row per (order, product): the latest version across all ``batches``."""
    rows = batches[0]
    for b in batches[1:]:
        rows = rows.unionByName(b)
    return latest_per_key(rows, ["sls_ord_num", "sls_prd_key"], sales_line_order(rows))


def upsert_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """A stored latest-version sales table: re-sent lines replace earlier versions, exact repeats collapse."""
    table = state_for(spark, "sales_lines", root)
    merge_sales_batch(spark, table, read_source(spark, root, "sales_details"))
    return read_buckets(spark, table, SALES_DETAILS)


def newest_customers(rows: DataFrame) -> DataFrame:
    """One row per customer: the newest date, then the later delivered line; extracted rows rank last."""
    first = ["cst_create_date", "file_name", "line_no"]
    return latest_per_key(rows, ["cst_id"], [F.col(c).desc_nulls_last() for c in first]
                          + tie_break(rows, exclude=["cst_id", *first]))


def merge_customer_batch(state: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered customer lines into a customer state table kept with its row origins.

    ``state`` holds cleaned customers plus ``file_name`` and ``line_no`` of the line each
    row came from (NULL for rows from the CRM extract); ``delivered`` holds raw delivered
    lines. Applying files one by one in file order equals applying them all at once, and
    applying a file twice changes nothing.
    """
    fresh = silver.decode_customer_columns(delivered.where(F.col("cst_id").isNotNull()))
    cols = CUSTOMER_STATE_SCHEMA.fieldNames()
    return newest_customers(state.select(*cols).unionByName(fresh.select(*cols)))


def customer_state(raw: DataFrame) -> DataFrame:
    """The initial customer state: cleaned CRM customers with empty row origins."""
    return silver.clean_customers(raw).withColumns({
        "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")})


def merge_sales_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Merge a batch of raw sales lines into the latest-version table at ``table_dir``.

    Only the buckets of its orders are rewritten. Applying a batch twice, or batches in
    any order, leaves the same rows.
    """
    merge_buckets(spark, table_dir, batch, SALES_DETAILS, "sls_ord_num", merge_sales_lines)


CUSTOMER_STATE_SCHEMA = T.StructType([
    T.StructField("cst_id", T.LongType()), T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()), T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()), T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType())])


def merge_customer_delivery(spark: SparkSession, table_dir: str, delivered: DataFrame,
                            raw: DataFrame | None = None) -> None:
    """Merge delivered customer lines, and the CRM extract ``raw`` if given, into a customer table by ``cst_id``.

    The table keeps each row's origin (file and line), so re-applying a delivery changes nothing.
    """
    state = customer_state(raw) if raw is not None else spark.createDataFrame([], CUSTOMER_STATE_SCHEMA)
    merge_buckets(spark, table_dir, merge_customer_batch(state, delivered), CUSTOMER_STATE_SCHEMA, "cst_id",
                  newest_customers)


# --- customer history ------------------------------------------------------------------------

def merge_customer_dates(spark: SparkSession, table_dir: str, candidates: DataFrame) -> DataFrame:
    """Merge customer rows into the table that keeps the best row per id and creation date.

    Batches may come in any order and repeat: each merge keeps a maximum. Returns the table.
    """
    rows = read_current(spark, table_dir, candidates.schema).unionByName(candidates.where(F.col("cst_id").isNotNull()))
    commit_version(spark, table_dir, latest_per_key(rows, ["cst_id", "cst_create_date"], customer_version_order()))
    return read_current(spark, table_dir, candidates.schema)


def customer_versions(dated: DataFrame) -> DataFrame:
    """Versions with validity dates from one row per customer and date; unchanged rows add none."""
    values = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    in_time = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    now = F.struct(*values)
    changed = (silver.decode_customer_columns(dated)
               .withColumn("__same", F.lag(now).over(in_time).eqNullSafe(now)).where(~F.col("__same")))
    following = F.lead("cst_create_date").over(in_time)
    return changed.select(
        F.col("cst_id").cast("long"), F.row_number().over(in_time).cast("int").alias("version_no"), *values,
        F.col("cst_create_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"))


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a customer with its validity dates, as deliveries changed it."""
    delivered = deliveries.accepted_customers(deliveries.parse_deliveries(read_extract_lines(spark, root)))
    candidates = customer_candidates(read_source(spark, root, "cust_info"), delivered)
    return customer_versions(merge_customer_dates(spark, state_for(spark, "customer_history", root), candidates))
