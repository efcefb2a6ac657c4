"""Compare each month's load of sales lines with the load before it by small stored summaries.

A load is summarised once, by row and NULL counts and a KLL sketch per column, a few
kilobytes whatever its size. Later runs read only lines from the newest stored month on,
which may still have been growing, and never an older load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.increments import state_for
from strata.sources.tables import bucket_versions, read_buckets, read_source, write_buckets

COLUMNS = ["sls_sales", "sls_quantity", "sls_price"]
#: Sketch size: ranks are right to about 0.2%.
SKETCH = 1600
#: Steps in which two distributions are compared.
STEPS = 400

SUMMARY_SCHEMA = T.StructType([
    T.StructField("extract_month", T.DateType()), T.StructField("column_name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("filled", T.LongType()), T.StructField("sketch", T.BinaryType())])


def summarise_loads(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One summary per extraction month and column."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns])
    return (rows.select(F.trunc(F.to_date("sls_extract_ts"), "month").alias("extract_month"), F.inline(values))
            .groupBy("extract_month", "column_name")
            .agg(F.count("*").alias("lines"), F.count("value").alias("filled"),
                 F.kll_sketch_agg_bigint("value", F.lit(SKETCH)).alias("sketch")))


def _steps(sketch: str, weight: int) -> Column:
    """The values at which the share of rows passes each even step, with a weight."""
    at = F.kll_sketch_get_quantile_bigint(sketch, F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)]))
    return F.transform(at, lambda v: F.struct(v.alias("x"), F.lit(weight).alias("step")))


def compare_loads(summaries: DataFrame) -> DataFrame:
    """Each load's median and 90% value, and its greatest shift of rank against the latest earlier load with values."""
    earlier = Window.partitionBy("column_name").orderBy("extract_month").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("filled") > 0, F.col("sketch"))
    # One row per load and column: a few per month.
    paired = summaries.withColumn("sketch", filled).withColumn("before", F.last("sketch", ignorenulls=True).over(earlier))
    both = paired.where("sketch is not null and before is not null")
    # Steps passed by one load less those passed by the other, at every value of either.
    points = both.select("extract_month", "column_name", F.inline(F.concat(_steps("sketch", 1), _steps("before", -1))))
    up_to = Window.partitionBy("extract_month", "column_name").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    apart = points.withColumn("apart", F.abs(F.sum("step").over(up_to)) / STEPS)
    shifts = apart.groupBy("extract_month", "column_name").agg(F.max("apart").alias("shift"))
    return paired.join(shifts, ["extract_month", "column_name"], "left").select(
        "extract_month", "column_name", "lines", ((F.col("lines") - F.col("filled")) / F.col("lines")).alias("null_share"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9)], "shift")


def update_summaries(spark: SparkSession, rows: DataFrame, table_dir: str) -> list[int]:
    """Summarise the loads in ``rows`` that are new since the last call; returns their months, counted from year 0."""
    month = F.year("extract_month") * 12 + F.month("extract_month")
    newest = max(bucket_versions(spark, table_dir), default=None)
    if newest is not None:  # a comparison with a constant, which the scan can use to skip files
        start = f"{(newest - 1) // 12:04d}-{(newest - 1) % 12 + 1:02d}-01"
        rows = rows.where(F.col("sls_extract_ts") >= F.lit(start).cast("timestamp_ntz"))
    found = summarise_loads(rows, COLUMNS)
    months = [r[0] for r in rows.select(F.trunc(F.to_date("sls_extract_ts"), "month").alias("extract_month"))
              .select(month).distinct().collect()]
    if months:
        write_buckets(spark, table_dir, found.select(*SUMMARY_SCHEMA.fieldNames()), month, months)
    return months


def sales_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each month's load of sales lines differs from the load before it, by stored summaries."""
    table = state_for(spark, "load_drift", root)
    update_summaries(spark, read_source(spark, root, "sales_details"), table)
    return compare_loads(read_buckets(spark, table, SUMMARY_SCHEMA))
