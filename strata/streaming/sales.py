"""Structured Streaming jobs over arriving sales lines.

Sources are folders (or glob patterns) of Parquet files with the sales schema. Every job
keeps its progress in a checkpoint folder, so stopping it at any point and starting it
again with the same folders neither loses nor repeats rows:

* ``ingest_sales_stream`` cleans each line as the silver layer does and appends it to a
  Parquet table through the file sink, whose commit log makes appends exactly-once.
* ``monthly_revenue_stream`` keeps a running aggregate per order month in the state store
  and rewrites the (small, one row per month) result table after every micro-batch.
  Nothing is dropped for arriving late, because a month's total may change at any time.
* ``windowed_revenue_stream`` sums revenue per extraction day with a watermark; lines
  older than the watermark when they arrive are dropped and each day is emitted once,
  after the watermark passes its end.

``trigger(availableNow=True)`` processes everything present and stops, which suits
scheduled runs; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import clean_sales
from strata.sources.schemas import SALES_DETAILS


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw sales lines from Parquet files under ``source``."""
    reader = spark.readStream.schema(SALES_DETAILS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(writer, available_now: bool = True):
    """Start a query: over everything present, returning when done, or once a minute from now on."""
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def ingest_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append every arriving line, cleaned as silver sales, to the Parquet table at ``sink``."""
    cleaned = clean_sales(read_sales_stream(spark, source, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, available_now)


def monthly_revenue_of(cleaned: DataFrame) -> DataFrame:
    """Lines and revenue per order month (NULL dates form one NULL month)."""
    return cleaned.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("revenue"))


def monthly_revenue_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Maintain the monthly revenue table at ``table`` from arriving sales lines."""
    totals = monthly_revenue_of(clean_sales(read_sales_stream(spark, source, max_files_per_trigger)))
    return _maintain(totals, table, checkpoint, available_now)


def category_revenue_of(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per product category and order month; NULL is a value of either."""
    paired = cleaned.join(products.select("product_number", "category_name"),
                          F.col("sls_prd_key") == F.col("product_number"), "left")
    return paired.groupBy("category_name", F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("revenue"))


def category_revenue_stream(spark: SparkSession, source: str, products: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Maintain revenue per category and month at ``table``; ``products`` is the product dimension."""
    cleaned = clean_sales(read_sales_stream(spark, source, max_files_per_trigger))
    return _maintain(category_revenue_of(cleaned, products), table, checkpoint, available_now)


def _maintain(totals: DataFrame, table: str, checkpoint: str, available_now: bool):
    """Keep the complete result of a small streaming aggregate as a table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete result is a few rows per month; rewriting it makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(table)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return start(writer, available_now)


def utc_instant(wall_clock: Column) -> Column:
    """The instant at which a time-zone-less wall-clock time is read as UTC.

    Watermarks need a TIMESTAMP; formatting the wall clock as text and parsing it with an
    explicit UTC offset keeps the result independent of the session time zone.
    """
    text = F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, from epoch seconds (no session time zone)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def windowed_revenue_of(cleaned: DataFrame, watermark: str = "3 days") -> DataFrame:
    """Revenue and lines per extraction day, finalised once the watermark passes the day."""
    return (cleaned.withColumn("__ts", utc_instant(F.col("sls_extract_ts"))).withWatermark("__ts", watermark)
            .groupBy(F.window("__ts", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("revenue"))
            .select(utc_day(F.col("w.start")).alias("extract_day"), "lines", "revenue"))


def windowed_revenue_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, watermark: str = "3 days",
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append finalised per-day revenue rows to the Parquet table at ``sink``."""
    daily = windowed_revenue_of(clean_sales(read_sales_stream(spark, source, max_files_per_trigger)), watermark)
    writer = (daily.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, available_now)
