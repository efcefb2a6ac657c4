"""Sales lines joined to the customer lines delivered around the same days, as both arrive.

A stream-stream join keeps each line only as long as a partner may still come: once both
kinds of files have passed the last day on which it could, a sales line without a partner
is written alone and forgotten. Whichever kind runs ahead waits for the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import deliveries
from strata.sources.schemas import EXTRACT_LINES
from strata.sources.tables import read_with_schema
from strata.streaming.sales import start

PAIRS_SCHEMA = ("file_name string, line_no long, sls_ord_num string, sls_cust_id long, "
                "customer_file string, customer_line_no long, cst_key string")
#: Days by which a file may arrive after files of later days.
LATENESS = 1


def _day_start(file_name: Column) -> Column:
    """Midnight of the delivery day as an instant, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(deliveries.delivery_day(file_name)).cast("long") * 86400)


def sales_side(lines: DataFrame) -> DataFrame:
    rows = deliveries.parse_kind(lines, deliveries.SALES_KIND).where("reason is null")
    return rows.select("file_name", "line_no", "typed.sls_ord_num", F.col("typed.sls_cust_id").cast("long").alias("sls_cust_id"),
                       _day_start(F.col("file_name")).alias("sold"))


def customer_side(lines: DataFrame) -> DataFrame:
    rows = deliveries.parse_kind(lines, deliveries.CUSTOMER_KIND).where("reason is null")
    return rows.select(F.col("file_name").alias("customer_file"), F.col("line_no").alias("customer_line_no"),
                       "typed.cst_key", F.col("typed.cst_id").cast("long").alias("cst_id"),
                       _day_start(F.col("file_name")).alias("known"))


def pair(sales: DataFrame, customers: DataFrame, days: int = 3) -> DataFrame:
    """Each sales line with every customer line of its customer at most ``days`` away, or alone.

    The same join serves streams, if both sides have watermarks, and tables.
    """
    near = F.expr(f"known >= sold - interval {days} days and known <= sold + interval {days} days")
    return (sales.join(customers, (F.col("sls_cust_id") == F.col("cst_id")) & near, "left")
            .select(*[c.split()[0] for c in PAIRS_SCHEMA.split(", ")]))


def pair_stream(spark: SparkSession, source: str, table: str, checkpoint: str, days: int = 3,
                available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append the pairs, and lines that can find no partner any more, to the Parquet table at ``table``.

    ``source`` holds delivered lines whose files arrive in order of their days, at most
    ``LATENESS`` days late.
    """
    def arriving() -> DataFrame:
        reader = spark.readStream.schema(EXTRACT_LINES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    late = f"{LATENESS} days"
    pairs = pair(sales_side(arriving()).withWatermark("sold", late),
                 customer_side(arriving()).withWatermark("known", late), days)
    writer = (pairs.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, available_now)


def read_pairs(spark: SparkSession, source: str, table: str, days: int = 3) -> DataFrame:
    """The table as if both streams ended now: lines that still wait for a partner stand alone.

    Only sales files of the last days are read again. The streams go on as before.
    """
    written = read_with_schema(spark, table, spark.createDataFrame([], PAIRS_SCHEMA).schema)
    lines = read_with_schema(spark, source, EXTRACT_LINES)
    day, kind = deliveries.delivery_day(F.col("file_name")), deliveries.file_kind(F.col("file_name"))
    newest = lines.groupBy(kind.alias("kind")).agg(F.max(day).alias("day")).where("kind is not null")
    # Lines wait until both kinds of files are this far ahead of them; one day more does no harm.
    settled = newest.agg(F.when(F.count("day") == 2, F.date_sub(F.min("day"), days + LATENESS + 1))).scalar()
    recent = lines.where(F.coalesce(day >= settled, F.lit(True)))
    waiting = sales_side(recent).drop("sold").join(written.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    return written.unionByName(waiting, allowMissingColumns=True)
