"""Monthly orders, customers and revenue, kept current while sales lines arrive.

Deliveries are merged into the table of latest line versions, which keeps what each merge
changed. The monthly table notes the last merge it has seen. From there on, lines that
were replaced count with a minus and their successors with a plus, and only the months of
such lines are read and written again. Per month it keeps how many lines every order and
every customer has there, so that a distinct count can also fall.

A stop at any point loses nothing: the next run starts from the last merge noted. A
repeated batch changes no line and therefore no month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import increments
from strata.plans.silver import clean_sales
from strata.sources.schemas import SALES_DETAILS
from strata.sources.tables import applied_source, bucket_versions, read_buckets, write_buckets

_FIGURES = ["lines", "filled", "revenue"]
#: Rows per month: one for each order and customer (by ``id``), and one of kind 'month' with the totals.
MONTHS_SCHEMA = T.StructType([
    T.StructField("order_month", T.DateType()), T.StructField("id", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("customers", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in _FIGURES], T.StructField("kind", T.StringType())])


def _month_number(month: str):
    """Months since year 0, which names a month's folder; -1 for lines without an order date."""
    return F.coalesce(F.year(month) * 12 + F.month(month), F.lit(-1))


def _contributions(lines: DataFrame, sign: int) -> DataFrame:
    """What raw lines add to their month, once under their order and once under their customer."""
    amount = F.col("sls_sales").cast("long")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("id"))
                      for kind, c in (("order", "sls_ord_num"), ("customer", "sls_cust_id"))])
    return clean_sales(lines).select(
        F.trunc("sls_order_dt", "month").alias("order_month"), F.inline(kinds), F.lit(sign).cast("long").alias("lines"),
        F.when(amount.isNotNull(), sign).otherwise(0).cast("long").alias("filled"),
        (F.coalesce(amount, F.lit(0)) * sign).alias("revenue"))


def _combined(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_month", "kind", "id").agg(*[F.sum(c).alias(c) for c in _FIGURES])


def _with_totals(counts: DataFrame) -> DataFrame:
    """Orders and customers that still have lines, and a row of totals for each month."""
    kept = counts.where("lines != 0")
    order = F.col("kind") == "order"
    totals = kept.groupBy("order_month").agg(
        F.count(F.when(order, F.col("id"))).alias("orders"), F.count(F.when(~order, F.col("id"))).alias("customers"),
        *[F.sum(F.when(order, F.col(c))).alias(c) for c in _FIGURES])
    return kept.unionByName(totals.withColumn("kind", F.lit("month")), allowMissingColumns=True)


def bring_months_up_to_date(spark: SparkSession, lines_table: str, months_table: str) -> list[int]:
    """Take over all merges into ``lines_table`` since the last call; returns the months changed."""
    done, now = applied_source(spark, months_table), bucket_versions(spark, lines_table)
    changed = [b for b, v in now.items() if v > done]
    if not changed:
        return []
    before = read_buckets(spark, lines_table, SALES_DETAILS, changed, until=done)
    after = read_buckets(spark, lines_table, SALES_DETAILS, changed)
    delta = _combined(_contributions(before, -1).unionByName(_contributions(after, 1))).where(
        " or ".join(f"{c} != 0" for c in _FIGURES))
    number = _month_number("order_month")
    months = [r[0] for r in delta.select(number).distinct().collect()]  # one number per month
    stored = (read_buckets(spark, months_table, MONTHS_SCHEMA, months).where("kind != 'month'")
              .select(*delta.columns))
    rows = _with_totals(_combined(stored.unionByName(delta))).select(*MONTHS_SCHEMA.fieldNames())
    write_buckets(spark, months_table, rows, number, months, max(now.values()))
    return months


def current_months(spark: SparkSession, months_table: str) -> DataFrame:
    """The stored monthly totals."""
    return (read_buckets(spark, months_table, MONTHS_SCHEMA).where("kind = 'month'")
            .select("order_month", "orders", "customers", "lines", F.when(F.col("filled") > 0, F.col("revenue")).alias("revenue")))


def monthly_revenue_current(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, customers and revenue, kept current as sales deliveries replace earlier lines."""
    state = increments.state_for(spark, "current_months", root)
    increments.merge_sales_batch(spark, f"{state}/lines", increments.incremental_sales_load(spark, root))
    bring_months_up_to_date(spark, f"{state}/lines", f"{state}/months")
    return current_months(spark, f"{state}/months")

