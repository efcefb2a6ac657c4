"""How reported monthly revenue changed at later month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators.dedup import latest_per_key
from strata.plans.increments import sales_line_order
from strata.sources.tables import read_source

#: Per month of extraction, the revenue of every order month as the lines known by then gave it.
REVENUE_RESTATEMENTS_SQL = """
WITH known AS (SELECT DISTINCT date_trunc('month', sls_extract_ts)::DATE AS known_month FROM sales_details),
ranked AS (
  SELECT k.known_month, s.*, row_number() OVER (
    PARTITION BY k.known_month, sls_ord_num, sls_prd_key
    ORDER BY sls_extract_ts DESC, sls_cust_id NULLS LAST, sls_order_dt NULLS LAST, sls_ship_dt NULLS LAST,
             sls_due_dt NULLS LAST, sls_sales NULLS LAST, sls_quantity NULLS LAST, sls_price NULLS LAST) AS place
  FROM known k JOIN sales_details s ON s.sls_extract_ts < k.known_month + INTERVAL 1 MONTH),
cleaned AS (
  SELECT known_month,
    CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231 THEN
      date_trunc('month', try_strptime(sls_order_dt::VARCHAR, '%Y%m%d'))::DATE END AS order_month,
    coalesce(abs(sls_price::BIGINT) * sls_quantity::BIGINT, CASE WHEN sls_sales > 0 THEN sls_sales::BIGINT END) AS amount
  FROM ranked WHERE place = 1),
months AS (
  SELECT known_month, order_month, count(*) AS lines, sum(amount)::BIGINT AS revenue FROM cleaned GROUP BY ALL),
steps AS (SELECT known_month, lag(known_month) OVER (ORDER BY known_month) AS before FROM known)
SELECT m.known_month, m.order_month, m.lines, m.revenue,
       coalesce(m.revenue, 0) - coalesce(p.revenue, 0) AS change
FROM months m JOIN steps s USING (known_month)
LEFT JOIN months p ON p.known_month = s.before AND p.order_month IS NOT DISTINCT FROM m.order_month
"""


def restated_months(lines: DataFrame) -> DataFrame:
    """One row per month of extraction and month of order, with the change since the last one.

    A line counts from the month in which it was extracted until the month in which a newer
    version of the same order and product was. So each version adds its figures once and
    takes them back once, and running sums over months give every state, without building
    the sales table anew for each month end.
    """
    month = F.trunc(F.col("sls_extract_ts").cast("date"), "month")
    known = lines.select(month.alias("known_month")).distinct()
    versions = latest_per_key(lines.withColumn("known_month", month), ["sls_ord_num", "sls_prd_key", "known_month"],
                              sales_line_order(lines))
    by_time = Window.partitionBy("sls_ord_num", "sls_prd_key").orderBy("known_month")
    replaced = versions.withColumn("until", F.lead("known_month").over(by_time))
    amount = rules.repair_amount("sls_sales", "sls_quantity", "sls_price")
    spans = replaced.select(
        F.trunc(rules.compact_date("sls_order_dt"), "month").alias("order_month"), "known_month", "until",
        F.when(amount.isNotNull(), 1).otherwise(0).alias("filled"), F.coalesce(amount, F.lit(0)).alias("revenue"))
    ends = F.array(F.struct(F.col("known_month"), F.lit(1).alias("sign")),
                   F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))
    deltas = (spans.select("order_month", "filled", "revenue", F.inline(ends)).where("known_month is not null")
              .groupBy("order_month", "known_month")
              .agg(F.sum("sign").alias("lines"), F.sum(F.col("filled") * F.col("sign")).alias("filled"),
                   F.sum(F.col("revenue") * F.col("sign")).alias("revenue")))
    # From here on there is at most one row per pair of months.
    in_time = Window.partitionBy("order_month").orderBy("known_month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    last = known.agg(F.max("known_month")).scalar()
    following = F.coalesce(F.add_months(F.lead("known_month").over(in_time), -1), last)
    states = (deltas.select("order_month", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "filled", "revenue")],
                            F.col("known_month").alias("start"), following.alias("stop"))
              .select("order_month", "lines", "filled", "revenue",
                      F.explode(F.expr("sequence(start, stop, interval 1 month)")).alias("known_month"))
              .join(known, "known_month", "left_semi"))
    change = F.col("revenue") - F.coalesce(F.lag("revenue").over(in_time), F.lit(0))
    return (states.withColumn("change", change).where("lines > 0")
            .select("known_month", "order_month", "lines", F.when(F.col("filled") > 0, F.col("revenue")).alias("revenue"),
                    "change"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's revenue looked at every later month end, as late and re-sent lines changed it."""
    return restated_months(read_source(spark, root, "sales_details"))
