"""Restated monthly revenue against SQL that builds every month end anew, and against the merged table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import restatements
from strata.plans.increments import merge_sales_lines
from strata.plans.silver import clean_sales
from strata.sources.tables import read_source
from tests.conftest import assert_same_rows, duck_rows


def test_every_month_end_equals_a_full_rebuild(spark, sf001):
    assert_same_rows(restatements.revenue_restatements(spark, sf001),
                     duck_rows(restatements.REVENUE_RESTATEMENTS_SQL, sf001))


def test_last_state_equals_the_merged_table(spark, sf0001):
    lines = read_source(spark, sf0001, "sales_details")
    got = restatements.restated_months(lines)
    last = got.agg(F.max("known_month")).first()[0]
    merged = clean_sales(merge_sales_lines(lines)).groupBy(F.trunc("sls_order_dt", "month")).agg(
        F.count("*"), F.sum("sls_sales"))
    assert_same_rows(got.where(F.col("known_month") == last).select("order_month", "lines", "revenue"),
                     [tuple(r) for r in merged.collect()])


@pytest.mark.parametrize("second_amount", [None, 30])
def test_a_line_that_moves_leaves_its_old_month(spark, second_amount):
    """Made-up versions of one line: it moves from January to February orders in March."""
    lines = spark.sql("""select 'a' sls_ord_num, 'p' sls_prd_key, 1L sls_cust_id, 20240105 sls_order_dt, 0 sls_ship_dt,
        0 sls_due_dt, 20 sls_sales, cast(null as int) sls_quantity, cast(null as int) sls_price,
        timestamp_ntz'2024-01-06 00:00:00' sls_extract_ts""")
    amount = F.lit(second_amount).cast("int")
    moved = lines.withColumns({"sls_order_dt": F.lit(20240205), "sls_sales": amount,
                               "sls_extract_ts": F.expr("timestamp_ntz'2024-03-01 00:00:00'")})
    got = restatements.restated_months(lines.unionByName(moved)).select(
        F.col("known_month").cast("string"), F.col("order_month").cast("string"), "lines", "revenue", "change")
    assert sorted(map(tuple, got.collect())) == [
        ("2024-01-01", "2024-01-01", 1, 20, 20), ("2024-03-01", "2024-02-01", 1, second_amount, second_amount or 0)]
