"""Business reports against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import oracle, reports
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "yearly_category_growth": (reports.yearly_category_growth, oracle.YEARLY_CATEGORY_GROWTH_SQL),
    "product_share_of_category": (reports.product_share_of_category, oracle.PRODUCT_SHARE_OF_CATEGORY_SQL),
    "abc_product_classification": (reports.abc_product_classification, oracle.ABC_PRODUCT_CLASSIFICATION_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, oracle.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_products_per_category": (reports.top_products_per_category, oracle.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_customers_by_revenue": (reports.top_customers_by_revenue, oracle.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "sales_by_country": (reports.sales_by_country, oracle.SALES_BY_COUNTRY_SQL),
    "sales_by_gender_marital": (reports.sales_by_gender_marital, oracle.SALES_BY_GENDER_MARITAL_SQL),
    "sales_by_age_band": (reports.sales_by_age_band, oracle.SALES_BY_AGE_BAND_SQL),
    "revenue_rollup_category": (reports.revenue_rollup_category, oracle.REVENUE_ROLLUP_CATEGORY_SQL),
    "revenue_pivot_line_year": (reports.revenue_pivot_line_year, oracle.REVENUE_PIVOT_LINE_YEAR_SQL),
    "monthly_revenue_running_total": (reports.monthly_revenue_running_total,
                                      oracle.MONTHLY_REVENUE_RUNNING_TOTAL_SQL),
    "monthly_growth": (reports.monthly_growth, oracle.MONTHLY_GROWTH_SQL),
    "customer_cohort_retention": (reports.customer_cohort_retention, oracle.CUSTOMER_COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (reports.repeat_purchase_rate, oracle.REPEAT_PURCHASE_RATE_SQL),
    "customers_without_sales": (reports.customers_without_sales, oracle.CUSTOMERS_WITHOUT_SALES_SQL),
    "products_never_sold": (reports.products_never_sold, oracle.PRODUCTS_NEVER_SOLD_SQL),
    "category_margin": (reports.category_margin, oracle.CATEGORY_MARGIN_SQL),
    "rfm_scores": (reports.rfm_scores, oracle.RFM_SCORES_SQL),
    "report_customers": (reports.report_customers, oracle.REPORT_CUSTOMERS_SQL),
    "report_sales_monthly": (reports.report_sales_monthly, oracle.REPORT_SALES_MONTHLY_SQL),
    "order_totals": (reports.order_totals, oracle.ORDER_TOTALS_SQL),
    "basket_size_distribution": (reports.basket_size_distribution, oracle.BASKET_SIZE_DISTRIBUTION_SQL),
    "shipping_lead_times": (reports.shipping_lead_times, oracle.SHIPPING_LEAD_TIMES_SQL),
    "late_arriving_lines": (reports.late_arriving_lines, oracle.LATE_ARRIVING_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), duck_rows(sql, sf001))


@pytest.mark.parametrize("name", ["sales_by_country", "sales_by_gender_marital", "sales_by_age_band",
                                  "top_customers_by_revenue", "report_sales_monthly",
                                  "report_customers"])
def test_customer_reports_without_broadcast(spark, sf001, name):
    # Forces the pre-aggregated shuffle plan used when the customer dimension is too large to broadcast.
    fn, sql = CASES[name]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = fn(spark, sf001)
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(df, duck_rows(sql, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
