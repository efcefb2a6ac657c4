"""The silver cleaners, the star and the flagship report against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import gold, oracle, reports, silver
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "silver_customers": silver.silver_customers,
    "silver_products": silver.silver_products,
    "silver_sales": silver.silver_sales,
    "silver_demographics": silver.silver_demographics,
    "silver_locations": silver.silver_locations,
    "dim_product": gold.dim_product,
    "dim_customer": gold.dim_customer,
    "fact_sales": gold.fact_sales,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_sql(spark, sf001, name):
    df = CASES[name](spark, sf001)
    assert_same_rows(df, duck_rows(oracle.step(name), sf001))


def test_revenue_by_category_line(spark, sf001):
    df = reports.revenue_by_category_line(spark, sf001)
    assert_same_rows(df, duck_rows(oracle.REVENUE_BY_CATEGORY_LINE_SQL, sf001))
