"""Product version history and point-in-time lookups against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import history, oracle
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "product_version_history": (history.product_version_history, oracle.PRODUCT_VERSION_HISTORY_SQL),
    "product_cost_changes": (history.product_cost_changes, oracle.PRODUCT_COST_CHANGES_SQL),
    "fact_sales_point_in_time": (history.fact_sales_point_in_time, oracle.FACT_SALES_POINT_IN_TIME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_history_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), duck_rows(sql, sf001))
