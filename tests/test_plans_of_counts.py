"""Counts over many lines keep little in one task."""

from __future__ import annotations

from strata.operators.profile import distinct_counts
from strata.plans import reports
from strata.sources.tables import read_source


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_columns_are_counted_one_at_a_time(spark, sf0001):
    assert "Generate" not in _plan(distinct_counts(read_source(spark, sf0001, "sales_details")))


def test_lines_of_an_order_meet_before_they_are_combined(spark, sf0001):
    assert _plan(reports.basket_size_distribution(spark, sf0001)).count("hashpartitioning(sls_ord_num") == 1
