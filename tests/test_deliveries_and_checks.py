"""The daily run, customer history and revenue checks against laws and plain computations."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from strata.plans import gold, increments, reconciliation, refresh, silver
from strata.sources import deliveries
from strata.streaming import jobs, sales


def test_implausible_lines_against_plain_medians(spark, sf0001):
    lines = [tuple(r) for r in silver.silver_sales(spark, sf0001).select("sls_ord_num", "sls_prd_key", "sls_sales").collect()]
    amounts = defaultdict(list)
    for _, key, amount in lines:
        if amount is not None and amount > 0:
            amounts[key].append(amount)
    typical = {k: statistics.median_low(v) for k, v in amounts.items()}
    expected = sorted((o, k, a, typical[k]) for o, k, a in lines if a and k in typical and a > 2 * typical[k])
    got = reconciliation.implausible_sales_lines(spark, sf0001, factor=2)
    assert expected and sorted(tuple(r) for r in got.select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "typical_amount").collect()) == expected


def test_lower_median_across_blocks(spark):
    values = {"a": [1, 70_000], "b": [5, 5, 200_000, 300_000, 300_000], "c": [-4, 0, 9], "d": [0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("a", None)], "k string, v long")
    assert dict(reconciliation.lower_median(rows, "k", "v").collect()) == {"a": 1, "b": 200_000, "c": 9}


def test_reconciliation_adds_up_to_the_fact(spark, sf0001):
    got = {r.order_month: r for r in reconciliation.revenue_reconciliation(spark, sf0001).collect()}
    fact = gold.fact_sales(spark, sf0001).groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("amount")).collect()
    assert {m: (r.gold_lines, r.gold_amount) for m, r in got.items()} == {r.m: (r.n, r.amount) for r in fact}
    assert all(r.source_amount + r.repair_effect + r.product_effect + r.customer_effect == r.gold_amount
               for r in got.values())


def test_customer_history(spark, sf0001, tmp_path):
    day = dt.date
    raw = "cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, " \
          "cst_gndr string, cst_create_date date, file_name string, line_no long"
    rows = [(1, "K", "ann", "Lee", "S", "F", None, None, None), (1, "K", "Ann", "Lee", "S", "F", day(2024, 1, 1), None, None),
            (1, "K", "Ann", "Lee", "M", "F", day(2024, 2, 1), "a", 2), (1, "K", "Ann", "Lee", "S", "F", day(2024, 3, 1), "b", 2),
            (1, "K", "Bad", "Lee", "S", "F", day(2024, 3, 1), None, None), (None, "X", "A", "B", "S", "F", None, None, None)]
    for batch in ([rows[3]], rows[:3], rows[4:], rows):  # any order, with repeats
        dated = increments.merge_customer_dates(spark, str(tmp_path / "t"), spark.createDataFrame(batch, raw))
    got = [(r.version_no, r.valid_from, r.valid_to, r.is_current) for r in
           increments.customer_versions(dated).orderBy("version_no").collect()]
    assert got == [(1, None, day(2024, 1, 31), False), (2, day(2024, 2, 1), day(2024, 2, 29), False),
                   (3, day(2024, 3, 1), None, True)]
    columns = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    current = increments.customer_scd2_history(spark, sf0001).where("is_current").select(*columns).collect()
    assert sorted(map(str, current)) == sorted(map(str, increments.upsert_customers(spark, sf0001).select(*columns).collect()))


def test_daily_refresh_holds_every_line_once(spark, sf0001):
    first = refresh.daily_delivery_refresh(spark, sf0001).collect()
    again = refresh.daily_delivery_refresh(spark, sf0001).collect()
    tables = gold.build_star(spark, sf0001).tables | {
        "cust_info": increments.upsert_customers(spark, sf0001),
        "sales_details": silver.clean_sales(increments.incremental_sales_load(spark, sf0001))}
    expected = sorted(map(str, gold.Star(tables).fact().collect()))
    assert sorted(map(str, first)) == sorted(map(str, again)) == expected


def test_category_stream_equals_a_batch(spark, sf0001):
    got = jobs.sales_by_category_month_stream(spark, sf0001).collect()
    batch = sales.category_revenue_of(silver.silver_sales(spark, sf0001), gold.dim_product(spark, sf0001)).collect()
    assert sorted(map(str, got)) == sorted(map(str, batch))


def test_delivered_lines_are_landed(spark, sf0001, tmp_path):
    parsed = deliveries.parse_deliveries(increments.read_extract_lines(spark, sf0001))
    increments.land_deliveries(parsed, str(tmp_path))
    increments.land_deliveries(parsed, str(tmp_path))  # again: replaced, not added
    kinds = {(r.accepted, r.kind): r["count"] for r in parsed.groupBy("accepted", "kind").count().collect()}
    landed = {n: spark.read.parquet(f"{tmp_path}/bronze/{n}") for n in ("delivered_sales", "delivered_customers", "rejected_lines")}
    assert landed["delivered_sales"].count() == kinds[True, "sales"]
    assert landed["delivered_customers"].count() == kinds[True, "customer"]
    assert landed["rejected_lines"].where("reason is not null").count() == sum(n for (ok, _), n in kinds.items() if not ok)
    assert dict(landed["delivered_sales"].dtypes)["sls_sales"] == "int"
