"""Operators on small made-up tables: numbering, orderings, per-key selection and lookups."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.keys import dense_key
from strata.operators.lookup import fits_broadcast, lookup, range_lookup
from strata.operators.ordering import running_sum, top_k, top_k_per_group


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 3)), max_size=60),
       parts=st.integers(1, 6))
def test_dense_key_is_one_to_n_in_order(spark, values, parts):
    df = spark.createDataFrame(values, "a int, b int").repartition(parts)
    keyed = dense_key(df, "k", [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], partitions=4)
    rows = keyed.df.collect()
    assert keyed.rows == len(values)
    assert sorted(r["k"] for r in rows) == list(range(1, len(values) + 1))
    ordered = [(r["a"], r["b"]) for r in sorted(rows, key=lambda r: r["k"])]
    expect = sorted(values, key=lambda v: (v[0] is not None, v[0] if v[0] is not None else 0, v[1]))
    assert ordered == expect


def test_dense_key_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    keyed = dense_key(df, "k", [F.col("g").asc(), F.col("id").desc()])
    plan = keyed.df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert keyed.df.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 1000, 1000)


def test_running_sum_matches_a_cumulative_sum(spark):
    rows = [(i, (i * 37) % 11 - 3) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    out = running_sum(df, "v", "cum", [F.col("v").desc(), F.col("id").asc()], partitions=6).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc, expect = 0, {}
    for i, v in ordered:
        acc += v
        expect[i] = acc
    assert {r["id"]: r["cum"] for r in out} == expect


def test_top_k_and_top_k_per_group(spark):
    df = spark.createDataFrame([(g, i, (i * 7) % 5) for g in ("a", "b", None) for i in range(6)],
                               "g string, id int, v int")
    top = top_k(df, 4, [F.col("v").desc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    per = top_k_per_group(df, ["g"], 2, [F.col("v").desc(), F.col("id").asc()]).collect()
    assert len(per) == 6
    assert {(r["g"], r["rank"]) for r in per} == {(g, k) for g in ("a", "b", None) for k in (1, 2)}


def test_latest_per_key_with_a_hot_key(spark):
    # Made-up versions: one key holds most rows; NULL dates lose, ties go to the smallest name.
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i % 50), f"n{i}") for i in range(3000)]
    rows += [(2, None, "z"), (2, dt.date(2020, 1, 1), "y"), (3, dt.date(2021, 1, 1), "b"),
             (3, dt.date(2021, 1, 1), "a"), (None, dt.date(2022, 1, 1), "x")]
    df = spark.createDataFrame(rows, "id int, d date, name string").repartition(6)
    out = latest_per_key(df, ["id"], [F.col("d").desc_nulls_last(), F.col("name").asc_nulls_last()])
    got = {r["id"]: (r["d"], r["name"]) for r in out.collect()}
    assert got[1] == (dt.date(2024, 2, 19), "n1049")
    assert got[2] == (dt.date(2020, 1, 1), "y")
    assert got[3] == (dt.date(2021, 1, 1), "a")
    assert got[None] == (dt.date(2022, 1, 1), "x")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lookup_keeps_every_left_row(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3)], "key string, v int")
    out = lookup(left, right, "k", "key", ["v"], right_rows=3).collect()
    assert sorted((r["k"] or "", r["v"] or 0) for r in out) == [("", 0), ("a", 1), ("a", 1), ("a", 2), ("a", 2),
                                                                  ("b", 0)]
    assert fits_broadcast(right, 3)
    assert not fits_broadcast(right, None)


def test_range_lookup_picks_the_valid_version(spark):
    sales = spark.createDataFrame([("p", dt.date(2024, 1, 5)), ("p", dt.date(2024, 3, 1)), ("p", None),
                                   ("q", dt.date(2024, 1, 1))], "k string, d date")
    versions = spark.createDataFrame([("p", dt.date(2024, 1, 1), dt.date(2024, 1, 31), 1),
                                      ("p", dt.date(2024, 2, 1), None, 2)], "k string, f date, t date, v int")
    out = range_lookup(sales, versions, "k", "k", "d", "f", "t", ["v"], right_rows=2).collect()
    got = sorted((r["d"] or dt.date(1, 1, 1), r["v"]) for r in out)
    assert got == [(dt.date(1, 1, 1), None), (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 5), 1),
                   (dt.date(2024, 3, 1), 2)]


def test_core_plans_stay_in_the_jvm(spark, sf001):
    from strata.plans import gold, reports, silver

    star = gold.build_star(spark, sf001)
    for df in (silver.silver_sales(spark, sf001), silver.silver_customers(spark, sf001), star.fact(),
               reports.revenue_by_category_line(spark, sf001), reports.sales_by_country(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_version_history_with_a_large_product_and_same_day_starts(spark):
    from strata.plans.history import cost_changes_from, version_history_from

    # Made-up versions: product A has 400 versions, two of B start on the same day.
    rows = [(i, "A", dt.date(2020, 1, 1) + dt.timedelta(days=i), i % 7) for i in range(400)]
    rows += [(1000, "B", dt.date(2021, 1, 1), 5), (1001, "B", dt.date(2021, 1, 1), 0),
             (1002, "B", dt.date(2021, 3, 1), 4), (1003, None, dt.date(2021, 1, 1), 1),
             (1004, "C", None, 1)]
    df = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_start_dt date, prd_cost int").repartition(5)
    hist = {r["prd_id"]: r for r in version_history_from(df).collect()}
    assert set(hist) == set(range(400)) | {1000, 1001, 1002}
    assert hist[0]["version_no"] == 1 and hist[399]["version_no"] == 400 and hist[399]["is_current"]
    assert hist[10]["valid_to"] == dt.date(2020, 1, 11)
    assert hist[1000]["valid_to"] == dt.date(2020, 12, 31)
    assert hist[1001]["valid_to"] == dt.date(2021, 2, 28) and not hist[1001]["is_current"]
    assert hist[1002]["valid_to"] is None and hist[1002]["version_no"] == 3
    changes = {r["prd_id"]: (r["prev_cost"], r["change"], r["pct_change"]) for r in cost_changes_from(df).collect()}
    assert 0 not in changes and 1000 not in changes
    assert changes[1001] == (5, -5, -1.0) and changes[1002] == (0, 4, None)
    assert changes[8] == (0, 1, None) and changes[9] == (1, 1, 1.0)
