"""Sketches, baskets, identity clusters, segments and forecasts.

Results without reference SQL are checked against brute-force computations over the same
rows, or against the properties that define them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.plans import baskets, forecast, gold, identity, oracle, segments, sketches
from strata.plans.reports import rfm_inputs
from strata.plans.silver import silver_sales
from tests.conftest import assert_same_rows, duck_rows


def test_pairs_match_sql(spark, sf001):
    df = baskets.product_pairs_bought_together(spark, sf001)
    assert_same_rows(df, duck_rows(oracle.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL, sf001))


def test_approx_distinct_customers_within_error(spark, sf001):
    got = {r["order_month"]: r for r in sketches.approx_distinct_customers_monthly(spark, sf001).collect()}
    fact = gold.fact_sales(spark, sf001).where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    exact = (fact.groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_key").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["m"]]
        assert g["lines"] == r["lines"]
        if r["n"] < 100:
            assert g["approx_customers"] == r["n"]
        else:
            assert abs(g["approx_customers"] - r["n"]) <= 0.05 * r["n"]


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r["category_name"]: r for r in sketches.approx_sales_quantiles(spark, sf001).collect()}
    fact = gold.build_star(spark, sf001).fact(["category_name"], product_keys=False, customer_keys=False)
    groups = (fact.where(F.col("sales_amount").isNotNull()).groupBy("category_name")
              .agg(F.sort_array(F.collect_list("sales_amount")).alias("v")).collect())
    assert len(got) == len(groups)
    for r in groups:
        values, g = r["v"], got[r["category_name"]]
        n = len(values)
        assert g["lines"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = q * n
            lo = sum(1 for x in values if x < g[name]) + 1
            hi = sum(1 for x in values if x <= g[name])
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (name, lo, hi, target)


def test_heavy_hitters_against_exact_counts(spark, sf001):
    got = {r["sls_prd_key"]: r for r in sketches.approx_top_products(spark, sf001).collect()}
    sales = silver_sales(spark, sf001)
    n = sales.count()
    exact = {r["sls_prd_key"]: r["c"] for r in
             sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(F.count("*").alias("c")).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r["approx_lines"] - exact[key]) <= 0.005 * n
        assert math.isclose(r["share"], r["approx_lines"] / n)


def test_heavy_hitters_with_one_hot_key(spark):
    # Made-up keys: one value holds a third of the rows, a few others share the rest.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "sls_prd_key string").repartition(7)
    got = {r["sls_prd_key"]: r["approx_lines"] for r in sketches.heavy_hitters(df, "sls_prd_key", 0.01).collect()}
    assert got == {"hot": 3000}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_connected_components_long_chain(spark):
    # A made-up chain of 300 nodes plus a separate pair and an isolated node.
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299)]
    edges = spark.createDataFrame(chain + [("x1", "x2")], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(300)] + [("x1",), ("x2",), ("z",)], "node string")
    rows = identity.connected_components(nodes, edges).collect()
    name = {r["node_id"]: r["node"] for r in rows}
    comp = {r["node"]: name[r["component_id"]] for r in rows}
    assert set(comp[f"n{i:04d}"] for i in range(300)) == {"n0000"}
    assert comp["x1"] == comp["x2"] == "x1"
    assert comp["z"] == "z"


def test_identity_clusters_against_union_find(spark, sf001):
    got = {r["customer_number"]: r for r in identity.customer_identity_clusters(spark, sf001).collect()}
    norm = "replace(CASE WHEN starts_with(upper(trim({c}, ' ')), 'NAS') THEN substr(upper(trim({c}, ' ')), 4) " \
           "ELSE upper(trim({c}, ' ')) END, '-', '')"
    numbers = set()
    for table, c in (("cust_info", "cst_key"), ("cust_az12", "CID"), ("loc_a101", "CID")):
        numbers |= {r[0] for r in duck_rows(f"SELECT {norm.format(c=c)} FROM {table}", sf001) if r[0] is not None}
    rows = duck_rows(f"SELECT cst_id, {norm.format(c='cst_key')} FROM cust_info WHERE cst_id IS NOT NULL", sf001)
    edges = [(("I", i), ("N", n)) for i, n in rows if n is not None]
    find = _union_find(edges)
    members = {}
    for node in [("N", n) for n in numbers] + [("I", i) for i, _ in rows]:
        members.setdefault(find(node), set()).add(node)
    assert set(got) == numbers
    for n in numbers:
        comp = members[find(("N", n))]
        nums = sorted(x[1] for x in comp if x[0] == "N")
        assert got[n]["cluster_key"] == nums[0]
        assert got[n]["cluster_numbers"] == len(nums)
        assert got[n]["cluster_ids"] == sum(1 for x in comp if x[0] == "I")


def test_segments_are_a_kmeans_fixed_point(spark, sf001):
    rows = segments.customer_segments(spark, sf001).collect()
    spend = {r["customer_key"]: r["monetary"] for r in rfm_inputs(spark, sf001).collect()}
    assert len(rows) == len(spend)
    by_seg = {}
    for r in rows:
        by_seg.setdefault(r["segment"], []).append(r)
    assert sorted(by_seg) == [0, 1, 2, 3]
    cent = {s: tuple(sum(r[c] for r in rs) / len(rs) for c in segments.FEATURES) for s, rs in by_seg.items()}
    for r in rows:
        p = tuple(r[c] for c in segments.FEATURES)
        d = {s: sum((a - b) ** 2 for a, b in zip(p, c)) for s, c in cent.items()}
        assert d[r["segment"]] <= min(d.values()) + 1e-9
    means = [sum(spend[r["customer_key"]] for r in by_seg[s]) / len(by_seg[s]) for s in sorted(by_seg)]
    assert means == sorted(means)


def test_trend_forecast_extends_a_line(spark):
    monthly = spark.createDataFrame(
        [("A", dt.date(2024, m, 1), 100 + 10 * m) for m in range(1, 13)] + [("B", dt.date(2024, 12, 1), 5)],
        "category_name string, order_month date, revenue long")
    out = {(r["category_name"], r["forecast_month"]): r["revenue_forecast"]
           for r in forecast.trend_forecast(monthly, 2).collect()}
    assert out[("A", dt.date(2025, 1, 1))] == 230
    assert out[("A", dt.date(2025, 2, 1))] == 240
    assert ("B", dt.date(2025, 2, 1)) in out


def test_heavy_hitters_with_empty_partitions(spark):
    # Made-up keys spread over more partitions than rows, so most partitions are empty.
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "sls_prd_key string").repartition(16)
    got = {r["sls_prd_key"]: r["approx_lines"] for r in sketches.heavy_hitters(df, "sls_prd_key", 0.4).collect()}
    assert got == {"a": 2}


def test_pairs_split_a_huge_order_into_blocks(spark):
    # Made-up orders: one order holds 120 products; small orders repeat some pairs.
    rows = [("BIG", p) for p in range(120)] + [("BIG", 5)]
    rows += [(f"S{i}", p) for i in range(30) for p in (i % 7, (i * 3) % 11 + 100, 119)]
    rows += [(None, 1), ("S0", None)]
    df = spark.createDataFrame(rows, "order_number string, product_key long").repartition(4)
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in baskets.pairs_from(df, 2, block=16).collect()}
    orders = {}
    for o, p in rows:
        if o is not None and p is not None:
            orders.setdefault(o, set()).add(p)
    counts = {}
    for products in orders.values():
        ps = sorted(products)
        for i, x in enumerate(ps):
            for y in ps[i + 1:]:
                counts[(x, y)] = counts.get((x, y), 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 2}
