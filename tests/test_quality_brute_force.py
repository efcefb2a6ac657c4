"""The gold quality report and the customer upsert against brute-force computations."""

from __future__ import annotations

import datetime as dt
import json
import statistics

import duckdb
import pandas as pd

from strata.plans import gold, increments, quality
from strata.plans.oracle import SILVER_CUSTOMERS_SQL
from strata.sources import deliveries
from strata.sources.tables import read_source


def test_gold_quality_report_against_python(spark, sf0001):
    report = {(r["table_name"], r["column_name"]): r for r in quality.gold_quality_report(spark, sf0001).collect()}
    star = gold.build_star(spark, sf0001)
    tables = {"dim_customer": star.dim_customer, "dim_product": star.dim_product, "fact_sales": star.fact()}
    for name, df in tables.items():
        rows = [r.asDict() for r in df.collect()]
        types = dict(df.dtypes)
        key = quality.GOLD_KEYS[name]
        for col in df.columns:
            r = report[(name, col)]
            values = [row[col] for row in rows]
            present = [v for v in values if v is not None]
            assert r["data_type"] == types[col]
            assert r["row_count"] == len(rows)
            assert r["null_count"] == len(rows) - len(present)
            assert r["non_null_count"] == len(present)
            numeric = types[col] in ("int", "bigint", "double")
            if numeric and present:
                assert abs(r["mean"] - statistics.fmean(present)) <= 1e-6 * max(1.0, abs(r["mean"]))
                if len(present) > 1:
                    assert abs(r["stddev"] - statistics.stdev(present)) <= 1e-6 * max(1.0, r["stddev"])
                assert float(r["min_value"]) == min(present) and float(r["max_value"]) == max(present)
            elif types[col] == "string" and present:
                assert (r["min_value"], r["max_value"]) == (min(present), max(present))
            else:
                assert r["min_value"] is None and r["max_value"] is None
            if col == key:
                counts = {}
                for v in values:
                    counts[v] = counts.get(v, 0) + 1
                assert r["duplicate_keys"] == sum(1 for n in counts.values() if n > 1)
            else:
                assert r["duplicate_keys"] is None


def test_upsert_customers_against_sql_over_candidates(spark, sf001):
    got = sorted(tuple(r) for r in increments.upsert_customers(spark, sf001).collect())
    parsed = deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001))
    delivered = deliveries.accepted_customers(parsed).toPandas()
    raw = read_source(spark, sf001, "cust_info").toPandas()
    raw["file_name"], raw["line_no"] = None, None
    candidates = pd.concat([raw, delivered[raw.columns]], ignore_index=True)
    con = duckdb.connect()
    con.register("candidates", candidates)
    # The silver rule over all candidates, with delivered lines (later file, then line) winning date ties.
    sql = SILVER_CUSTOMERS_SQL.replace("FROM cust_info", "FROM candidates").replace(
        "ORDER BY cst_create_date DESC NULLS LAST,",
        "ORDER BY cst_create_date DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST,")
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
