"""Delivered-file parsing, exactly-once appends and merges by key."""

from __future__ import annotations

import csv
import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from strata.plans import increments, oracle, silver
from strata.sources import deliveries
from strata.sources.schemas import SALES_DETAILS
from strata.sources.tables import current_version, read_buckets, read_source
from tests.conftest import assert_same_rows, duck_rows, normalise

SALES_TYPES = ["s", "s", "i", "i", "i", "i", "i", "i", "i"]
CUSTOMER_TYPES = ["i", "s", "s", "s", "s", "s", "d"]


def _expected_parse(file_name, line_no, line):
    kind = "sales" if "sales_details" in file_name else ("customer" if "cust_info" in file_name else None)
    if kind is None:
        return None
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 or line == "":
        return None
    fields = next(csv.reader([line], quotechar='"', doublequote=True))
    types = SALES_TYPES if kind == "sales" else CUSTOMER_TYPES
    if len(fields) != len(types):
        return (file_name, line_no, kind, False, "field_count")
    for f, t in zip(fields, types):
        if f == "":
            continue
        if t == "i":
            try:
                v = int(f)
                ok = f.lstrip("-").isdigit() and -2**31 <= v < 2**31
            except ValueError:
                ok = False
            if not ok:
                return (file_name, line_no, kind, False, "bad_value")
        if t == "d":
            try:
                dt.date.fromisoformat(f)
                ok = len(f) == 10
            except ValueError:
                ok = False
            if not ok:
                return (file_name, line_no, kind, False, "bad_value")
    return (file_name, line_no, kind, True, None)


def test_ingest_matches_a_python_csv_parser(spark, sf001):
    got = increments.ingest_delivered_extracts(spark, sf001).collect()
    lines = duck_rows("SELECT file_name, line_no, line FROM extract_lines", sf001)
    expected = [e for e in (_expected_parse(*r) for r in lines) if e is not None]
    assert sorted((r["file_name"], r["line_no"], r["kind"], r["accepted"], r["reason"]) for r in got) == \
        sorted(expected, key=lambda r: (r[0], r[1]))
    for r in got:
        if r["accepted"]:
            values = json.loads(r["fields"])
            assert len(values) == (9 if r["kind"] == "sales" else 7)


def test_quoted_fields_and_odd_lines(spark):
    # Made-up delivery lines covering quotes, escaped quotes, a BOM and carriage returns.
    rows = [
        ("source_crm/cust_info_20250105_n00.csv", 1, "﻿cst_id,cst_key,a,b,c,d,e\r"),
        ("source_crm/cust_info_20250105_n00.csv", 2, '7,CU7,"Smith, Jr.","O""Neil",M,F,2025-01-04\r'),
        ("source_crm/cust_info_20250105_n00.csv", 3, "8,CU8,,,M,F,2025/01/04"),
        ("source_crm/cust_info_20250105_n00.csv", 4, "9,CU9,a,b,M,F"),
        ("source_crm/cust_info_20250105_n00.csv", 5, "\r"),
        ("source_crm/sales_details_20250105_n00.csv", 2, "SO1,PK,1,20250101,20250102,20250103,10,1O,10"),
        ("source_crm/sales_details_20250105_n00.csv", 3, "SO1,PK,1,20250101,20250102,20250103,10,1,10,extra"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in deliveries.to_report(deliveries.parse_deliveries(lines)).collect()
           if r["file_name"].startswith("source_crm/cust")}
    assert set(got) == {2, 3, 4}
    assert json.loads(got[2]["fields"]) == {"cst_id": 7, "cst_key": "CU7", "cst_firstname": "Smith, Jr.",
                                            "cst_lastname": 'O"Neil', "cst_marital_status": "M", "cst_gndr": "F",
                                            "cst_create_date": "2025-01-04"}
    assert (got[3]["accepted"], got[3]["reason"]) == (False, "bad_value")
    assert (got[4]["accepted"], got[4]["reason"]) == (False, "field_count")
    sales = {r["line_no"]: r["reason"] for r in deliveries.parse_deliveries(lines).where("kind = 'sales'").collect()}
    assert sales == {2: "bad_value", 3: "field_count"}


def test_quarantine_summary_counts_the_parse(spark, sf001):
    got = {(r["file_name"], r["outcome"]): r["lines"]
           for r in increments.delivery_quarantine_summary(spark, sf001).collect()}
    parsed = increments.ingest_delivered_extracts(spark, sf001).collect()
    exp = {}
    for r in parsed:
        key = (r["file_name"], "accepted" if r["accepted"] else r["reason"])
        exp[key] = exp.get(key, 0) + 1
    assert got == exp


def _bag(df):
    return normalise(tuple(r) for r in df.collect())


def test_sales_appends_are_exactly_once(spark, sf001):
    state = tempfile.mkdtemp(prefix="strata-test-appends-")
    parsed = deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001))
    delivered = deliveries.accepted_sales(parsed)
    files = sorted(r[0] for r in delivered.select("file_name").distinct().collect())
    # Apply the first files, then simulate a crash that wrote a file's data but not its ledger row.
    increments.apply_sales_deliveries(spark, delivered.where(F.col("file_name").isin(files[:3])), state)
    crashed = delivered.where(F.col("file_name") == files[3])
    (crashed.select(*[c for c in crashed.columns if c not in ("file_name", "line_no")],
                    F.col("file_name").alias("delivery"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery")
     .parquet(f"{state}/data"))
    assert increments.appended_sales(spark, state).count() == \
        delivered.where(F.col("file_name").isin(files[:3])).count()
    increments.apply_sales_deliveries(spark, delivered, state)
    increments.apply_sales_deliveries(spark, delivered, state)
    once = tempfile.mkdtemp(prefix="strata-test-appends-")
    increments.apply_sales_deliveries(spark, delivered, once)
    assert _bag(increments.appended_sales(spark, state)) == _bag(increments.appended_sales(spark, once))
    assert increments.appended_sales(spark, once).count() == delivered.count()


def test_incremental_sales_load_is_stable(spark, sf001):
    first = increments.incremental_sales_load(spark, sf001)
    n = first.count()
    again = increments.incremental_sales_load(spark, sf001)
    assert again.count() == n
    assert n == read_source(spark, sf001, "sales_details").count() + deliveries.accepted_sales(
        deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001))).count()
    delivered = deliveries.accepted_sales(deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001)))
    for r in delivered.select("file_name", "sls_extract_ts").distinct().collect():
        day = r["file_name"].split("_")[-2]
        assert r["sls_extract_ts"] == dt.datetime.strptime(day, "%Y%m%d")


def test_customer_merge_laws(spark, sf001):
    raw = read_source(spark, sf001, "cust_info")
    delivered = deliveries.accepted_customers(
        deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001)))
    at_once = increments.upsert_customers(spark, sf001)
    files = sorted(r[0] for r in delivered.select("file_name").distinct().collect())
    state = increments.customer_state(raw)
    for f in files:
        state = increments.merge_customer_batch(state, delivered.where(F.col("file_name") == f)).checkpoint()
    twice = increments.merge_customer_batch(state, delivered.where(F.col("file_name") == files[-1]))
    cols = at_once.columns
    assert _bag(state.select(*cols)) == _bag(at_once)
    assert _bag(twice.select(*cols)) == _bag(at_once)
    assert _bag(increments.merge_customers(increments.customer_candidates(raw))) == \
        _bag(silver.clean_customers(raw))


def test_upsert_sales_lines_matches_sql_and_batching(spark, sf001):
    raw = read_source(spark, sf001, "sales_details")
    whole = increments.upsert_sales_lines(spark, sf001)
    assert_same_rows(whole, duck_rows(oracle.UPSERT_SALES_LINES_SQL, sf001))
    a = raw.where(F.abs(F.hash("sls_ord_num")) % 3 == 0)
    b = raw.where(F.abs(F.hash("sls_ord_num")) % 3 != 0)
    step = increments.merge_sales_lines(increments.merge_sales_lines(b), a, a)
    assert _bag(step) == _bag(whole)


def test_table_merges_are_idempotent_and_order_free(spark, sf001):
    raw = read_source(spark, sf001, "sales_details")
    a = raw.where(F.abs(F.hash("sls_prd_key")) % 2 == 0)
    b = raw.where(F.abs(F.hash("sls_prd_key")) % 2 == 1)
    forward, backward = (tempfile.mkdtemp(prefix="strata-test-merge-") for _ in range(2))
    for batch in (a, b, a):
        increments.merge_sales_batch(spark, forward, batch)
    for batch in (b, a):
        increments.merge_sales_batch(spark, backward, batch)
    expected = _bag(increments.merge_sales_lines(raw))
    assert _bag(read_buckets(spark, forward, SALES_DETAILS)) == expected
    assert _bag(read_buckets(spark, backward, SALES_DETAILS)) == expected
    assert current_version(spark, forward) == 3

    one_order = raw.where(F.col("sls_ord_num") == raw.agg(F.max("sls_ord_num")).first()[0])
    increments.merge_sales_batch(spark, forward, one_order)
    assert len(list(Path(forward, "v00000004").glob("bucket=*"))) == 1
    assert _bag(read_buckets(spark, forward, SALES_DETAILS)) == expected

    cust_raw = read_source(spark, sf001, "cust_info")
    delivered = deliveries.accepted_customers(
        deliveries.parse_deliveries(increments.read_extract_lines(spark, sf001)))
    files = sorted(r[0] for r in delivered.select("file_name").distinct().collect())
    table = tempfile.mkdtemp(prefix="strata-test-merge-")
    for f in files + files[-2:]:
        increments.merge_customer_delivery(spark, table, delivered.where(F.col("file_name") == f), raw=cust_raw)
    cols = increments.upsert_customers(spark, sf001).columns
    got = read_buckets(spark, table, increments.CUSTOMER_STATE_SCHEMA).select(*cols)
    assert _bag(got) == _bag(increments.upsert_customers(spark, sf001))
