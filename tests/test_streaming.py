"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from strata.plans.silver import clean_sales
from strata.sources.tables import read_source
from strata.streaming import sales
from tests.conftest import normalise


def _bag(df):
    return normalise(tuple(r) for r in df.collect())


def _split_source(spark, sf001):
    raw = read_source(spark, sf001, "sales_details")
    first = raw.where(F.abs(F.hash("sls_ord_num")) % 2 == 0)
    rest = raw.where(F.abs(F.hash("sls_ord_num")) % 2 == 1)
    src = tempfile.mkdtemp(prefix="strata-test-stream-src-")
    first.repartition(3).write.mode("append").parquet(src)
    return raw, rest, src


def test_ingest_restart_equals_batch(spark, sf001):
    raw, rest, src = _split_source(spark, sf001)
    out = tempfile.mkdtemp(prefix="strata-test-stream-out-")
    sales.ingest_sales_stream(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1)
    rest.repartition(2).write.mode("append").parquet(src)
    sales.ingest_sales_stream(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1)
    sales.ingest_sales_stream(spark, src, f"{out}/table", f"{out}/ckpt")
    assert _bag(spark.read.parquet(f"{out}/table")) == _bag(clean_sales(raw))


def test_monthly_revenue_restart_equals_batch(spark, sf001):
    raw, rest, src = _split_source(spark, sf001)
    out = tempfile.mkdtemp(prefix="strata-test-stream-out-")
    sales.monthly_revenue_stream(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=2)
    rest.repartition(2).write.mode("append").parquet(src)
    sales.monthly_revenue_stream(spark, src, f"{out}/table", f"{out}/ckpt")
    sales.monthly_revenue_stream(spark, src, f"{out}/table", f"{out}/ckpt")
    assert _bag(spark.read.parquet(f"{out}/table")) == _bag(sales.monthly_revenue_of(clean_sales(raw)))


def test_windowed_revenue_emits_final_days(spark, sf001):
    raw = read_source(spark, sf001, "sales_details")
    src = tempfile.mkdtemp(prefix="strata-test-stream-src-")
    raw.write.parquet(f"{src}/all")
    out = tempfile.mkdtemp(prefix="strata-test-stream-out-")
    sales.windowed_revenue_stream(spark, f"{src}/all", f"{out}/table", f"{out}/ckpt")
    got = {r["extract_day"]: (r["lines"], r["revenue"]) for r in spark.read.parquet(f"{out}/table").collect()}
    cleaned = clean_sales(raw)
    batch = {r["d"]: (r["lines"], r["revenue"]) for r in cleaned.groupBy(F.to_date("sls_extract_ts").alias("d"))
             .agg(F.count("*").alias("lines"), F.sum("sls_sales").cast("long").alias("revenue")).collect()}
    assert got
    latest = max(batch)
    for day, v in got.items():
        assert v == batch[day]
        assert (latest - day).days >= 3


def test_day_windows_ignore_the_session_time_zone(spark):
    import datetime as dt

    rows = [(dt.datetime(2024, 1, 1, 0, 30),), (dt.datetime(2024, 1, 1, 23, 59, 59, 999999),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = [r[0] for r in df.select(sales.utc_day(sales.utc_instant(F.col("t")))).collect()]
            assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 1)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
