"""Streams that ignore re-sent lines and that pair two kinds of deliveries, in batches of any size."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.increments import read_extract_lines
from strata.sources.deliveries import delivery_day
from strata.sources.schemas import SALES_DETAILS
from strata.sources.tables import read_source
from strata.streaming import first_lines, jobs, paired
from tests.conftest import normalise


def _bag(rows):
    return normalise(tuple(r) for r in rows)


def _kept_one_by_one(rows, days=30):
    def place(row):
        rest = [v for c, v in zip(row.__fields__, row, strict=True) if c != "sls_extract_ts"]
        return row.sls_extract_ts, [(v is None, v or 0) for v in rest[2:]]

    last, kept = {}, []
    for row in sorted(rows, key=place):
        key = row.sls_ord_num, row.sls_prd_key
        if key not in last or row.sls_extract_ts - last[key] > dt.timedelta(days=days):
            last[key] = row.sls_extract_ts
            kept.append(row)
    return _bag(kept)


@pytest.fixture(scope="module")
def resent(spark, sf0001):
    """Sales lines, some of them invented copies that are sent again after 0, 20, 30, 40 and 61 days."""
    rows = read_source(spark, sf0001, "sales_details").where("crc32(sls_ord_num) % 8 = 0")
    again = rows.where("crc32(sls_prd_key) % 3 = 0").withColumn("days", F.explode(F.array(*map(F.lit, (0, 20, 30, 40, 61)))))
    again = again.withColumn("sls_extract_ts", F.col("sls_extract_ts") + F.expr("make_dt_interval(days)")).withColumn(
        "sls_price", F.when(F.col("days") != 20, F.col("sls_price"))).drop("days")
    return spark.createDataFrame(rows.unionByName(again).collect(), SALES_DETAILS)


@pytest.mark.parametrize("files", [1, 3])
def test_copies_within_the_period_are_ignored(spark, resent, tmp_path, files):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    times = sorted(r[0] for r in resent.select("sls_extract_ts").collect())
    ends = [dt.datetime(1, 1, 1), *[times[len(times) * k // files] for k in range(1, files)], times[-1]]
    for low, high in zip(ends, ends[1:], strict=False):
        part = resent.where(F.col("sls_extract_ts").between(low + dt.timedelta(microseconds=1), high))
        part.coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a restart without new files changes nothing
            first_lines.first_lines_stream(spark, source, table, progress, max_files_per_trigger=1)
    assert _bag(first_lines.read_first_lines(spark, table).collect()) == _kept_one_by_one(resent.collect())


def test_repeated_batch_replaces_what_it_wrote(spark, resent, tmp_path):
    """A stop after the data of a batch is written, but before the batch is noted, repeats no line."""
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    resent.coalesce(1).write.parquet(source)
    first_lines.first_lines_stream(spark, source, table, progress)
    (tmp_path / "progress/progress/commits/0").unlink()
    (tmp_path / "progress/progress/commits/.0.crc").unlink(missing_ok=True)
    first_lines.first_lines_stream(spark, source, table, progress)
    assert _bag(first_lines.read_first_lines(spark, table).collect()) == _kept_one_by_one(resent.collect())


def _pairs_by_hand(lines):
    sales, customers = paired.sales_side(lines).collect(), paired.customer_side(lines).collect()
    out = []
    for s in sales:
        mates = [c for c in customers if s.sls_cust_id is not None and c.cst_id == s.sls_cust_id
                 and abs(c.known - s.sold) <= dt.timedelta(days=3)]
        out += [(*s[:4], c.customer_file, c.customer_line_no, c.cst_key) for c in mates] or [(*s[:4], None, None, None)]
    return _bag(out)


def test_sales_pair_with_customers_delivered_near_them(spark, sf001):
    expected = _pairs_by_hand(read_extract_lines(spark, sf001))
    assert any(r[4] for r in expected) and not all(r[4] for r in expected)
    for _ in range(2):
        assert _bag(jobs.stream_sales_with_customers(spark, sf001).collect()) == expected


def test_pairing_file_by_file_equals_one_batch(spark, sf0001, tmp_path):
    lines = read_extract_lines(spark, sf0001).withColumn("day", delivery_day(F.col("file_name")))
    days = sorted(r[0] for r in lines.select("day").distinct().collect())
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    cuts = [days[: len(days) // 2], days[len(days) // 2 : -1], days[-1:]]
    for part in filter(None, cuts):
        lines.where(F.col("day").isin(part)).drop("day").coalesce(1).write.mode("append").parquet(source)
        paired.pair_stream(spark, source, table, progress, max_files_per_trigger=1)
        so_far = spark.read.schema(lines.drop("day").schema).parquet(source)
        assert _bag(paired.read_pairs(spark, source, table).collect()) == _pairs_by_hand(so_far)
