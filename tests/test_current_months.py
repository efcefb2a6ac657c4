"""The incremental monthly table against a full rebuild, for batches in any order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import current_months, increments
from strata.plans.silver import clean_sales
from strata.sources.tables import read_source


def _rebuilt(rows):
    lines = clean_sales(increments.merge_sales_lines(rows))
    return sorted(map(tuple, lines.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.countDistinct("sls_ord_num"), F.countDistinct("sls_cust_id"), F.count("*"),
        F.sum("sls_sales")).collect()), key=repr)


@pytest.fixture
def lines(spark, sf0001):
    """Three batches; the later ones move some lines of the first to another month, customer or amount."""
    rows = read_source(spark, sf0001, "sales_details").where("crc32(sls_ord_num) % 4 = 0")
    later = F.col("sls_extract_ts") + F.expr("interval 500 days")
    moved = (rows.where("crc32(sls_ord_num) % 5 = 0").withColumn("sls_order_dt", F.lit(20230115))
             .withColumn("sls_cust_id", F.lit(7).cast("long")).withColumn("sls_extract_ts", later))
    emptied = rows.where("sls_order_dt between 20200301 and 20200331").withColumn("sls_order_dt", F.lit(None).cast("int")) \
        .withColumn("sls_sales", F.lit(None).cast("int")).withColumn("sls_extract_ts", later)
    return [rows, moved, emptied]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0, 2)])
def test_months_equal_a_full_rebuild(spark, lines, tmp_path, order):
    held, months = str(tmp_path / "lines"), str(tmp_path / "months")
    for k in order:
        increments.merge_sales_batch(spark, held, lines[k])
        if k != 1:  # two merges may be taken over at once
            current_months.bring_months_up_to_date(spark, held, months)
    current_months.bring_months_up_to_date(spark, held, months)
    found = sorted(map(tuple, current_months.current_months(spark, months).collect()), key=repr)
    assert found == _rebuilt(lines[0].unionByName(lines[1]).unionByName(lines[2]))


def test_a_batch_changes_only_its_months(spark, lines, tmp_path):
    held, months = str(tmp_path / "lines"), str(tmp_path / "months")
    increments.merge_sales_batch(spark, held, lines[0])
    assert len(current_months.bring_months_up_to_date(spark, held, months)) > 12
    increments.merge_sales_batch(spark, held, lines[0])  # nothing new
    assert current_months.bring_months_up_to_date(spark, held, months) == []
    late = (lines[0].where("sls_order_dt between 20210501 and 20210531").limit(1).withColumn("sls_ord_num", F.lit("SO-new")))
    increments.merge_sales_batch(spark, held, late)
    assert current_months.bring_months_up_to_date(spark, held, months) == [2021 * 12 + 5]
    assert current_months.bring_months_up_to_date(spark, held, months) == []


def test_registered_job_equals_a_full_rebuild(spark, sf0001):
    rows = increments.incremental_sales_load(spark, sf0001)
    for _ in range(2):
        found = current_months.monthly_revenue_current(spark, sf0001)
        assert sorted(map(tuple, found.collect()), key=repr) == _rebuilt(rows)
