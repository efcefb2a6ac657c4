"""State across sessions, failed inputs, headed CSV files, many quotes, long chains and late categories."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from strata.operators.components import component_labels
from strata.plans import forecast, loads
from strata.sources import schemas, tables
from strata.sources.deliveries import split_fields

_SESSION = """
import sys
from strata.session import work_dir
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
print("STATE", work_dir(spark, "ledger"))
"""


def test_state_folder_is_the_same_in_every_session(tmp_path):
    seen = {subprocess.run([sys.executable, "-c", _SESSION, str(tmp_path)], capture_output=True, text=True,
                           cwd=os.getcwd(), timeout=120).stdout.partition("STATE")[2].strip() for _ in range(2)}
    assert seen == {f"{tmp_path}/strata/ledger"}


def test_a_vanished_source_fails_all_that_reads_it(spark, sf0001, tmp_path):
    source, warehouse = tmp_path / "source", str(tmp_path / "warehouse")
    source.mkdir()
    for name in schemas.SOURCES:
        (source / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    landed = loads.run_bronze(spark, str(source), warehouse)
    cleaned = loads.run_silver(spark, warehouse, upstream=landed)
    assert {r[1] for r in loads.run_gold(spark, warehouse, upstream=cleaned)} == {"ok"}
    (source / "cust_az12.parquet").unlink()
    landed = loads.run_bronze(spark, str(source), warehouse)
    cleaned = loads.run_silver(spark, warehouse, upstream=landed)
    bad = schemas.bronze_name("cust_az12")
    assert [r[0] for r in landed if r[1] == "failed"] == [r[0] for r in cleaned if r[1] == "failed"] == [bad]
    gold = {r[0]: r for r in loads.run_gold(spark, warehouse, upstream=cleaned)}
    assert (gold["dim_customer"][1], gold["dim_product"][1], gold["fact_sales"][1]) == ("failed", "ok", "failed")
    assert "cust_az12.parquet" in gold["dim_customer"][3]


def test_csv_columns_go_by_name(spark, tmp_path):
    path = tmp_path / "cust_az12.csv"
    path.write_text("CID,GEN,BDATE\nA1, M ,2000-01-02\nA2,   ,x\nA3,F,\n")
    schema = schemas.SOURCES["cust_az12"][1]
    good, rejected = tables.read_headed_csv(spark, str(path), schema)
    assert [(r.CID, r.BDATE, r.GEN) for r in good.orderBy("CID").collect()] == [
        ("A1", dt.date(2000, 1, 2), " M "), ("A3", None, "F")]
    assert [(r.CID, r.reject_reason) for r in rejected.collect()] == [("A2", "bad_value:BDATE")]
    path.write_text("CID,GEN\nA1,M\n")
    with pytest.raises(ValueError, match="BDATE"):
        tables.read_headed_csv(spark, str(path), schema)


def test_a_field_with_thousands_of_quotes(spark):
    line = '1,"' + '""' * 20_000 + '",x'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first().f
    assert fields == ["1", '"' * 20_000, "x"]


@pytest.mark.parametrize("order", ["smallest last", "shuffled"])
def test_long_chains_need_few_rounds(spark, order):
    nodes = list(range(1, 1000)) + [0]
    if order == "shuffled":
        random.Random(1).shuffle(nodes)
    labels, rounds = component_labels(spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long"))
    assert rounds <= 20 and {r.label for r in labels.collect()} == {0}


def test_a_flat_history_forecasts_flat(spark):
    rows = [("old", dt.date(2020, m, 1), 50) for m in range(1, 13)] + [("new", dt.date(2020, m, 1), 100) for m in (10, 11, 12)]
    got = forecast.trend_forecast(spark.createDataFrame(rows, "category_name string, order_month date, revenue long"))
    assert {(r.category_name, r.revenue_forecast) for r in got.collect()} == {("old", 50), ("new", 100)}
