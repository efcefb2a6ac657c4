"""Layer loads: statuses, full replacement, failure isolation and the full refresh."""

from __future__ import annotations

import os
import shutil
import tempfile

from strata.plans import gold, loads, silver
from strata.sources.schemas import SOURCES
from strata.sources.tables import read_source, read_table
from tests.conftest import normalise


def _bag(df):
    return normalise(tuple(r) for r in df.collect())


def test_full_refresh_writes_every_layer(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="strata-test-wh-")
    rows = loads.run_full_refresh(spark, sf0001, wh)
    assert len(rows) == 15
    assert all(r[2] == "ok" for r in rows), rows
    for layer, name, _, n, err in rows:
        assert read_table(spark, loads.table_path(wh, layer, name)).count() == n
        assert err is None
    bronze = read_table(spark, loads.table_path(wh, "bronze", "source_crm_sales_details"))
    assert _bag(bronze) == _bag(read_source(spark, sf0001, "sales_details"))
    silver_cust = read_table(spark, loads.table_path(wh, "silver", "source_crm_cust_info"))
    assert _bag(silver_cust) == _bag(silver.silver_customers(spark, sf0001))
    dim_p = read_table(spark, loads.table_path(wh, "gold", "dim_product"))
    assert _bag(dim_p) == _bag(gold.dim_product(spark, sf0001))
    fact = read_table(spark, loads.table_path(wh, "gold", "fact_sales"))
    assert fact.count() == gold.fact_sales(spark, sf0001).count()
    # The fact's keys are the keys of the dimensions written in the same run.
    dim_c = read_table(spark, loads.table_path(wh, "gold", "dim_customer"))
    assert fact.join(dim_c, "customer_key", "left_anti").where("customer_key IS NOT NULL").count() == 0
    before = _bag(fact)
    again = loads.run_full_refresh(spark, sf0001, wh)
    assert [r[:4] for r in again] == [r[:4] for r in rows]
    assert _bag(read_table(spark, loads.table_path(wh, "gold", "fact_sales"))) == before


def test_missing_source_fails_only_its_table_and_stops_later_layers(spark, sf0001):
    src = tempfile.mkdtemp(prefix="strata-test-src-")
    for name in SOURCES:
        if name != "loc_a101":
            shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    wh = tempfile.mkdtemp(prefix="strata-test-wh-")
    rows = loads.run_full_refresh(spark, src, wh)
    status = {(r[0], r[1]): r[2] for r in rows}
    assert status[("bronze", "source_erp_loc_a101")] == "failed"
    assert sum(1 for (layer, _), s in status.items() if layer == "bronze" and s == "ok") == 5
    assert all(s == "skipped" for (layer, _), s in status.items() if layer != "bronze")
    failed = [r for r in rows if r[2] == "failed"][0]
    assert failed[3] is None and failed[4]


def test_csv_sources_keep_white_space_and_nulls(spark):
    # A made-up headed CSV with CRLF line ends, a trailing space, an empty field and no final newline.
    src = tempfile.mkdtemp(prefix="strata-test-csv-")
    with open(os.path.join(src, "px_cat_g1v2.csv"), "w", newline="") as fh:
        fh.write("ID,CAT,SUBCAT,MAINTENANCE\r\nAC_BR,Accessories,Bike Racks ,Yes\r\nAC_BS,Accessories,,No")
    df = read_source(spark, src, "px_cat_g1v2", fmt="csv")
    assert sorted(tuple(r) for r in df.collect()) == [("AC_BR", "Accessories", "Bike Racks ", "Yes"),
                                                      ("AC_BS", "Accessories", None, "No")]


def test_gold_load_reports_a_failed_dimension(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="strata-test-wh-")
    loads.run_bronze(spark, sf0001, wh)
    loads.run_silver(spark, wh)
    shutil.rmtree(loads.table_path(wh, "silver", "source_erp_px_cat_g1v2"))
    rows = {r[0]: r for r in loads.run_gold(spark, wh)}
    assert rows["dim_product"][1] == "failed"
    assert rows["fact_sales"][1] == "failed"


def test_gold_gate_refuses_duplicate_natural_keys(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="strata-test-wh-")
    loads.run_bronze(spark, sf0001, wh)
    loads.run_silver(spark, wh)
    # Append a made-up second location row for an existing customer number.
    path = loads.table_path(wh, "silver", "source_erp_loc_a101")
    one = read_table(spark, path).limit(1).collect()[0]
    spark.createDataFrame([(one["CID"], "Elsewhere")], "CID string, CNTRY string").write.mode("append").parquet(path)
    rows = loads.run_gold(spark, wh, require_unique_keys=True)
    assert all(r[1] == "failed" and "natural key" in r[3] for r in rows)
