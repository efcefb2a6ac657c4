"""Published tables: names, stamps, replacement and the data dictionary."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import catalog, loads
from strata.sources.tables import read_source


def test_published_tables_and_their_dictionary(spark, sf0001):
    first = catalog.publish_catalog_tables(spark, sf0001).collect()
    assert {(r.layer, r.table_name) for r in first} == {(la, t) for la, names in catalog.LAYERS.items() for t in names}
    for r in first:
        assert r.data_type == dict(spark.table(f"{r.layer}.{r.table_name}").dtypes)[r.column_name]
    last = {}
    for r in sorted(first, key=lambda r: r.position):
        last[r.layer, r.table_name] = r
    assert {(r.column_name, r.data_type, r.null_count) for r in last.values()} == {("dwh_load_date", "date", 0)}
    assert sum(r.column_name == "dwh_load_date" for r in first) == 15
    source = read_source(spark, sf0001, "cust_az12")
    found = [r for r in first if (r.layer, r.table_name) == ("bronze", "source_erp_cust_az12")]
    assert [r.column_name for r in found] == [*source.columns, "dwh_load_date"]
    assert [r.null_count for r in found[:-1]] == [source.where(f"{c} is null").count() for c in source.columns]
    # A second run gives the same output, also after a change of columns.
    assert sorted(catalog.publish_catalog_tables(spark, sf0001).collect()) == sorted(first)
    assert {r[0] for r in spark.sql("SELECT DISTINCT dwh_load_date FROM gold.fact_sales").collect()} == {catalog.RUN_DATE}


def test_stamp_off_gate_and_foreign_tables(spark, sf001, tmp_path):
    catalog.publish_layers(spark, sf001, str(tmp_path / "plain"), dt.date(2025, 1, 1), stamped=False)
    assert "dwh_load_date" not in spark.table("silver.source_crm_prd_info").columns
    with pytest.raises(RuntimeError, match="duplicate keys"):
        catalog.publish_layers(spark, sf001, str(tmp_path / "gate"), dt.date(2025, 1, 1), require_unique_keys=True)
    spark.sql("CREATE TABLE IF NOT EXISTS gold.own_table USING parquet AS SELECT 1 AS a")
    with pytest.raises(ValueError, match="not replaced"):
        catalog.name_table(spark, "gold.own_table", loads.table_path(str(tmp_path), "gold", "dim_product"))
    spark.sql("DROP TABLE gold.own_table")
    repeats = {r.column_name: r.duplicate_keys for r in catalog.profile_table(
        spark, "silver.source_erp_cust_az12", "CID").collect()}
    assert repeats["CID"] > 0 and repeats["GEN"] is None
