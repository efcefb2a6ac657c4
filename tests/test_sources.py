"""Readers, writers, schema enforcement and small helpers on made-up files and rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import rules
from strata.operators.dedup import current_rows, project
from strata.operators.ordering import newest_first
from strata.plans.loads import publish
from strata.sources import tables


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_manifest_ingest_and_inference(spark):
    root = tempfile.mkdtemp(prefix="strata-test-manifest-")
    # Made-up extracts with CRLF line ends and no final newline.
    _write(f"{root}/source_crm/prd_info.csv",
           "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
           "210,CO-RF-FR-R92B-58,HL Road Frame,,R ,2003-07-01,\r\n211,CO-RF-FR-R92R-58,HL Road Frame,12,S ,2003-07-01,2004-01-01")
    _write(f"{root}/source_erp/PX_CAT_G1V2.csv", "ID,CAT,SUBCAT,MAINTENANCE\r\nCO_RF,Components,Road Frames,Yes")
    got = tables.ingest_manifest(spark, root, {"source_crm": ["prd_info"], "source_erp": ["PX_CAT_G1V2"]})
    assert set(got) == {"source_crm_prd_info", "source_erp_px_cat_g1v2"}
    prd = got["source_crm_prd_info"]
    assert dict(prd.dtypes)["prd_start_dt"] == "date"
    assert dict(prd.dtypes)["prd_cost"] == "int"
    rows = sorted(prd.collect(), key=lambda r: r["prd_id"])
    assert rows[0]["prd_line"] == "R " and rows[0]["prd_cost"] is None and rows[0]["prd_end_dt"] is None


def test_enforce_schema_splits_good_and_rejected(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType()),
                           T.StructField("name", T.StringType())])
    df = spark.createDataFrame([("1", "2024-01-01", "a"), ("x", "2024-01-01", "b"), ("3", "", "c"),
                                ("4", "2024-13-01", "d")], "id string, d string, name string")
    good, rejected = tables.enforce_schema(df, schema)
    assert sorted(tuple(r) for r in good.collect()) == [(1, dt.date(2024, 1, 1), "a"), (3, None, "c")]
    assert sorted((r["id"], r["reject_reason"]) for r in rejected.collect()) == [("4", "bad_value:d"),
                                                                                ("x", "bad_value:id")]


def test_rows_with_another_number_of_fields_are_set_aside(spark, tmp_path):
    _write(f"{tmp_path}/cats.csv", 'CAT,ID,MAINTENANCE,SUBCAT\r\n"A, a",1,Yes,x\r\nB,2\r\nC,3,No,extra,more\r\n,4,,\r\n')
    good, rejected = tables.read_headed_csv(spark, f"{tmp_path}/cats.csv", tables.schemas.PX_CAT_G1V2)
    assert sorted(map(tuple, good.collect())) == [("1", "A, a", "x", "Yes"), ("4", None, None, None)]
    assert good.select("ID").count() == 2 and good.count() == 2
    found = {r.record.strip(): r.reject_reason for r in rejected.collect()}
    assert found == {"B,2": "field_count", "C,3,No,extra,more": "field_count"}


def test_publish_isolates_a_failing_table(spark):
    wh = tempfile.mkdtemp(prefix="strata-test-publish-")

    def broken():
        raise FileNotFoundError("source missing")

    rows = publish({"good": lambda: spark.range(3), "bad": broken}, wh, "bronze")
    assert rows[0] == ("good", "ok", 3, None)
    assert rows[1][:3] == ("bad", "failed", None) and "source missing" in rows[1][3]
    assert tables.promote(spark, wh, "good", "bronze", "silver") == 3
    assert tables.read_layer(spark, wh, "silver", ["good"])["good"].count() == 3


def test_sql_over_frames(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert tables.sql(spark, "SELECT sum(x) AS s FROM {t}", t=df).first()["s"] == 3


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), None), (2, None, None), (3, dt.date(2024, 2, 1),
                                dt.date(2024, 3, 1))], "id int, start date, finish date")
    assert [r["id"] for r in newest_first(df, "start", tie_break=["id"]).collect()] == [3, 1, 2]
    assert [r["id"] for r in newest_first(df, "start", n=1).collect()] == [3]
    assert sorted(r["id"] for r in current_rows(df, "finish").collect()) == [1, 2]
    assert project(df, {"key": "id", "begin": "start"}).columns == ["key", "begin"]
    flags = df.select("id", rules.in_order("start", "finish").alias("strict"),
                      rules.in_order("start", "finish", open_ended_ok=True).alias("open")).collect()
    assert {r["id"]: (r["strict"], r["open"]) for r in flags} == {1: (False, True), 2: (False, False),
                                                                  3: (True, True)}
    codes = spark.createDataFrame([(" M",), ("m",)], "c string")
    assert [r[0] for r in codes.select(rules.decode_prefix("c", rules.CRM_GENDER_PREFIXES)).collect()] == \
        ["Unknown", "Male"]
    assert [r[0] for r in codes.select(rules.decode_prefix("c", rules.CRM_GENDER_PREFIXES, trim=True)).collect()] == \
        ["Male", "Male"]
    assert df.select(rules.fill_null("finish", dt.date(9999, 12, 31)).alias("f")).where(
        F.col("f") == dt.date(9999, 12, 31)).count() == 2
