"""Cleansing rules on small made-up rows, including blanks, NULLs and boundary values."""

from __future__ import annotations

import datetime as dt

from strata.plans import silver
from strata.sources import schemas

D = dt.date


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_customer_codes_and_names(spark):
    rows = [
        (1, "CU1", " ada ", "MARY ANN", "M", "m", D(2024, 1, 1)),
        (2, "CU2", "jean-luc", "  ", " M", "female", D(2024, 1, 1)),
        (3, "CU3", None, "o'neil", "s", " F", D(2024, 1, 1)),
        (4, "CU4", "\tx", "", "separated", "x", D(2024, 1, 1)),
        (5, "CU5", "Noor", "Smith, Jr.", None, None, D(2024, 1, 1)),
        (6, "CU6", "a", "b", "D", "Mx", D(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.CUST_INFO)
    got = {r[0]: r[1:] for r in _rows(silver.clean_customers(df), "cst_id", "cst_firstname", "cst_lastname",
                                          "cst_marital_status", "cst_gndr")}
    assert got[1] == ("Ada", "Mary Ann", "Married", "Male")
    assert got[2] == ("Jean-luc", "Unknown", "Unknown", "Female")
    assert got[3] == ("Unknown", "O'neil", "Single", "Unknown")
    assert got[4] == ("\tx", "Unknown", "Single", "Unknown")
    assert got[5] == ("Noor", "Smith, Jr.", "Unknown", "Unknown")
    assert got[6] == ("A", "B", "Unknown", "Male")


def test_customer_newest_version_wins(spark):
    rows = [(1, "CU1", "a", "b", "M", "M", D(2024, 1, 1)), (1, "CU1", "c", "d", "M", "M", D(2024, 3, 1)),
            (1, "CU1", "e", "f", "M", "M", None), (None, "PO123", "x", "y", "M", "M", D(2025, 1, 1)),
            (2, "CU2", "b", "x", "S", "F", D(2024, 5, 1)), (2, "CU2", "a", "x", "S", "F", D(2024, 5, 1)),
            (3, "CU3", "z", "z", "S", "F", None), (3, "CU3", "y", "y", "S", "F", None)]
    df = spark.createDataFrame(rows, schemas.CUST_INFO)
    got = {r[0]: r[1:] for r in _rows(silver.clean_customers(df), "cst_id", "cst_firstname", "cst_create_date")}
    assert got == {1: ("C", D(2024, 3, 1)), 2: ("A", D(2024, 5, 1)), 3: ("Y", None)}


def test_product_rules(spark):
    rows = [(1, "AA-BB-PN-001", "n", None, "R ", D(2024, 1, 1), D(2024, 1, 1)),
            (2, "AA-B", "n", -5, " m", D(2024, 2, 1), D(2024, 1, 1)),
            (3, None, "n", 7, "S", D(2024, 1, 1), None),
            (4, "CO-PE-XY-9", "n", 1, "t", None, D(2024, 1, 1)),
            (5, "CO-PE-XY-9", "n", 1, "Road", D(2024, 1, 1), None),
            (6, "CO-PE-XY-9", "n", 1, None, D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, schemas.PRD_INFO)
    got = {r[0]: r[1:] for r in _rows(silver.clean_products(df), "prd_id", "cat_id", "prd_key", "prd_cost",
                                          "prd_line", "is_valid_dates", "active_flag")}
    assert got[1] == ("AA_BB", "PN-001", 0, "Road", True, False)
    assert got[2] == ("AA_B", "", -5, "Mountain", False, False)
    assert got[3] == (None, None, 7, "Other Sales", False, True)
    assert got[4] == ("CO_PE", "XY-9", 1, "Touring", False, False)
    assert got[5][3] == "Unknown" and got[6][3] == "Unknown"


def test_amount_and_price_repair(spark):
    # (amount, quantity, price) -> (amount out, price out)
    cases = [((20, 2, 10), (20, 10.0)), ((99, 2, 10), (20, 10.0)), ((None, 2, 10), (20, 10.0)),
             ((-20, 2, -10), (20, 10.0)), ((25, 2, None), (25, 12.5)), ((-25, 2, None), (None, None)),
             ((50, 2, 0), (0, 0.0)), ((50, 0, None), (50, None)), ((50, None, -10), (50, None)),
             ((10, -1, 10), (-10, 10.0)), ((1, 1_000_000, 5000), (5_000_000_000, 5000.0))]
    rows = [(f"SO{i}", "P", 1, 20240101, 20240102, 20240103, a, q, p, dt.datetime(2024, 1, 4))
            for i, ((a, q, p), _) in enumerate(cases)]
    df = spark.createDataFrame(rows, schemas.SALES_DETAILS)
    got = {r[0]: r[1:] for r in _rows(silver.clean_sales(df), "sls_ord_num", "sls_sales", "sls_price")}
    for i, (_, expect) in enumerate(cases):
        assert got[f"SO{i}"] == expect, (i, cases[i])


def test_compact_dates_and_sequence(spark):
    cases = [(20240229, D(2024, 2, 29)), (20230229, None), (0, None), (2024011, None), (202401011, None),
             (-20240101, None), (None, None), (19990230, None), (99991231, D(9999, 12, 31))]
    rows = [(f"SO{i}", "P", 1, v, 20240301, 20240302, 1, 1, 1, dt.datetime(2024, 3, 3)) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, schemas.SALES_DETAILS)
    got = {r[0]: r[1:] for r in _rows(silver.clean_sales(df), "sls_ord_num", "sls_order_dt",
                                          "is_valid_date_sequence")}
    for i, (_, expect) in enumerate(cases):
        assert got[f"SO{i}"][0] == expect
    assert got["SO0"][1] is True and got["SO1"][1] is False
    seq = [(20240101, 20240101, 20240101, True), (20240102, 20240101, 20240103, False),
           (20240101, 20240103, 20240102, False), (20240101, None, 20240102, False)]
    rows = [(f"S{i}", "P", 1, o, s, d, 1, 1, 1, dt.datetime(2024, 3, 3)) for i, (o, s, d, _) in enumerate(seq)]
    df = spark.createDataFrame(rows, schemas.SALES_DETAILS)
    got = {r[0]: r[1] for r in _rows(silver.clean_sales(df), "sls_ord_num", "is_valid_date_sequence")}
    assert got == {f"S{i}": e for i, (*_, e) in enumerate(seq)}


def test_demographics_birth_dates_and_gender(spark):
    cases = [(D(2007, 1, 1), True, D(2007, 1, 1)), (D(2007, 1, 2), False, D(2007, 1, 2)),
             (D(1924, 1, 2), True, D(1924, 1, 2)), (D(1924, 1, 1), False, D(1924, 1, 1)),
             (D(2025, 1, 1), False, None), (D(2050, 1, 1), False, None), (None, False, None)]
    rows = [(f"NASCU{i}", b, g) for i, ((b, _, _), g) in
            enumerate(zip(cases, [" f ", "FEMALE", "male", "Mx", "", None, "M"]))]
    df = spark.createDataFrame(rows, "CID string, BDATE date, GEN string")
    got = {r[0]: r[1:] for r in _rows(silver.clean_demographics(df), "CID", "BDATE", "GEN", "is_valid_BDATE")}
    for i, (_, valid, out) in enumerate(cases):
        assert got[f"CU{i}"][0] == out and got[f"CU{i}"][2] == valid, i
    assert [got[f"CU{i}"][1] for i in range(7)] == ["Female", "Female", "Male", "Unknown", "Unknown", "Unknown", "Male"]
    ids = spark.createDataFrame([("NASNAS1", None, None), ("NAS", None, None), ("nasCU1", None, None),
                                 (" NASCU1", None, None)], "CID string, BDATE date, GEN string")
    assert sorted(r[0] for r in silver.clean_demographics(ids).select("CID").collect()) == \
        sorted(["NAS1", "", "nasCU1", " NASCU1"])


def test_locations(spark):
    rows = [("CU-00-1", " us"), ("CU2", "United States"), ("CU3", "de"), ("CU4", " France "), ("CU5", "usa"),
            ("CU6", " "), ("CU7", None), ("CU8", "Deutschland"), ("CU9", "\tDE")]
    got = _rows(silver.clean_locations(spark.createDataFrame(rows, "CID string, CNTRY string")), "CID", "CNTRY")
    assert got == [("CU001", "USA"), ("CU2", "USA"), ("CU3", "Germany"), ("CU4", "France"), ("CU5", "usa"),
                   ("CU6", "Unknown"), ("CU7", "Unknown"), ("CU8", "Deutschland"), ("CU9", "\tDE")]
