"""Load drift and customer base changes against exact figures."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest

from strata.plans import load_drift, sketches
from strata.sources.schemas import SALES_DETAILS
from strata.sources.tables import read_source
from tests.conftest import assert_same_rows, duck_rows


def _check_drift(rows, found):
    """``rows``: (month, value or None); ``found``: one result row per month."""
    loads = {}
    for month, value in rows:
        loads.setdefault(month, []).append(value)
    before = None
    assert len(found) == len(loads)
    for month in sorted(loads):
        values, r = sorted(v for v in loads[month] if v is not None), found[month]
        assert r.lines == len(loads[month]) and r.null_share == pytest.approx(1 - len(values) / r.lines)
        if not values:
            assert (r.p50, r["p90"], r["shift"]) == (None, None, None)
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert bisect.bisect_left(values, v) / len(values) <= q + 0.01 and bisect.bisect_right(values, v) / len(values) >= q - 0.01
        if before is None:
            assert r["shift"] is None
        else:
            exact = max(abs(bisect.bisect_right(values, x) / len(values) - bisect.bisect_right(before, x) / len(before))
                        for x in set(values) | set(before))
            assert abs(r["shift"] - exact) <= 0.02
        before = values


def test_drift_is_within_its_error(spark, sf001):
    rows = read_source(spark, sf001, "sales_details")
    found = load_drift.sales_load_drift(spark, sf001).collect()
    for column in load_drift.COLUMNS:
        plain = [(r[0], r[1]) for r in rows.selectExpr("trunc(to_date(sls_extract_ts), 'month')", column).collect()]
        _check_drift(plain, {r.extract_month: r for r in found if r.column_name == column})


def test_later_loads_leave_earlier_ones_unread(spark, tmp_path):
    """Invented loads, one without any value; the second call sees only lines from the newest month on."""
    rng = random.Random(1)
    rows = [(dt.datetime(2024, m, 1 + i % 28), None if m == 3 else int(rng.gauss(100 * m, 40))) for m in (1, 2, 3, 5) for i in range(3000)]
    line = "'o' sls_ord_num, 'p' sls_prd_key, 1L sls_cust_id, 1 sls_order_dt, 1 sls_ship_dt, 1 sls_due_dt, "
    table = spark.createDataFrame(rows, "t timestamp_ntz, v int").selectExpr(
        *[c.strip() for c in line.split(",")[:-1]], "v sls_sales", "v sls_quantity", "v sls_price", "t sls_extract_ts").to(SALES_DETAILS)
    path = str(tmp_path / "summaries")
    assert len(load_drift.update_summaries(spark, table.where("sls_extract_ts < '2024-03-10'"), path)) == 3
    assert sorted(load_drift.update_summaries(spark, table, path)) == [2024 * 12 + 3, 2024 * 12 + 5]
    from strata.sources.tables import read_buckets
    found = load_drift.compare_loads(read_buckets(spark, path, load_drift.SUMMARY_SCHEMA)).where("column_name = 'sls_sales'").collect()
    _check_drift([(t.date().replace(day=1), v) for t, v in rows], {r.extract_month: r for r in found})


def test_customer_base_changes(spark, sf001, monkeypatch):
    exact = duck_rows(sketches.CUSTOMER_BASE_CHANGES_SQL, sf001)
    assert_same_rows(sketches.customer_base_changes(spark, sf001), exact)  # small quarters are exact
    monkeypatch.setattr(sketches, "THETA_LG_K", 10)
    sizes = {row[0]: row[1:] for row in exact}
    for row in sketches.customer_base_changes(spark, sf001).collect():
        active, gained, kept, lost = sizes[row.order_quarter]
        assert all(abs(a - b) <= 0.15 * (active + lost) for a, b in zip(row[1:], sizes[row.order_quarter], strict=True))
