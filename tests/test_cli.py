"""The command line lists every job and runs one."""

from __future__ import annotations

from strata.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("silver_sales", "dim_customer", "fact_sales", "revenue_by_category_line", "gold_quality_report",
                 "full_refresh_load", "stream_sales_ingest", "customer_identity_clusters", "upsert_sales_lines"):
        assert name in jobs


def test_list_runs(capsys):
    assert main(["list"]) == 0
    assert "revenue_by_category_line" in capsys.readouterr().out


def test_unknown_job_is_refused(spark, sf0001, capsys):
    assert main(["run", "no_such_job", "--source", sf0001]) == 2
