"""Profiles, gates and audits against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import oracle, quality
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "summary_stats": (quality.summary_stats, oracle.SUMMARY_STATS_SQL),
    "table_profile": (quality.table_profile, oracle.TABLE_PROFILE_SQL),
    "null_counts": (quality.null_counts, oracle.NULL_COUNTS_SQL),
    "duplicate_keys": (quality.duplicate_keys, oracle.DUPLICATE_KEYS_SQL),
    "distinct_rows": (quality.distinct_rows, oracle.DISTINCT_ROWS_SQL),
    "distinct_sample": (quality.distinct_sample, oracle.DISTINCT_SAMPLE_SQL),
    "snake_case_columns": (quality.snake_case_columns, oracle.SNAKE_CASE_COLUMNS_SQL),
    "load_metadata_stamp": (quality.load_metadata_stamp, oracle.LOAD_METADATA_STAMP_SQL),
    "natural_key_gate": (quality.natural_key_gate, oracle.NATURAL_KEY_GATE_SQL),
    "customer_dedup_audit": (quality.customer_dedup_audit, oracle.CUSTOMER_DEDUP_AUDIT_SQL),
    "country_mapping_audit": (quality.country_mapping_audit, oracle.COUNTRY_MAPPING_AUDIT_SQL),
    "gender_source_conflicts": (quality.gender_source_conflicts, oracle.GENDER_SOURCE_CONFLICTS_SQL),
    "repair_audit": (quality.repair_audit, oracle.REPAIR_AUDIT_SQL),
    "orphan_keys_report": (quality.orphan_keys_report, oracle.ORPHAN_KEYS_REPORT_SQL),
    "category_coverage_gaps": (quality.category_coverage_gaps, oracle.CATEGORY_COVERAGE_GAPS_SQL),
    "source_quality_scorecard": (quality.source_quality_scorecard, oracle.SOURCE_QUALITY_SCORECARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), duck_rows(sql, sf001))
