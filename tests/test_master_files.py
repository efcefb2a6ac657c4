"""Delivery files with moving columns, against a plain parser."""

from __future__ import annotations

import csv
import datetime as dt
import re

from strata.plans import increments
from strata.sources import master_files, schemas
from tests.conftest import duck_rows


def _fits(text, kind):
    if text is None or kind == "string":
        return True
    if kind == "date":
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and bool(dt.date.fromisoformat(text))
        except ValueError:
            return False
    return bool(re.fullmatch("-?[0-9]+", text)) and abs(int(text)) < 2 ** (31 if kind == "int" else 63)


def _plain(rows):
    lines = {}
    for name, number, line in rows:
        line = line.removeprefix("﻿").removesuffix("\r")
        lines.setdefault(name, {})[number] = [f or None for f in next(csv.reader([line]))] if line else None
    out = []
    for name, parts in lines.items():
        table = next(t for t in master_files.TARGETS if t in name.lower())
        header, fields = parts[1], schemas.SOURCES[table][1].fields
        for number, values in parts.items():
            if number == 1 or values is None:
                continue
            if len(values) != len(header):
                out.append((name, number, table, False, "field_count", None, None, None))
                continue
            row = dict(zip(header, values))
            known = [row.get(f.name) for f in fields]
            if known[0] is None or not all(_fits(v, f.dataType.simpleString()) for v, f in zip(known, fields)):
                out.append((name, number, table, False, "bad_value", None, None, None))
                continue
            extra = [(h, v) for h, v in zip(header, values) if h not in {f.name for f in fields}]
            out.append((name, number, table, True, None, known, [h for h, _ in extra], [v for _, v in extra]))
    return sorted(out, key=lambda r: r[:2])


def test_master_files_equal_plain_parser(spark, sf001):
    got = sorted((tuple(r) for r in increments.ingest_master_files(spark, sf001).collect()), key=lambda r: r[:2])
    want = _plain(duck_rows("SELECT file_name, line_no, line FROM master_lines", sf001))
    assert len(got) == len(want)
    assert got == want
    assert any(r[6] for r in got) and {r[4] for r in got} >= {None, "field_count"}
    table = spark.read.parquet(f"{increments.state_for(spark, 'master_files', sf001)}/bronze/prd_info")
    assert table.where("exists(extra, e -> e.extra_names = 'prd_weight_g') and prd_cost is not null").count() > 0


def test_values_that_do_not_fit(spark):
    """Made-up files: one with moved and new columns, one in its old layout."""
    lines = {"erp/CUST_AZ12_1.csv": ["\ufeffGEN,BDATE,CID,NEW\r", "M,1990-02-30,A1,\r", ",1990-02-28,A1,7\r", "M,,,7\r", "", 'F,,"A,2",'],
             "crm/prd_info_2.csv": ["prd_id,prd_cost", "1,1O", "2,-5", "99999999999999999999,1", "3,3000000000", "4"]}
    rows = [(name, i + 1, line) for name, part in lines.items() for i, line in enumerate(part)]
    parsed = master_files.parse_master_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = {(r.file_name, r.line_no): (r.reason, r.known if r.reason is None else None) for r in parsed.collect()}
    assert got == {(r[0], r[1]): (r[4], r[5]) for r in _plain(rows)}
    assert sorted(str(reason) for reason, _ in got.values()) == ["None"] * 3 + ["bad_value"] * 5 + ["field_count"]
