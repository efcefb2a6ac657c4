"""Parsing of product and ERP delivery files whose columns move or grow over time.

Each file names its columns in line 1. Columns that the target table declares are found by
name, wherever they stand, and checked against its types. Others are kept beside them, by
name, so a new column loses nothing before the table knows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import schemas
from strata.sources.deliveries import clean_line, split_fields, typed_value

#: Tables that these files feed; a file belongs to the one that its name contains.
TARGETS = ["prd_info", "cust_az12", "loc_a101", "px_cat_g1v2"]


def target_table(file_name: Column) -> Column:
    """The table that a file name contains, ignoring case; NULL for any other file."""
    return F.coalesce(*[F.when(F.lower(file_name).contains(t), F.lit(t)) for t in TARGETS])


def parse_master_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its outcome and fields.

    Columns: ``file_name``, ``line_no``, ``target_table``, ``reason`` ('field_count', 'bad_value' or
    NULL), ``known`` (text of the target's columns in their order, NULL where the file lacks
    one), ``extra_names`` and ``extra_values``. A line needs as many fields as line 1 of its
    file and a value in the target's first column. Files of no known table are left out.
    """
    cleaned = lines.select("file_name", "line_no", target_table(F.col("file_name")).alias("target_table"),
                           clean_line(F.col("line")).alias("line")).where("target_table is not null")
    # One header per file; its fields name the file's columns.
    headers = cleaned.where("line_no = 1").select("file_name", split_fields(F.col("line")).alias("names"))
    body = (cleaned.where("line_no != 1 and line != ''").join(headers, "file_name", "left")
            .withColumn("fields", split_fields(F.col("line"))))

    def of_target(table: str) -> tuple[Column, Column, Column]:
        fields = schemas.SOURCES[table][1].fields
        texts = [F.get("fields", F.array_position("names", F.lit(f.name)).cast("int") - 1) for f in fields]
        known = [F.when(F.array_contains("names", f.name), text) for f, text in zip(fields, texts, strict=True)]
        bad = [typed_value(text, f.dataType)[1] for f, text in zip(fields, known, strict=True)]
        declared = [f.name for f in fields]
        extra = F.filter(F.arrays_zip("names", "fields"), lambda c: c["names"].isNull() | ~c["names"].isin(declared))
        return F.array(*known), reduce(Column.__or__, bad, known[0].isNull()), extra

    parts = []
    for table in TARGETS:
        known, bad, extra = of_target(table)
        reason = F.when(F.size("fields") != F.coalesce(F.size("names"), F.lit(0)), "field_count").when(bad, "bad_value")
        parts.append(body.where(F.col("target_table") == table).select(
            "file_name", "line_no", "target_table", reason.alias("reason"), known.alias("known"), extra.alias("extra")))
    return reduce(DataFrame.unionByName, parts).select(
        "file_name", "line_no", "target_table", "reason", "known",
        F.transform("extra", lambda c: c["names"]).alias("extra_names"),
        F.transform("extra", lambda c: c["fields"]).alias("extra_values"))


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted rows of one table with its declared types, and its unknown columns, by name, as ``extra``."""
    fields = schemas.SOURCES[table][1].fields
    values = [(F.col("known")[i] if isinstance(f.dataType, T.StringType) else typed_value(F.col("known")[i], f.dataType)[0])
              .alias(f.name) for i, f in enumerate(fields)]
    extra = F.arrays_zip("extra_names", "extra_values").alias("extra")
    return parsed.where((F.col("target_table") == table) & F.col("reason").isNull()).select(
        "file_name", "line_no", *values, extra)
