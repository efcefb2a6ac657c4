"""Parsing of raw daily CSV deliveries held as text lines.

Each line of a delivered file is one row (``file_name``, ``line_no``, ``line``). Lines are
split and typed with column expressions only, so parsing runs inside whole-stage code
generation on every executor. Lines that do not fit the declared schema are kept with a
reason instead of being dropped, so they can be quarantined and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import schemas

SALES_KIND, CUSTOMER_KIND = "sales", "customer"
# Substrings of a file name that identify the kind of delivery.
KIND_MARKERS = {SALES_KIND: "sales_details", CUSTOMER_KIND: "cust_info"}
KIND_SCHEMAS = {SALES_KIND: schemas.SALES_DELIVERED, CUSTOMER_KIND: schemas.CUST_INFO}

# A comma followed by an even number of double quotes up to the end of the line lies
# outside quotes and therefore separates fields.
# Possessive repeats keep the search off the stack however many quotes a line has.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BYTE_ORDER_MARK = "\ufeff"


def file_kind(file_name: Column) -> Column:
    expr = None
    for kind, marker in KIND_MARKERS.items():
        cond = file_name.contains(marker)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), line.substr(F.lit(2), F.lit(2**31 - 1))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(line: Column) -> Column:
    """Fields split on commas outside quotes; quoted fields unquoted, empty fields NULL."""
    raw = F.split(line, FIELD_SEPARATOR, -1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).otherwise(f)
        return F.when(f == "", F.lit(None)).otherwise(value)

    return F.transform(raw, unquote)


def typed_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The typed value of a field and whether a non-empty field failed to convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(name))
    elif isinstance(dtype, T.DateType):
        value = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    else:
        value = text
    return value.cast(dtype), text.isNotNull() & value.isNull()


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the data lines of one kind of file into typed values with an outcome per line."""
    schema = KIND_SCHEMAS[kind]
    body = (lines.where(file_kind(F.col("file_name")) == kind)
            .withColumn("__line", clean_line(F.col("line")))
            .where((F.col("line_no") != 1) & (F.col("__line") != ""))
            .withColumn("__f", split_fields(F.col("__line"))))
    typed, bad = [], []
    for i, field in enumerate(schema.fields):
        value, failed = typed_value(F.col("__f")[i], field.dataType)
        typed.append(value.alias(field.name))
        bad.append(failed)
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    count_ok = F.size("__f") == len(schema.fields)
    reason = F.when(~count_ok, F.lit("field_count")).when(any_bad, F.lit("bad_value"))
    return body.select("file_name", "line_no", F.lit(kind).alias("kind"), reason.alias("reason"),
                       F.struct(*typed).alias("typed"))


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Every data line of every delivered file with kind, outcome, reason and typed values.

    Columns: ``file_name``, ``line_no``, ``kind``, ``accepted``, ``reason`` and ``typed``
    (a struct per kind, NULL fields where absent). Headers and empty lines are skipped.
    """
    parts = [parse_kind(lines, k) for k in KIND_SCHEMAS]
    sales = parts[0].withColumnRenamed("typed", "sales")
    customers = parts[1].withColumnRenamed("typed", "customer")
    out = sales.unionByName(customers, allowMissingColumns=True)
    return out.withColumn("accepted", F.col("reason").isNull())


def to_report(parsed: DataFrame) -> DataFrame:
    """The parse outcomes with accepted values as JSON text (NULL fields written as null)."""
    typed = F.when(F.col("kind") == SALES_KIND, F.to_json("sales", {"ignoreNullFields": "false"})) \
        .otherwise(F.to_json("customer", {"ignoreNullFields": "false"}))
    return parsed.select("file_name", "line_no", "kind", "accepted", "reason",
                         F.when(F.col("accepted"), typed).alias("fields"))


def delivery_day(file_name: Column) -> Column:
    """The delivery day named by the ``_yyyyMMdd_`` part of a file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})(?:_|\.)", 1), "yyyyMMdd")


def accepted_sales(parsed: DataFrame) -> DataFrame:
    """Accepted sales lines as sales rows stamped with their delivery day at midnight."""
    rows = parsed.where(F.col("accepted") & (F.col("kind") == SALES_KIND))
    ts = F.to_timestamp_ntz(F.date_format(delivery_day(F.col("file_name")), "yyyy-MM-dd"))
    return rows.select("file_name", "line_no", "sales.*", ts.alias("sls_extract_ts"))


def accepted_customers(parsed: DataFrame) -> DataFrame:
    """Accepted customer lines as raw customer rows, with their file and line."""
    rows = parsed.where(F.col("accepted") & (F.col("kind") == CUSTOMER_KIND))
    return rows.select("file_name", "line_no", "customer.*")
