"""Table profiling: NULL counts, summary statistics, duplicate keys and samples.

Every profile is a single aggregation pass over the table, producing one row; that row
is turned into one row per column inside Spark (``inline`` over an array of structs),
so nothing but the final small result reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


#: Column that holds the date of the load a row came with.
LOAD_DATE = "dwh_load_date"


def is_numeric(t: T.DataType) -> bool:
    return isinstance(t, _NUMERIC)


def is_text(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.CharType, T.VarcharType))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, per column, the number of NULLs (blank text and NaN are not NULL)."""
    total = F.count(F.lit(1))
    return df.agg(*[(total - F.count(F.col(f"`{c}`"))).cast("long").alias(c) for c in df.columns])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key values occurring in more than one row, with their row counts; NULL is a value."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL)."""
    return df.distinct()


def distinct_sample(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct rows ordered by every column ascending, NULLs first."""
    order = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    return df.distinct().orderBy(*order).limit(n)


def _text(c: Column) -> Column:
    return c.cast("string")


def _column_stats(df: DataFrame, skip_types=()) -> tuple[list[Column], list]:
    """Aggregate expressions per profiled column and, per column, how to read them back."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    plan = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, skip_types):
            continue
        c = F.col(f"`{f.name}`")
        numeric, text = is_numeric(f.dataType), is_text(f.dataType)
        aggs.append(F.count(c).alias(f"__n{i}"))
        if numeric:
            aggs.append(F.avg(c.cast("double")).alias(f"__avg{i}"))
            aggs.append(F.stddev_samp(c.cast("double")).alias(f"__sd{i}"))
        if numeric or text:
            aggs.append(F.min(c).alias(f"__min{i}"))
            aggs.append(F.max(c).alias(f"__max{i}"))
        plan.append((i, f, numeric, text))
    return aggs, plan


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _profile_struct(i: int, f: T.StructField, numeric: bool, text: bool, fields: dict) -> Column:
    parts = {
        "column_name": F.lit(f.name),
        "data_type": F.lit(f.dataType.simpleString()),
        "row_count": F.col("__rows").cast("long"),
        "null_count": (F.col("__rows") - F.col(f"__n{i}")).cast("long"),
        "non_null_count": F.col(f"__n{i}").cast("long"),
        "cnt": F.col(f"__n{i}").cast("long"),
        "mean": F.col(f"__avg{i}") if numeric else _null_double(),
        "stddev": F.col(f"__sd{i}") if numeric else _null_double(),
        "min_value": _text(F.col(f"__min{i}")) if (numeric or text) else _null_string(),
        "max_value": _text(F.col(f"__max{i}")) if (numeric or text) else _null_string(),
    }
    return F.struct(*[v.alias(k) for k, v in parts.items()])


def _unpivot(agg_row: DataFrame, plan, columns: Sequence[str]) -> DataFrame:
    fields = set(agg_row.columns)
    structs = [_profile_struct(i, f, numeric, text, fields) for i, f, numeric, text in plan]
    return agg_row.select(F.inline(F.array(*structs))).select(*columns)


def _distinct_key(c: Column, t: T.DataType) -> Column:
    """A value to group by that is equal exactly when the values are equal."""
    return c.cast("string") if isinstance(t, (T.ArrayType, T.MapType, T.StructType)) else c


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column, as rows (column_name, distinct_count).

    Each column is read and counted by itself with hash aggregations, so a task holds
    the different values of one column of its part of the table, never those of all columns.
    """
    counts = [df.select(_distinct_key(F.col(f"`{f.name}`"), f.dataType).alias("v")).where("v is not null").distinct()
              .agg(F.count("*").alias("distinct_count")).select(F.lit(f.name).alias("column_name"), "distinct_count")
              for f in df.schema.fields]
    return reduce(DataFrame.unionByName, counts)


def summary_stats(df: DataFrame) -> DataFrame:
    """Per numeric or text column: non-NULL count, mean, sample stddev, min and max as text.

    Date, timestamp and boolean columns are skipped.
    """
    skip = (T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
    aggs, plan = _column_stats(df, skip_types=skip)
    return _unpivot(df.agg(*aggs), plan, ["column_name", "cnt", "mean", "stddev", "min_value", "max_value"])


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, row and NULL counts, exact distinct count, statistics."""
    aggs, plan = _column_stats(df)
    stats = _unpivot(df.agg(*aggs), plan, ["column_name", "data_type", "row_count", "null_count",
                                            "mean", "stddev", "min_value", "max_value"])
    # Both sides have one row per column, so the join is tiny.
    joined = stats.join(F.broadcast(distinct_counts(df)), "column_name", "left")
    return joined.select("column_name", "data_type", "row_count", "null_count",
                         F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                         "mean", "stddev", "min_value", "max_value")


def quality_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Per column: type, row, NULL and non-NULL counts, statistics, and duplicate key values.

    ``duplicate_keys`` is filled on the ``key`` column only: the number of distinct key
    values (NULL counts as one) that occur in more than one row.
    """
    aggs, plan = _column_stats(df)
    cols = ["column_name", "data_type", "row_count", "null_count", "non_null_count", "mean", "stddev",
            "min_value", "max_value"]
    prof = _unpivot(df.agg(*aggs), plan, cols)
    if key is None:
        return prof.withColumn("duplicate_keys", F.lit(None).cast("long"))
    # One row, keyed by the key column's name, so it attaches to that column's profile row.
    dups = (duplicate_keys(df, [key]).agg(F.count(F.lit(1)).alias("duplicate_keys"))
            .select(F.lit(key).alias("column_name"), F.col("duplicate_keys").cast("long")))
    return prof.join(F.broadcast(dups), "column_name", "left").select(*cols, "duplicate_keys")


def snake_case_name(name: str) -> str:
    """Lower snake case: split lower/digit-to-upper boundaries, map spaces and dashes to '_'."""
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    s = re.sub(r"[ \-]", "_", s).lower()
    return re.sub(r"_+", "_", s)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case; fail if two names would clash."""
    names = [snake_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        clashes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"snake-case column names clash: {clashes}")
    return df.toDF(*names)


def stamp_load_date(df: DataFrame, load_date) -> DataFrame:
    """Append a ``dwh_load_date`` column holding ``load_date`` on every row; an older stamp goes."""
    return df.drop(LOAD_DATE).withColumn(LOAD_DATE, F.lit(load_date).cast("date"))


def column_dictionary(df: DataFrame) -> DataFrame:
    """One row per column in order: ``position``, ``column_name``, ``data_type``, rows and NULLs."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"__n{i}") for i, f in enumerate(df.schema.fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col("__rows").alias("row_count"),
                     (F.col("__rows") - F.col(f"__n{i}")).alias("null_count"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*rows)))
