"""Row selection per key: keep one winning row of each group.

``latest_per_key`` is a ``row_number() = 1`` filter over a window partitioned by the
key. Spark plans this as a group limit that is applied first inside every map task
(``WindowGroupLimit`` partial) and again after the shuffle, so each task ships at most
one row per key. A key holding a third of all rows therefore costs one local sort, not
one giant reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct ``keys`` value (NULL is a value), the first row by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__strata_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is NULL."""
    return df.dropna(subset=list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and text compares exactly."""
    return df.distinct()


def tie_break(df: DataFrame, exclude: Sequence[str], nulls_last: bool = True) -> list[Column]:
    """Ascending sort on every column not in ``exclude``, to make a choice deterministic."""
    cols = [c for c in df.columns if c not in set(exclude)]
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in cols]


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep rows whose end date is NULL (the open, current versions)."""
    return df.where(F.col(end).isNull())


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{new_name: old_name}`` in output order."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])
