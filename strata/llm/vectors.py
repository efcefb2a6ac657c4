"""Embedding vectors as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantised(rows: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """``rows`` with a column ``x``: ``floor(scale * entry) + shift`` for every entry of ``vector``.

    Rows are left out if the vector is NULL or holds a NULL, NaN or infinite entry.
    """
    def fine(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    whole = F.transform(vector, lambda entry: F.floor(entry.cast("double") * scale) + F.lit(shift).cast("long"))
    return rows.where(F.forall(vector, fine)).withColumn("x", whole)


def longest(rows: DataFrame) -> int:
    """The greatest number of entries in ``x``; 0 without rows."""
    return rows.agg(F.max(F.size("x"))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; entries that a shorter vector lacks are zero."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
