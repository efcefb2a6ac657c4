"""Left-outer lookups of dimension attributes, broadcast only behind a size check.

A lookup keeps every left row: unmatched rows get NULL attributes, and duplicate right
keys multiply left rows. The right side is broadcast only when its row count is known
and its estimated size fits the session's broadcast threshold; otherwise the join is
left to a shuffle join, where adaptive execution splits skewed left partitions (a
single hot product or customer can hold a large share of all sales lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEFAULT_STRING_BYTES = 48


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough per-row size from column types, counting strings at a fixed width."""
    total = 16
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            total += _DEFAULT_STRING_BYTES
        elif isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
            total += 8
        else:
            total += 4
    return total


def broadcast_threshold(spark) -> int:
    """The session's broadcast limit in bytes (``-1`` disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def fits_broadcast(df: DataFrame, rows: int | None) -> bool:
    """True when ``rows`` is known and ``rows`` times the estimated row size fits the limit."""
    limit = broadcast_threshold(df.sparkSession)
    return rows is not None and limit > 0 and rows * estimated_row_bytes(df.schema) <= limit


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           columns: Sequence[str], right_rows: int | None = None) -> DataFrame:
    """Left-join ``columns`` of ``right`` onto ``left`` where ``left_key = right_key``.

    ``right_rows`` is the right side's exact row count when known (for a numbered
    dimension it comes free from the numbering); it decides whether to broadcast.
    """
    probe = right.select(F.col(right_key).alias("__lookup_key"), *columns)
    if fits_broadcast(probe, right_rows):
        probe = F.broadcast(probe)
    joined = left.join(probe, left[left_key] == probe["__lookup_key"], "left")
    return joined.drop("__lookup_key")


def range_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, point: str,
                 range_from: str, range_to: str, columns: Sequence[str], right_rows: int | None = None) -> DataFrame:
    """Left-join ``columns`` of the ``right`` row whose key matches and whose range holds ``point``.

    The range is ``range_from <= point <= range_to`` with a NULL ``range_to`` open-ended.
    The join is an equi-join on the key with the range as a residual condition, so each
    left row is compared only with the versions of its own key.
    """
    probe = right.select(F.col(right_key).alias("__lookup_key"), F.col(range_from).alias("__from"),
                         F.col(range_to).alias("__to"), *columns)
    if fits_broadcast(probe, right_rows):
        probe = F.broadcast(probe)
    cond = ((left[left_key] == probe["__lookup_key"]) & (probe["__from"] <= left[point])
            & (probe["__to"].isNull() | (left[point] <= probe["__to"])))
    return left.join(probe, cond, "left").drop("__lookup_key", "__from", "__to")
