"""Dense surrogate keys 1..N in a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned on the sort order and sorted within each partition, then
checkpointed so the partition layout is fixed (range bounds are sampled and could move
if the plan were run again). One row count per partition is collected; their running sum
gives each partition's first key, held as a literal array whose length is the partition
count. Each row's key is its partition's offset plus its position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


@dataclass
class Keyed:
    """A numbered DataFrame and its row count."""

    df: DataFrame
    rows: int


def range_sorted(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``: partition i holds only rows before partition i+1.

    Without an explicit count, adaptive execution sizes the partitions from the data by
    merging neighbouring ranges, which keeps the global order.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def partition_offsets(staged: DataFrame) -> tuple[list[int], int]:
    """Rows before each partition of ``staged`` (in partition order) and the total.

    One count per partition is collected, so the driver receives a list whose length is
    the partition count, independent of the data size.
    """
    counts = dict(staged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    n = max(counts) + 1 if counts else 0
    offsets, running = [], 0
    for p in range(n):
        offsets.append(running)
        running += counts.get(p, 0)
    return offsets, running


def dense_key(df: DataFrame, name: str, order: Sequence[Column], partitions: int | None = None) -> Keyed:
    """Prepend column ``name`` numbering the rows 1..N without gaps in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = range_sorted(df, order, partitions).checkpoint(eager=True)
    offsets, total = partition_offsets(staged)
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    numbered = staged.select((offset + position + 1).cast("long").alias(name), *df.columns)
    return Keyed(numbered, int(total))
