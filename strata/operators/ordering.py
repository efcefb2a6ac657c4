"""Global orderings without a single-task window: positions, running sums and top-k.

``position`` and ``running_sum`` follow the same plan as ``keys.dense_key``: range
partition on the order, sort within partitions, checkpoint to fix the layout, then add a
broadcast per-partition offset (a table with one row per partition) to a value computed
inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import dense_key, range_sorted
from strata.session import ensure_checkpoint_dir


def position(df: DataFrame, name: str, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """Add ``name`` = 1-based position of each row in ``order``; also return the row count."""
    keyed = dense_key(df, name, order)
    return keyed.df, keyed.rows


def running_sum(df: DataFrame, value: str, name: str, order: Sequence[Column],
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and every earlier row in ``order``."""
    return running_sum_and_total(df, value, name, order, partitions)[0]


def running_sum_and_total(df: DataFrame, value: str, name: str, order: Sequence[Column],
                          partitions: int | None = None) -> tuple[DataFrame, int]:
    """A running sum as in ``running_sum``, and the sum of ``value`` over all rows.

    ``order`` must be a total order (include a unique tie-breaker), so the running sum
    is well defined. Each partition's total is collected (one number per partition) and
    turned into a literal offset array; the in-partition running sum is a window over
    the partition's rows in their stored order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = (range_sorted(df, order, partitions)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sums = dict(staged.groupBy("__pid").agg(F.sum(value)).collect())
    offsets, acc = [], 0
    for p in range(max(sums) + 1 if sums else 0):
        offsets.append(acc)
        acc += sums.get(p) or 0
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    within = Window.partitionBy("__pid").orderBy("__pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged.withColumn(name, offset + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("__pid", "__pos")
    return out, acc


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so no task sees more than its own partition; ranking the
    ``k`` survivors is then trivial.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k within the group.

    The ``rank <= k`` filter lets Spark cut every group to ``k`` rows inside each map
    task before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def newest_first(df: DataFrame, c: str, n: int | None = None, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows by ``c`` descending with NULLs last, then ``tie_break`` ascending; the first ``n``."""
    out = df.orderBy(F.col(c).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_break])
    return out.limit(n) if n is not None else out
