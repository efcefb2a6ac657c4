"""Pass each sales line on once and ignore copies that are sent again within some days.

A line is dropped if a line passed on earlier has the same order and product and was
extracted at most ``days`` before it. Dropped lines do not prolong that time.

Lines arrive in order of extraction. Each micro-batch writes its own folder of the table
and a memory of the lines passed on in the last ``days``. Two memories take turns, so a
batch that is repeated after a stop finds what it found the first time, and replaces what
it had written. The work of a batch depends on its own lines and on that memory only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import tie_break
from strata.operators.staging import Staging
from strata.sources.schemas import SALES_DETAILS
from strata.sources.tables import read_with_schema
from strata.streaming.sales import read_sales_stream, start

KEY = ["sls_ord_num", "sls_prd_key"]
_TIME = "sls_extract_ts"
_MEMORY_SCHEMA = "sls_ord_num string, sls_prd_key string, __kept timestamp_ntz"


def _judged(lines: DataFrame, memory: DataFrame, days: int) -> DataFrame:
    """``lines`` with ``__first``: true to pass on, false if still open; covered lines are left out.

    A line later than all before it by more than ``days`` is passed on, whatever became of those. Others
    are covered if they lie within ``days`` of the last such line, and else left for another round.
    """
    known = lines.withColumn("__kept", F.lit(None).cast("timestamp_ntz")).unionByName(memory, allowMissingColumns=True)
    time, period = F.coalesce("__kept", _TIME), F.make_dt_interval(F.lit(days))
    ordered = Window.partitionBy(*KEY).orderBy(F.col("__kept").asc_nulls_last(), F.col(_TIME).asc(),
                                               *tie_break(lines, exclude=[*KEY, _TIME]))
    before = F.max(time).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = known.withColumn("__before", before).withColumn(
        "__first", F.col("__before").isNull() | (F.col(_TIME) > F.col("__before") + period))
    last = F.max(F.when(F.col("__first"), time)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("__last", last).where(F.col("__kept").isNull())
            .where(F.col("__first") | (F.col(_TIME) > F.col("__last") + period)).select(*lines.columns, "__first"))


def first_lines(lines: DataFrame, memory: DataFrame, days: int, staging: Staging) -> tuple[DataFrame, list[DataFrame]]:
    """The lines of one batch to pass on, given the last one passed on per order and product, and staged tables to drop.

    The first round shuffles every line once and mostly settles them all. What it leaves open
    are copies sent again all the time; there are at most as many rounds as periods of ``days`` in the batch.
    """
    staged = [staging.keep(_judged(lines, memory, days))]
    while not (left := staged[-1].where("not __first").drop("__first")).isEmpty():
        staged.append(staging.keep(_judged(left, memory.limit(0), days)))
    return reduce(DataFrame.unionByName, staged).where("__first").drop("__first"), staged


def first_lines_stream(spark: SparkSession, source: str, table: str, checkpoint: str, days: int = 30,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append the first lines among those arriving at ``source`` to ``table``; lines need an extraction time."""
    def pass_on(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        old, new = (f"{checkpoint}/memory-{n % 2}" for n in (batch_id - 1, batch_id))
        memory = session.read.schema(_MEMORY_SCHEMA).parquet(old) if batch_id else session.createDataFrame([], _MEMORY_SCHEMA)
        staging = Staging(session)
        kept, staged = first_lines(batch, memory, days, staging)
        kept.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        known = memory.unionByName(kept.select(*KEY, F.col(_TIME).alias("__kept")))
        last = known.agg(F.max("__kept")).scalar()
        (known.where(F.col("__kept") + F.make_dt_interval(F.lit(days)) >= last)
         .groupBy(*KEY).agg(F.max("__kept").alias("__kept")).write.mode("overwrite").parquet(new))
        staging.drop(*staged)

    writer = read_sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(pass_on)
    return start(writer.option("checkpointLocation", f"{checkpoint}/progress"), available_now)


def read_first_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines passed on so far, raw and unchanged."""
    return read_with_schema(spark, table, SALES_DETAILS).select(*SALES_DETAILS.fieldNames())
