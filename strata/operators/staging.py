"""Intermediate tables on shared storage: lineage ends there, and they go when used up.

A staged table is Parquet below the session's checkpoint folder, so every executor can
read it, a lost executor costs only its running tasks, and it takes less disk than a
row-wise checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from strata.session import ensure_checkpoint_dir

#: Tables of so many bytes, a million pairs of ids or less, are not worth a shuffle.
FEW_BYTES = 8 << 20
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_writing: dict[int, tuple[int, str | None]] = {}


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries delete their shuffle files as they end, not when the driver next collects garbage.

    Threads may write side by side; the last one to end restores the session's setting.
    """
    session = id(spark)
    with _lock:
        writers, own = _writing.get(session, (0, None))
        if not writers:
            own = spark.conf.get(_CLEANUP, None)
            spark.conf.set(_CLEANUP, "true")
        _writing[session] = writers + 1, own
    try:
        yield
    finally:
        with _lock:
            writers, own = _writing.pop(session)
            if writers > 1:
                _writing[session] = writers - 1, own
            elif own is None:
                spark.conf.unset(_CLEANUP)
            else:
                spark.conf.set(_CLEANUP, own)


class Staging:
    """Tables that one job writes and reads again, in a folder of its own."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
        self._made: dict[int, str] = {}

    def _stored(self, path: str) -> tuple:
        """The file system and Hadoop path of a staged table."""
        context = self._spark.sparkContext
        found = context._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(context._jsc.hadoopConfiguration()), found

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` in full and return it as read from the written table."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        with shuffles_deleted(self._spark):
            df.write.parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(out)] = path
        return out

    def keep_together(self, df: DataFrame) -> DataFrame:
        """As ``keep``, but a table of at most ``FEW_BYTES`` is read as one partition.

        Joins and aggregates of such tables need no shuffle; larger ones stay distributed.
        """
        out = self.keep(df)
        if not self.is_small(out):
            return out
        one = out.coalesce(1)
        self._made[id(one)] = self._made.pop(id(out))
        return one

    def is_small(self, df: DataFrame) -> bool:
        """Whether a staged table has at most ``FEW_BYTES``."""
        files, path = self._stored(self._made[id(df)])
        return files.getContentSummary(path).getLength() <= FEW_BYTES

    def drop(self, *frames: DataFrame) -> None:
        """Delete staged tables that nothing will read any more."""
        for df in frames:
            files, path = self._stored(self._made.pop(id(df)))
            files.delete(path, True)
