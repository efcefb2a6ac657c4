"""Remove repeated runs of lines across a corpus, with DataFrame functions alone.

Every three consecutive lines of a text form a window. Where a window was seen before,
in an earlier document or further up, its three lines go; overlapping windows cover
longer repeats. A line alone, however common, is never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
_KEY = ["row_a", "row_b"]


def _with_lines(text: str, body) -> Column:
    """``body`` of the array of lines, which is split once."""
    return F.transform(F.array(F.split(text, "\n", -1)), body)[0]


def _windows(lines: Column) -> Column:
    """A 96-bit hash of each window; no window for a text of fewer lines."""
    def window(i: Column) -> Column:
        own = [F.get(lines, i + k) for k in range(WINDOW)]
        return F.struct(F.xxhash64(*own).alias("hash_a"), F.hash(*own[::-1]).alias("hash_b"))
    return F.when(F.size(lines) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW), window))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines of windows that occurred before; ``n_lines`` and ``n_removed`` are added.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, but for earlier ones of the
    two new names. The first occurrence is the one with the smallest id, then the smallest
    line number; rows without id come first. Lines are compared as they are. At least one
    copy of every line stays in the corpus. NULL texts stay NULL with 0 lines; a text that
    loses all its lines becomes empty. Rows equal in id and text count as one and are
    treated alike.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    keys = [F.xxhash64("doc_id", "text").alias("row_a"), F.hash("text", "doc_id").alias("row_b")]
    windows = (docs.select(*keys, "doc_id", F.posexplode(_with_lines("text", _windows)).alias("line", "window"))
               .select(*_KEY, "line", "window.*", F.struct("doc_id", *_KEY, "line").alias("place")))
    repeated = (windows.groupBy("hash_a", "hash_b").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where(F.col("first") != F.col("last")).select("hash_a", "hash_b", "first"))
    later = windows.join(repeated, ["hash_a", "hash_b"]).where(F.col("place") != F.col("first"))
    covered = later.groupBy(*_KEY).agg(F.collect_set("line").alias("later"))

    def kept(lines: Column) -> Column:
        gone = F.flatten(F.transform("later", lambda i: F.sequence(i, i + (WINDOW - 1))))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        F.when(F.col("later").isNull(), F.size(lines)).otherwise(F.size(stay)).cast("long").alias("left"),
                        F.when(F.col("later").isNotNull(), F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
                        .alias("text"))

    own = [F.col(f"doc.`{n}`") for n in names]
    joined = docs.select(*keys, F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc")).join(covered, _KEY, "left")
    done = joined.withColumn("kept", _with_lines("doc.text", kept))
    text = F.coalesce("kept.text", "doc.text").alias("text")
    return done.select(*[text if n == "text" else c.alias(n) for n, c in zip(names, own, strict=True)],
                       F.coalesce("kept.n_lines", F.lit(0)).alias("n_lines"),
                       F.coalesce(F.col("kept.n_lines") - F.col("kept.left"), F.lit(0)).alias("n_removed"))
