"""Remove passages of many words that occur more than once anywhere in a corpus.

Every window of ``size`` consecutive words has a rolling Rabin-Karp hash. Counting one
row per window would move several times the corpus, so windows travel in runs: the
smallest hash of the short word chains inside a window depends on its words alone, and
neighbouring windows mostly share it. A run that occurs twice settles all its windows.
Only where runs with the same smallest chain differ, as at the edges of a repeated
passage, are single windows hashed and counted, one copy of each run standing for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, flat, ranges, slices, sliding_minimum, span_hashes, split_words
from strata.operators.staging import Staging

_KEY = ["row_a", "row_b"]
_CHAIN = 12


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one smallest chain: chain, run hash, first word and window count."""
    chain = min(_CHAIN, size)
    width = size - chain + 1
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        total = len(words.hashes)
        windows = np.maximum(words.counts - size + 1, 0)
        at = ranges(words.offsets[:-1], windows)
        if not len(at):
            continue
        starts = np.arange(total)
        chains = span_hashes(words.hashes, starts, np.minimum(starts + chain, total))
        least = sliding_minimum(chains, width)
        padded = np.concatenate([chains, np.zeros(width, np.uint64)])
        twice = sum((padded[i : i + total] == least).astype(np.int8) for i in range(width))[at] > 1
        least, row = least[at], np.repeat(np.arange(len(windows)), windows)
        begin = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
        count = np.diff(np.append(begin, len(at)))
        first = at[begin]
        yield pa.record_batch({
            **{k: batch[k].take(pa.array(row[begin])) for k in _KEY},
            "chain": least[begin].view(np.int64),
            "run": span_hashes(words.hashes, first, first + count + size - 1).view(np.int64),
            "first": (first - words.offsets[row[begin]]).astype(np.int32),
            "windows": count.astype(np.int32),
            # Only a run that holds its smallest chain twice can hold one window twice.
            "loops": np.maximum.reduceat(twice, begin) | (count > width),
        })


def _spans(column: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    """Row, first word in the slice and length of every listed span, and the flat structs."""
    lists = column.fill_null([]) if column.null_count else column
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    items = lists.flatten()
    return row, words.offsets[row] + items.field("first").to_numpy(), items.field("windows").to_numpy(), items


def _single_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the listed runs, with a 128-bit hash and the run's number of copies."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        row, first, count, items = _spans(batch["runs"], words)
        at, row = ranges(first, count), np.repeat(row, count)
        other = words.hashes ^ (words.hashes << np.uint64(21)) ^ np.uint64(size)
        yield pa.record_batch({
            **{k: batch[k].take(pa.array(row)) for k in _KEY},
            "hash_a": span_hashes(words.hashes, at, at + size).view(np.int64),
            "hash_b": span_hashes(other, at, at + size).view(np.int64),
            "first": (at - words.offsets[row]).astype(np.int32),
            "copies": np.repeat(items.field("copies").to_numpy(), count),
        })


def _kept(batches: Iterator[pa.RecordBatch], size: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The words outside all listed spans, joined by one space, beside the row's own columns."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        row, first, count, _ = _spans(batch["runs"], words)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + count + size - 1, -1)
        keep = np.cumsum(edge)[:-1] == 0
        begin, length = words.begins[keep], words.ends[keep] - words.begins[keep]
        joined = np.append(flat(batch["text"])[0], np.uint8(32))[ranges(begin, length + 1)]
        end = np.cumsum(length + 1)
        joined[end - 1] = 32
        left = np.bincount(words.rows[keep], minlength=batch.num_rows)
        last = np.cumsum(left)[left > 0] - 1
        sizes = np.bincount(words.rows[keep], length + 1, minlength=batch.num_rows).astype(np.int64) - (left > 0)
        joined = np.delete(joined, end[last] - 1)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        text = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(joined))
        yield pa.record_batch({
            **{c: batch[c] for c in columns}, "text": text,
            "n_words": words.counts.astype(np.int64), "n_removed": (words.counts - left).astype(np.int64),
        })


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Words are separated
    by ASCII white space and compared as they are. Returns ``doc_id``, ``text`` (the kept
    words joined by one space), ``n_words`` and ``n_removed``, one row per input row.
    Windows are judged on the input: all copies of a passage go, the first included. NULL
    and blank texts, and texts shorter than a window, lose nothing; a NULL text returns as
    empty. Repeated rows are copies of each other, whatever their ids.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("row_a"), F.hash(text, "doc_id").alias("row_b"),
                       "doc_id", text.alias("text"))
    key = "row_a long, row_b int"
    runs = rows.select(*_KEY, "text").mapInArrow(
        partial(_runs, size=size), f"{key}, chain long, run long, first int, windows int, loops boolean")

    staging = Staging(docs.sparkSession)
    again = (runs.groupBy("chain").agg(F.count("*").alias("n"), F.max("loops").alias("any_loops"))
             .where("n > 1 or any_loops").select("chain"))
    runs = staging.keep(runs.join(again, "chain"))  # all others hold no repeated window
    place = F.struct(*_KEY, "first", "windows")
    per_run = runs.groupBy("chain", "run").agg(
        F.count("*").alias("copies"), F.min(place).alias("place"), F.max("loops").alias("loops"))
    unclear = (per_run.groupBy("chain").agg(F.count("*").alias("variants"), F.max("loops").alias("any_loops"))
               .where("variants > 1 or any_loops").select("chain"))
    to_count = (per_run.join(unclear, "chain")
                .groupBy("place.row_a", "place.row_b")
                .agg(F.collect_list(F.struct("place.first", "place.windows", "copies")).alias("runs")))
    singles = staging.keep(rows.join(to_count, _KEY).select(*_KEY, "text", "runs").mapInArrow(
        partial(_single_windows, size=size), f"{key}, hash_a long, hash_b long, first int, copies long"))
    repeated = (singles.groupBy("hash_a", "hash_b").agg(F.sum("copies").alias("total"))
                .where("total > 1").select("hash_a", "hash_b"))

    whole = runs.join(per_run.where("copies > 1").select("chain", "run"), ["chain", "run"])
    edges = singles.where("copies = 1").join(repeated, ["hash_a", "hash_b"]).withColumn("windows", F.lit(1))
    covered = (whole.select(*_KEY, "first", "windows").unionByName(edges.select(*_KEY, "first", "windows"))
               .groupBy(*_KEY).agg(F.collect_set(F.struct("first", "windows")).alias("runs")))  # equal rows share a key
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.join(covered, _KEY, "left").select("doc_id", "text", "runs")
            .mapInArrow(partial(_kept, size=size, columns=["doc_id"]),
                        f"doc_id {kind}, text string, n_words long, n_removed long"))
