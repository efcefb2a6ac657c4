"""Remove byte strings that occur in an earlier document, by sorting suffixes bucket by bucket.

A window is ``size`` consecutive bytes, the beginning of one suffix. The least hash of the
short chains inside a window depends on its bytes alone, so equal windows have equal
chains, and neighbouring windows mostly share theirs: they travel as one run. Chains that
occur once are dropped. Of each run one copy counts, in the first document that holds it.
Where the runs of a chain differ, they are dealt to buckets by chain, and each bucket is sorted
on its own (see ``suffixes``), which bounds the memory of a task. Chains with very many different runs,
such as those of a line that many documents share, are cut into single windows first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.suffixes import equal_strings
from strata.llm.words import BYTE_VALUES, flat, ranges, slices, sliding_minimum, span_hashes
from strata.operators.staging import Staging

_CHAIN = 20
_AT_ONCE = 1 << 20
_RUNS_PER_BUCKET = 1 << 14
#: Different runs of one chain up to which they are sorted together.
CROWDED = 1 << 16
_LAST = (1 << 63) - 1
# A place holds 27 bits of the text's hash, 31 of the run's first byte and 5 of its windows, less one.
_FIRST_BITS, _COUNT_BITS = 31, 5
_LONGEST = 1 << _COUNT_BITS
_RUN = ["chain", "run"]
_ROW = ["doc", "mark"]


def _place(mark: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return (mark << (_FIRST_BITS + _COUNT_BITS)) | (first << _COUNT_BITS) | (windows - 1)


def _mark() -> Column:
    return F.shiftright("place", _FIRST_BITS + _COUNT_BITS).alias("mark")


def _first() -> Column:
    return F.shiftright("place", _COUNT_BITS).bitwiseAND(F.lit((1 << _FIRST_BITS) - 1)).cast("int")


def _windows() -> Column:
    return (F.col("place").bitwiseAND(F.lit(_LONGEST - 1)) + 1).cast("int")


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one least chain."""
    chain = min(_CHAIN, size)
    for batch in slices(batches, "text"):
        data, offsets = flat(batch["text"])
        doc, mark = batch["doc"].to_numpy(), batch["mark"].to_numpy()
        for start in range(0, len(data) - size + 1, _AT_ONCE):
            part = BYTE_VALUES[data[start : start + _AT_ONCE + size - 1]]
            at = np.arange(len(part) - size + 1)
            bounds = np.clip(offsets - start, 0, len(part))
            row = np.repeat(np.arange(len(doc)), np.diff(bounds))[: len(at)]
            hashes = span_hashes(part, np.arange(len(part) - chain + 1), np.arange(chain, len(part) + 1))
            least = sliding_minimum(hashes, size - chain + 1)[: len(at)]
            inside = at + size <= bounds[row + 1]
            at, row, least = at[inside], row[inside], least[inside]
            if not len(at):
                continue
            new = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
            begin = np.flatnonzero(new)
            if np.diff(begin, append=len(at)).max() > _LONGEST:
                since = np.arange(len(at)) - begin[np.cumsum(new) - 1]
                begin = np.flatnonzero(since % _LONGEST == 0)
            row, first, windows = row[begin], at[begin], np.diff(begin, append=len(at))
            yield pa.record_batch({
                "chain": least[begin].view(np.int64), "doc": doc[row],
                "run": span_hashes(part, first, first + windows + size - 1).view(np.int64),
                "place": _place(mark[row], first + start - offsets[row], windows)})


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray, np.ndarray, np.ndarray]:
    """For all listed runs of a batch: row, the structs, first byte in the batch, and windows."""
    lists = batch["runs"].fill_null([]) if batch["runs"].null_count else batch["runs"]
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    items = lists.flatten()
    first = items.field("first").to_numpy().astype(np.int64) + flat(batch["text"])[1][row]
    return row, items, first, items.field("windows").to_numpy().astype(np.int64)


def _strings(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[ranges(first, length)])]
    ).cast(pa.binary())


def _single_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed runs as a run of its own, with its own chain."""
    for batch in slices(batches, "text"):
        row, _, first, windows = _listed(batch)
        at, row = ranges(first, windows), np.repeat(row, windows)
        data, offsets = flat(batch["text"])
        hashes = span_hashes(BYTE_VALUES[data], at, at + size)
        other = span_hashes(BYTE_VALUES[data ^ np.uint8(255)], at, at + size)
        mark = batch["mark"].to_numpy()[row]
        yield pa.record_batch({"chain": hashes.view(np.int64), "run": other.view(np.int64),
                               "doc": batch["doc"].to_numpy()[row],
                               "place": _place(mark, at - offsets[row], np.ones_like(at))})


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs."""
    for batch in slices(batches, "text"):
        row, items, first, windows = _listed(batch)
        yield pa.record_batch({
            "chain": items.field("chain"), "run": items.field("run"), "doc": batch["doc"].take(pa.array(row)),
            "bytes": _strings(flat(batch["text"])[0], first, windows + size - 1)})


def _earlier(bucket: pa.Table, size: int) -> pa.Table:
    """For each run of a bucket, the spans of windows that start in an earlier document too."""
    bucket = bucket.combine_chunks()
    strings = bucket["bytes"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    windows = np.diff(offsets) - size + 1
    at, run = ranges(offsets[:-1], windows), np.repeat(np.arange(len(windows)), windows)
    doc = bucket["doc"].to_numpy()[run]
    order, new = equal_strings(data, at, size)
    owner = np.empty_like(doc)
    owner[order] = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.concatenate([[False], owner < doc, [False]])
    edge = np.concatenate([[True], run[1:] != run[:-1], [True]])
    begin = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
    end = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:])) + 1
    counts = np.bincount(run[begin], minlength=len(windows))
    spans = pa.StructArray.from_arrays(
        [pa.array((at[begin] - offsets[run[begin]]).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
        ["first", "windows"])
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), spans)
    return pa.table({"chain": bucket["chain"], "run": bucket["run"], "owner": bucket["doc"], "parts": lists})


def _kept(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes outside all listed runs, with the number of bytes and of gaps."""
    for batch in slices(batches, "text"):
        data, offsets = flat(batch["text"])
        row, _, first, windows = _listed(batch)
        order = np.argsort(first, kind="stable")
        row, first, end = row[order], first[order], (first + windows + size - 1)[order]
        reach = np.maximum.accumulate(end)
        new = np.concatenate([[True], (first[1:] > reach[:-1]) | (row[1:] != row[:-1])])[: len(first)]
        begin = np.flatnonzero(new)
        first, end, row = first[begin], reach[np.append(begin[1:], len(reach)) - 1] if len(begin) else reach, row[begin]
        removed = np.bincount(row, end - first, minlength=batch.num_rows).astype(np.int64)
        # What stays lies between the gaps, and at the borders of the texts.
        starts, stops = np.sort(np.concatenate([offsets[:-1], end])), np.sort(np.concatenate([first, offsets[1:]]))
        kept = data[ranges(starts, stops - starts)]
        sizes = np.diff(offsets) - removed
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "kept": pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(kept)]),
            "n_bytes": np.diff(offsets), "n_removed": removed,
            "n_spans": np.bincount(row, minlength=batch.num_rows).astype(np.int64)})


def _first_copies(staging: Staging, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each different run once, at a place in the first document that holds it; chains with several runs."""
    copies = staging.keep(runs.groupBy(*_RUN).agg(F.min_by("place", "doc").alias("place"), F.min("doc").alias("doc")))
    return copies, staging.keep(copies.groupBy("chain").count().where("count > 1"))


def _with_text(rows: DataFrame, runs: DataFrame, *names: str) -> DataFrame:
    """The texts that hold ``runs``, each with the list of its runs."""
    listed = runs.groupBy("doc", _mark()).agg(
        F.collect_set(F.struct(*names, _first().alias("first"), _windows().alias("windows"))).alias("runs"))
    return rows.join(listed, _ROW)


def remove_earlier_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``size`` bytes that also starts in a document of smaller id.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are left out. Texts are taken
    as UTF-8 and strings are judged on the input, not on what is left. Returns ``doc_id``,
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    gaps, one row per input row. NULL counts as an empty text. Rows without id come after all
    others; rows with equal ids, or without any, take nothing from each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                       F.pmod(F.xxhash64(text), F.lit(1 << 27)).alias("mark"), text.alias("text"))
    staging = Staging(docs.sparkSession)

    found = rows.mapInArrow(partial(_runs, size=size), "chain long, doc long, run long, place long")
    # Counted where they meet, so that each run travels once.
    runs = staging.keep(found.withColumn("times", F.count("*").over(Window.partitionBy("chain")))
                        .where("times > 1").drop("times"))
    copies, mixed = _first_copies(staging, runs)
    crowded = mixed.where(F.col("count") > CROWDED).select("chain")
    if not crowded.isEmpty():
        single = _with_text(rows, runs.join(crowded, "chain")).mapInArrow(
            partial(_single_windows, size=size), "chain long, run long, doc long, place long")
        before = runs, copies, mixed
        runs = staging.keep(runs.join(crowded, "chain", "left_anti").unionByName(single))
        staging.drop(*before)
        copies, mixed = _first_copies(staging, runs)

    buckets = (mixed.agg(F.sum("count")).first()[0] or 0) // _RUNS_PER_BUCKET + 1
    strings = _with_text(rows, copies.join(mixed, "chain"), *_RUN).mapInArrow(
        partial(_cut, size=size), "chain long, run long, doc long, bytes binary")
    spans = "array<struct<first: int, windows: int>>"
    sorted_runs = strings.groupBy(F.pmod("chain", F.lit(buckets))).applyInArrow(
        lambda bucket: _earlier(bucket, size), f"chain long, run long, owner long, parts {spans}")
    alone = copies.join(mixed, "chain", "left_anti").select(
        *_RUN, F.col("doc").alias("owner"), F.array().cast(spans).alias("parts"))
    own = F.array(F.struct(F.lit(0).alias("first"), _windows().alias("windows")))
    # Each step is written by itself, so that the texts shuffled for one are gone when the next one starts.
    owners = staging.keep(sorted_runs.unionByName(alone))
    staging.drop(copies, mixed)
    covered = staging.keep(
        runs.join(owners, _RUN)
        .select("doc", _mark(), _first().alias("at"),
                F.inline(F.when(F.col("doc") > F.col("owner"), own).otherwise(F.col("parts"))))
        .groupBy(*_ROW).agg(F.collect_set(F.struct((F.col("at") + F.col("first")).alias("first"), "windows")).alias("runs")))
    staging.drop(runs, owners)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(covered, _ROW, "left").mapInArrow(
        partial(_kept, size=size), f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
