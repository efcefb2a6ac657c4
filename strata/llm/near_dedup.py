"""Near-duplicate documents by BagMinHash signatures and exact multiset overlap.

A document is a bag of word shingles with their counts. Every shingle drives Poisson
processes over a hierarchy of weight ranges (0-1, 1-2, 2-4, 4-8, ...); each point has a
time, a signature component and a weight, and counts only if the shingle occurs more
often than that weight. A component keeps its earliest point, so two documents agree in
a component with a probability equal to their weighted Jaccard similarity. Late points
cannot win, so a document of any length needs about as many points as a short one.

Bands of the signature propose candidates, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.linking import link_members
from strata.llm.words import folded_words, mix, multiset_overlap, shingles, slices
from strata.operators.staging import Staging

SHINGLE = 5
BANDS, ROWS = 48, 7
SIZE = BANDS * ROWS  # at a similarity of 0.8, one pair in 100,000 shares no band
_STEP = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 19


def _gap(bits: np.ndarray, rate: float) -> np.ndarray:
    """Exponential waiting times from random bits."""
    return -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate


def _put(earliest: np.ndarray, row: np.ndarray, count: np.ndarray, time: np.ndarray, bits: np.ndarray,
         low: int, width: int) -> None:
    """Keep the earliest time per component, of points below the shingle's count."""
    bits = mix(bits + _STEP)
    if low + width > 1:
        real = low + (bits >> np.uint64(32)) * (2.0**-32 * width) < count
        row, time, bits = row[real], time[real], bits[real]
    component = ((bits & np.uint64(0xFFFFFFFF)) * np.uint64(SIZE)) >> np.uint64(32)
    np.minimum.at(earliest, row * SIZE + component.astype(np.int64), time)


def _run_process(earliest: np.ndarray, limit: np.ndarray, row: np.ndarray, seed: np.ndarray, count: np.ndarray,
                 low: int, width: int) -> None:
    """All points before each row's time limit, for the weights from ``low`` to ``low + width``."""
    rate = float(SIZE * width)
    expected = rate * limit[row]
    # Short texts need many points per shingle: whole blocks of them at once.
    columns = np.exp2(np.ceil(np.log2(expected + 6 * np.sqrt(expected) + 8))).astype(np.int64)
    many = expected > 200
    for block in np.unique(columns[many]):
        chosen = np.flatnonzero(many & (columns == block))
        step = max(1, _AT_ONCE // block)
        for part in (chosen[i : i + step] for i in range(0, len(chosen), step)):
            size = block
            while True:
                bits = mix(seed[part][:, None] + np.arange(size, dtype=np.uint64) * _STEP)
                time = np.cumsum(_gap(bits, rate), axis=1)
                if (time[:, -1] >= limit[row[part]]).all():
                    break
                size *= 2
            early = time < limit[row[part]][:, None]
            owner = np.repeat(part, early.sum(axis=1))
            _put(earliest, row[owner], count[owner], time[early], bits[early], low, width)
    row, seed, count = row[~many], seed[~many], count[~many]
    time = np.zeros(len(row))
    while len(row):
        bits = mix(seed)
        time = time + _gap(bits, rate)
        early = time < limit[row]
        row, seed, count, time, bits = (x[early] for x in (row, seed, count, time, bits))
        _put(earliest, row, count, time, bits, low, width)
        seed = seed + _STEP


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SIZE`` components for each bag ``hashes[offsets[i]:offsets[i + 1]]``; infinite for an empty bag."""
    bags = len(offsets) - 1
    row = np.repeat(np.arange(bags), np.diff(offsets))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[: len(row)])
    count = np.diff(np.append(first, len(row)))
    row, hashes = row[first], hashes[first]
    earliest = np.full(bags * SIZE, np.inf)
    limit = (np.log(SIZE) + 5) / np.maximum(np.diff(offsets), 1)
    todo = np.diff(offsets) > 0
    while todo.any():
        low, width, chosen = 0, 1, np.flatnonzero(todo[row])
        while len(chosen):
            seed = mix(hashes[chosen] ^ mix(np.uint64([low])))
            _run_process(earliest, limit, row[chosen], seed, count[chosen], low, width)
            low, width = low + width, max(1, low + width)
            chosen = chosen[count[chosen] > low]
        # Where a component is still without a point, look twice as far.
        todo &= np.isinf(earliest.reshape(bags, SIZE)).any(axis=1)
        limit = np.where(todo, limit * 2, limit)
    return earliest.reshape(bags, SIZE)


def _bands(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The hash of every signature band; none for a text without words."""
    for batch in slices(batches, "text"):
        hashes, offsets = shingles(folded_words(batch["text"]), SHINGLE)
        parts = signatures(hashes, offsets).view(np.uint64).reshape(-1, BANDS, ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
        for i in range(ROWS):
            band = mix(band + parts[:, :, i])
        some = np.diff(offsets) > 0
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32),
                                         band[some].ravel().view(np.int64))
        yield pa.record_batch({**{c: batch[c] for c in columns}, "bands": lists})


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "src_text", "dst_text"):
        near = multiset_overlap(batch["src_text"], batch["dst_text"], SHINGLE) >= threshold
        yield batch.select(["src", "dst"]).filter(pa.array(near))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct shingle of a text with its count."""
    for batch in slices(batches, "text"):
        hashes, offsets = shingles(folded_words(batch["text"]), SHINGLE)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        table = pa.table({"node": batch["node"].take(pa.array(row)), "item": hashes.view(np.int64)})
        yield from table.group_by(["node", "item"]).aggregate([([], "count_all")]).rename_columns(
            ["node", "item", "n"]).combine_chunks().to_batches()


def _copy() -> Column:
    """Digest that equal texts share; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _linked_texts(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Rows as ``doc_id`` and ``copy``, a digest of the text; distinct texts; those linked to others.

    Texts have ``copy`` and ``first_id``, the smallest id, and linked ones the ``label`` of
    their class; None if there are no links.
    """
    staging = Staging(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _copy().alias("copy"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = rows.mapInArrow(partial(_bands, columns=["doc_id", "copy"]),
                             f"doc_id {kind}, copy binary, bands array<long>")
    # Equal texts travel as one from here on.
    texts = staging.keep(signed.groupBy("copy").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
                         .withColumn("node", F.monotonically_increasing_id()))
    members = texts.select(F.explode("bands").alias("bucket"), "node")

    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = staging.keep_together(members.join(shared, "bucket"))
    involved = texts.drop("bands").join(members.select("node").distinct(), "node")
    wording = staging.keep(
        rows.join(involved.withColumnRenamed("copy", "same"),
                  (F.col("copy") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("node").agg(F.first("text").alias("text")))

    def alike(pairs: DataFrame) -> DataFrame:
        src, dst = (wording.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text"))
                    for side in ("src", "dst"))
        return (pairs.join(src, "src").join(dst, "dst").select("src", "dst", "src_text", "dst_text")
                .mapInArrow(partial(_similar, threshold=threshold), "src long, dst long"))

    def items(nodes: DataFrame) -> DataFrame:
        return wording.join(nodes, "node").select("node", "text").mapInArrow(_items, "node long, item long, n long")

    labels = link_members(members, alike, items, threshold)
    staging.drop(members, wording)
    named = texts.select("copy", "first_id")
    linked = None if labels is None else staging.keep_together(
        texts.join(labels, "node").select("copy", "first_id", "label"))
    return rows.select("doc_id", "copy"), named, linked


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Two texts are linked if the multisets of their
    five-word shingles (letters and digits, lower case) overlap by at least ``threshold``
    (weighted Jaccard); classes follow links transitively. A text of fewer words is one
    shingle. NULL counts as empty; texts without any word are linked to equal texts only.
    Repeated rows return as often as they came. Rows without id keep a NULL id, and a
    class of such rows alone has a NULL class id.
    """
    rows, named, linked = _linked_texts(docs, threshold)
    found = rows.join(named, "copy")
    if linked is None:
        return found.select("doc_id", F.col("first_id").alias("class_id"))
    firsts = linked.groupBy("label").agg(F.min("first_id").alias("class_id"))
    classes = linked.join(firsts, "label").select("copy", "class_id")
    return found.join(classes, "copy", "left").select("doc_id", F.coalesce("class_id", "first_id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs``, all columns, per class of near duplicates: that with the smallest id.

    Classes are those of ``near_duplicate_classes``. Rows without id come after all others,
    so one stays only if its class has no id at all. Of rows with the same id and text any one stays.
    """
    _, _, linked = _linked_texts(docs, threshold)
    order = Window.partitionBy("copy").orderBy(F.col("row.doc_id").asc_nulls_last())
    kept = (docs.select(F.struct("*").alias("row"), _copy().alias("copy"))
            .withColumn("place", F.row_number().over(order)).where("place = 1"))
    if linked is not None:
        first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "copy"))["copy"]
        others = linked.join(linked.groupBy("label").agg(first.alias("copy")), "copy", "left_anti")
        kept = kept.join(others.select("copy"), "copy", "left_anti")
    return kept.select("row.*")
