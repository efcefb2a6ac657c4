"""SpotSigs fingerprints: what content words follow the common words of a text.

Every common word is an anchor; it and the next two content words form one spot
signature, and a text's fingerprint is the set of its signatures. Content words that no
common word reaches are anchors themselves, so word lists, tables, code and texts of any
language are described in full. Fingerprints are compared by Jaccard similarity, in
partitions by set size, since sets of too different a size cannot be similar.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.linking import link_members
from strata.llm.words import distinct, folded_words, mix, ranges, slices, span_hashes
from strata.operators.staging import Staging

#: Common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has he in is it its of on or that the this to was were with "
    "au aux avec ce dans des du elle en est et il la le les ou par pas pour que qui sur un une "
    "auf aus das dem den der die ein eine er es ist mit nicht sich sie und von zu "
    "al como con de del el ha las lo los no para por se su una y"
).split()
CHAIN = 2


def spots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit signatures of each text in ascending order, and where each text's begin.

    The start of a text counts as an anchor too. Every word is part of a signature. In a
    text of common words alone they count as content words.
    """
    words = folded_words(texts)
    anchors = np.sort(folded_words(pa.array(ANCHORS)).hashes)
    near = np.minimum(np.searchsorted(anchors, words.hashes), len(anchors) - 1)
    common, row = anchors[near] == words.hashes, words.rows
    common &= (np.bincount(row[~common], minlength=len(texts)) > 0)[row]
    before = np.concatenate([[0], np.cumsum(~common)])
    some = np.flatnonzero(words.counts > 0)
    first = words.offsets[some]
    # How many content words lie between a word and the last common word or the text's start.
    reached = np.where(common, before[:-1], 0)
    reached[first] = before[first]
    apart = before[:-1] - np.maximum.accumulate(reached)
    at = np.flatnonzero(common | (apart >= CHAIN))
    start = np.concatenate([before[at + 1], before[first]])
    anchor = np.concatenate([words.hashes[at], np.ones(len(some), np.uint64)])
    owner = np.concatenate([row[at], some])
    end = np.minimum(start + CHAIN, before[words.offsets[owner + 1]])
    value = mix(anchor ^ span_hashes(words.hashes[~common], start, end))
    keys = distinct((owner.astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)))
    owner = (keys >> np.uint64(32)).astype(np.int64)
    return keys.astype(np.uint32), np.searchsorted(owner, np.arange(len(texts) + 1))


def jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Jaccard similarity of two columns of signature sets, row by row; 1 if both are empty."""
    keys = [(np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)) << np.uint64(32)) | values
            for values, offsets in (left, right)]
    both = np.sort(np.concatenate(keys))
    shared = both[1:][both[1:] == both[:-1]]
    n = len(left[1]) - 1
    common = np.bincount((shared >> np.uint64(32)).astype(np.int64), minlength=n)
    union = np.diff(left[1]) + np.diff(right[1]) - common
    return np.where(union > 0, common / np.maximum(union, 1), 1.0)


def _hex(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    data = values.astype(">u4").tobytes().hex()
    return [data[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited form and the text after it; rows come in document order."""
    held = None
    for batch in slices(batches, "text"):
        batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        held = batch.slice(batch.num_rows - 1)
        own = np.flatnonzero(~batch["guest"].to_numpy(zero_copy_only=False)[:-1])
        if not len(own):
            continue
        texts = batch["text"].to_pylist()
        now, after = [texts[i] for i in own], [texts[i + 1] for i in own]
        edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(now, after, strict=True)]
        mine, changed, following = (spots(pa.array(x, pa.string())) for x in (now, edited, after))
        yield pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array(own)),
            "n_chars": pa.array([len(a) for a in now], pa.int64()),
            "edited_sha256": [hashlib.sha256(a.encode()).hexdigest() for a in edited],
            "fingerprint": _hex(*mine),
            "edited_fingerprint": _hex(*changed),
            "near_edited": jaccard(mine, changed),
            "near_next": jaccard(mine, following),
        })


def _dealt(batches: Iterator[pa.RecordBatch], bounds: list[int]) -> Iterator[pa.RecordBatch]:
    """Give each row its id range; the first row of a range also ends the range before it."""
    limits = np.array(bounds)
    for batch in batches:
        ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        bucket = np.searchsorted(limits, ids, side="right") - 1
        head = np.flatnonzero(limits[bucket] == ids)
        at = pa.array(np.concatenate([np.arange(batch.num_rows), head]))
        before = (bucket[head] - 1) % len(limits)
        yield pa.record_batch({
            "doc_id": batch["doc_id"].take(at), "text": batch["text"].take(at),
            "bucket": np.concatenate([bucket, before]).astype(np.int32),
            "guest": np.repeat([False, True], [batch.num_rows, len(head)]),
        })


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited form and with the next document.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are left out. The
    edited text has its last quarter replaced by as much of the next document's beginning;
    documents are ordered by id, then text, rows without id last, and the first follows
    the last. NULL texts count as empty. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, one row per input row.

    Texts are shuffled once, into ranges of ids. The bounds of the ranges are ids of the
    table, so each range knows which row comes after its last one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    found = rows.agg(F.percentile_approx("doc_id", shares, F.lit(20 * parts)), F.min("doc_id")).first()
    bounds = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])}) or [2**63 - 1]
    dealt = rows.mapInArrow(partial(_dealt, bounds=bounds), "doc_id long, text string, bucket int, guest boolean")
    return (dealt.repartition("bucket")
            .sortWithinPartitions("bucket", "guest", F.col("doc_id").asc_nulls_last(), "text")
            .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double"))


def _prefixes(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Signature sets with the buckets in which every similar set meets them."""
    for batch in slices(batches, "text"):
        values, offsets = spots(batch["text"])
        size = np.diff(offsets)
        # Two sets this similar share one of the first signatures of either, in any fixed order.
        first = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + (size > 0)
        # Neighbouring size classes meet too: a set also visits the class above its own.
        level = np.floor(np.log(np.maximum(size, 1)) / -math.log(threshold) + 1e-9).astype(np.uint64)
        at = ranges(offsets[:-1], first)
        own = np.repeat(level, first)
        keys = np.stack([mix(values[at] + (level_ << np.uint64(32))) for level_ in (own, own + np.uint64(1))], axis=1)
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "spots": pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int32)),
            "buckets": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(2 * first)]).astype(np.int32),
                                                keys.ravel().view(np.int64)),
        })


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [(x.flatten().to_numpy().view(np.uint32), np.concatenate([[0], np.cumsum(x.value_lengths())]))
                 for x in (batch["src_spots"], batch["dst_spots"])]
        yield batch.select(["src", "dst"]).filter(pa.array(jaccard(*sides) >= threshold))


def fingerprint_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the documents linked by similar fingerprints.

    Sets are linked from a Jaccard similarity of ``threshold``. A text without words has
    no signature and stays in a class of its own. Ids are expected to be unique integers.
    """
    staging = Staging(docs.sparkSession)
    sets = staging.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_prefixes, threshold=threshold), "doc_id long, spots array<int>, buckets array<long>"))
    # Equal sets travel as one.
    groups = staging.keep(sets.groupBy("spots").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))

    def alike(pairs: DataFrame) -> DataFrame:
        src, dst = (groups.select(F.col("node").alias(s), F.col("spots").alias(f"{s}_spots")) for s in ("src", "dst"))
        near = F.least(F.size("src_spots"), F.size("dst_spots")) >= (
            threshold * F.greatest(F.size("src_spots"), F.size("dst_spots")))
        return (pairs.join(src, "src").join(dst, "dst").where(near)
                .mapInArrow(partial(_similar, threshold=threshold), "src long, dst long"))

    def items(nodes: DataFrame) -> DataFrame:
        return groups.join(nodes, "node").select(
            "node", F.explode(F.col("spots").cast("array<long>")).alias("item"), F.lit(1).cast("long").alias("n"))

    members = groups.select(F.explode("buckets").alias("bucket"), "node").distinct()
    labels = link_members(members, alike, items, threshold)
    found = sets.join(groups.select("spots", "node"), "spots").where(F.size("spots") > 0)
    if labels is not None:
        found = found.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node"))
    alone = sets.where(F.size("spots") == 0)
    return found.select("doc_id", F.col("node").alias("class_id")).unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id")))
