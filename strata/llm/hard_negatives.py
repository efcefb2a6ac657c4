"""Hard negatives for contrastive training, by exact integer similarities.

Anchors are compared with all rows in tiles: a block of anchors, small enough for every
task to hold, meets the rows of each task a few hundred at a time. Strassen's recursion
multiplies a tile with seven products of half the size in place of eight. A task keeps a
few best rows per anchor; such heaps merge in any order, so a lost executor costs only its
running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import longest, matrix
from strata.operators.ordering import top_k_per_group
from strata.operators.staging import Staging

#: Anchors that are compared at once; they travel to every task.
ANCHORS = 4096
_TILE = 512
_LEAF = 32
_PAIRS_PER_TASK = 1 << 23
_NONE = -np.iinfo(np.int64).max


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of integer matrices; through doubles where they hold every sum."""
    bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if bound < 1 << 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices; odd sides are padded with zeros and cut again."""
    if min(*a.shape, b.shape[1]) <= _LEAF:
        return _leaf(a, b)
    height, width = a.shape[0], b.shape[1]
    rows, inner, columns = ((side + 1) // 2 for side in (*a.shape, width))
    out = np.empty((2 * rows, 2 * columns), np.int64)
    a = np.pad(a, ((0, 2 * rows - height), (0, 2 * inner - a.shape[1])))
    b = np.pad(b, ((0, 2 * inner - b.shape[0]), (0, 2 * columns - width)))
    a11, a12, a21, a22 = a[:rows, :inner], a[:rows, inner:], a[rows:, :inner], a[rows:, inner:]
    b11, b12, b21, b22 = b[:inner, :columns], b[:inner, columns:], b[inner:, :columns], b[inner:, columns:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out[:rows, :columns], out[:rows, columns:] = p1 + p4 - p5 + p7, p3 + p5
    out[rows:, :columns], out[rows:, columns:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:height, :width]


class Heaps:
    """The ``size`` best (score, id) of each row: high scores first, then small ids."""

    def __init__(self, rows: int, size: int):
        self.scores = np.full((rows, size), _NONE)
        self.ids = np.zeros((rows, size), np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates, given as flat arrays in any order."""
        better = scores >= self.scores[rows, -1]
        rows, scores, ids = rows[better], scores[better], ids[better]
        order = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        first = place < self.scores.shape[1]
        rows, place = rows[first], place[first]
        changed, at = np.unique(rows, return_inverse=True)
        new_scores = np.full((len(changed), self.scores.shape[1]), _NONE)
        new_ids = np.zeros_like(new_scores)
        new_scores[at, place], new_ids[at, place] = scores[first], ids[first]
        scores, ids = np.hstack([self.scores[changed], new_scores]), np.hstack([self.ids[changed], new_ids])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[changed] = np.take_along_axis(scores, order, 1)
        self.ids[changed] = np.take_along_axis(ids, order, 1)

    def rows(self) -> tuple[np.ndarray, ...]:
        row, place = np.nonzero(self.scores != _NONE)
        return row, self.scores[row, place], self.ids[row, place]


def _tiles(batches: Iterator[pa.RecordBatch], x: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and labels of a few hundred rows, and their products with all anchors."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE):
            tile = batch.slice(start, _TILE)
            yield (tile["vec_id"].to_numpy(), tile["label"].to_numpy(),
                   strassen(x, np.ascontiguousarray(matrix(tile["x"], x.shape[1]).T)))


def _positives(batches: Iterator[pa.RecordBatch], anchors: dict, count: int) -> Iterator[pa.RecordBatch]:
    heaps = Heaps(len(anchors["x"]), count)
    for ids, labels, scores in _tiles(batches, anchors["x"]):
        same = (labels == anchors["label"][:, None]) & (ids != anchors["vec_id"][:, None])
        row, column = np.nonzero(same & (scores >= heaps.scores[:, -1:]))
        heaps.add(row, scores[row, column], ids[column])
    row, score, ids = heaps.rows()
    yield pa.record_batch({"anchor": row, "positive_score": score, "positive_id": ids})


def _negatives(batches: Iterator[pa.RecordBatch], anchors: dict, count: int, window: tuple[int, int]
               ) -> Iterator[pa.RecordBatch]:
    pairs = anchors["pairs"]  # one row per anchor and positive: the anchor and the positive's score
    heaps = Heaps(len(pairs), count)
    low, high = -(-pairs[:, 1] * window[0] // 100), pairs[:, 1] * window[1] // 100
    steps = np.searchsorted(pairs[:, 0], np.arange(len(anchors["x"]) + 1))
    most = int(np.diff(steps).max(initial=0))
    for ids, labels, scores in _tiles(batches, anchors["x"]):
        other = labels != anchors["label"][:, None]
        for k in range(most):
            own = np.flatnonzero(np.diff(steps) > k)
            pair = steps[own] + k
            least = np.maximum(low[pair], heaps.scores[pair, -1])[:, None]
            mine = scores[own]
            row, column = np.nonzero(other[own] & (mine >= least) & (mine <= high[pair][:, None]))
            heaps.add(pair[row], mine[row, column], ids[column])
    row, score, ids = heaps.rows()
    yield pa.record_batch({"pair": row, "negative_score": score, "negative_id": ids})


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of another label that are nearly as similar to an anchor as its positives.

    Both tables have ``vec_id`` (integer), ``label`` and ``x``, an array of integers; rows with
    a NULL in any of them take no part. The score of a row is its inner product with the
    anchor, which must fit 64 bits; higher scores come first, ties by smaller id. Positives
    are an anchor's first ``positives`` rows of its label with another id. For each, the
    first ``negatives`` rows of other labels return whose score lies within ``window``
    percent of the positive's, ``rank``ed from 1. Shorter vectors count as filled up with
    zeros. Anchors without a positive, and positives without a negative, give no rows;
    repeated anchors give repeated rows, and copies of a row take a place each.
    """
    spark = rows.sparkSession
    names = ["vec_id", "label", "x"]
    kept = " is not null and ".join(names) + " is not null"
    rows = rows.where(kept).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "x")
    anchors = anchors.where(kept).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "x")
    staging, results = Staging(spark), []
    total, width = anchors.count(), max(longest(rows), longest(anchors))
    blocks = -(-total // ANCHORS)
    ready = staging.keep(anchors.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(max(blocks, 1)))))
    # Few anchors need few tasks, each with one set of heaps to merge.
    rows = rows.coalesce(max(1, rows.count() * min(total, ANCHORS) // _PAIRS_PER_TASK + 1))
    for block in range(blocks):
        table = ready.where(F.col("block") == block).toArrow().combine_chunks().sort_by("vec_id")
        if not table.num_rows:
            continue
        held = {"vec_id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(),
                "x": matrix(table["x"].combine_chunks(), width)}
        near = rows.mapInArrow(partial(_positives, anchors=held, count=positives),
                               "anchor long, positive_score long, positive_id long")
        order = [F.desc("positive_score"), F.col("positive_id")]
        best = sorted(top_k_per_group(near, ["anchor"], positives, order, "place").collect(),
                      key=lambda r: (r.anchor, r.place))
        held["pairs"] = np.array([(r.anchor, r.positive_score) for r in best], np.int64).reshape(-1, 2)
        found = rows.mapInArrow(partial(_negatives, anchors=held, count=negatives, window=window),
                                "pair long, negative_score long, negative_id long")
        ranked = top_k_per_group(found, ["pair"], negatives, [F.desc("negative_score"), F.col("negative_id")])
        pairs = spark.createDataFrame(
            pa.table({"pair": np.arange(len(best)), "anchor_id": held["vec_id"][held["pairs"][:, 0]],
                      "positive_id": np.array([r.positive_id for r in best], np.int64),
                      "positive_score": held["pairs"][:, 1]}))
        results.append(staging.keep(ranked.join(F.broadcast(pairs), "pair").select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)
