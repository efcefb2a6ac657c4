"""Grade documents by ordinal regression on hashed text.

Ratings are ordered grades 0, 1, 2, .... One weight per hashed word, shared by all
grades, gives a document a single score, and ordered thresholds cut the score into
grades: P(grade > k) is the logistic of the score minus the k-th threshold. The model
gives an expected grade and the probability of reaching a grade, to select documents by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import LETTERS, VISIBLE, distinct, flat, folded_words, slices, span_hashes, split_words

WORD_BITS = 18
#: Rated documents that the model is fitted on, at most.
TRAINING_TEXTS = 6_000
_LEAST_TEXTS = 5  # rarer features keep the weight 0
_BINS = 16
_LEVELS = 2.0 ** np.arange(-9, 0)  # shares are cut at 1/512, 1/256, ..., 1/2
_KINDS = (LETTERS, np.array([chr(b).isupper() for b in range(128)] + [False] * 128),
          np.array([chr(b).isdigit() for b in range(128)] + [False] * 128), VISIBLE & ~LETTERS)
_STEMS = (3, 5)  # bytes of a word's beginning, for word families that the ratings show in part
SIZE = (1 << WORD_BITS) + _BINS * (len(_KINDS) + 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every distinct feature: words, and shares of kinds of characters and new words."""
    words = folded_words(texts)
    n = len(texts)
    data, offsets = flat(pc.utf8_lower(texts))
    stems = [span_hashes(data.astype(np.uint64), words.begins, np.minimum(words.begins + size, words.ends))
             for size in _STEMS]
    keys = distinct(np.concatenate([(words.rows.astype(np.uint64) << np.uint64(WORD_BITS))
                                     | (h >> np.uint64(64 - WORD_BITS)) for h in (words.hashes, *stems)]))
    row, feature = (keys >> np.uint64(WORD_BITS)).astype(np.int64), (keys & np.uint64((1 << WORD_BITS) - 1))
    data, offsets = flat(texts)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / np.maximum(np.diff(offsets), 1)
              for kind in _KINDS]
    shares.append(np.bincount(row, minlength=n) / np.maximum(split_words(texts).counts, 1) / 4)
    bins = [(1 << WORD_BITS) + _BINS * i + np.searchsorted(_LEVELS, share) for i, share in enumerate(shares)]
    return (np.concatenate([row, np.tile(np.arange(n), len(bins))]),
            np.concatenate([feature.astype(np.int64), *bins]))


@dataclass
class GradeModel:
    """Weights of all features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        row, feature = features(texts)
        score = np.bincount(row, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_grades(texts: pa.Array, grades: np.ndarray, steps: int = 120, penalty: float = 2e-4,
               rate: float = 0.05) -> GradeModel:
    """Maximum likelihood with a quadratic penalty, by Adam steps over all given texts."""
    top = max(int(grades.max(initial=1)), 1)
    parts, before = [], 0
    for part in slices(iter([pa.record_batch({"text": texts})]), "text"):
        row, feature = features(part["text"])
        parts.append(np.stack([row + before, feature]).astype(np.int32))
        before += part.num_rows
    row, feature = np.concatenate(parts, axis=1)
    often = np.bincount(feature, minlength=SIZE)[feature] >= _LEAST_TEXTS
    row, feature = row[often], feature[often]
    used, feature = np.unique(feature, return_inverse=True)
    above = (grades[:, None] > np.arange(top)).astype(float)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    # The first threshold and the gaps above it: gaps stay positive, thresholds ordered.
    first = np.log((1 - share) / share)
    values = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    one_hot = np.eye(top + 1)[grades]
    for step in range(1, steps + 1):
        weights, cut = values[: len(used)], values[len(used) :]
        gaps = np.exp(cut[1:])
        thresholds = cut[0] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[feature], minlength=len(grades))
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        full = np.hstack([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))])
        chance = np.maximum((one_hot * (full[:, :-1] - full[:, 1:])).sum(axis=1), 1e-9)
        slope = tail * (1 - tail)
        # Each document's likelihood moves with the threshold below its grade and the one above.
        pull = (one_hot[:, 1:] - one_hot[:, :-1]) * slope / chance[:, None] / len(grades)
        by_cut = pull.sum(axis=0)
        grad = np.concatenate([
            -np.bincount(feature, pull.sum(axis=1)[row], minlength=len(used)) + penalty * weights,
            [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(SIZE, np.float32)
    out[used] = values[: len(used)]
    return GradeModel(out, values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))]))


def learn_grades(docs: DataFrame, ratings: DataFrame, grade: Column) -> GradeModel:
    """Fit a model on the texts of rated documents. Without any it gives every text the lowest grade.

    ``ratings`` has ``doc_id`` and what the expression ``grade`` reads: an integer from 0
    up. At most ``TRAINING_TEXTS`` ratings, chosen by a hash of their id, are used. Rows
    with a NULL id, grade or text are left out.
    """
    rated = ratings.select("doc_id", grade.cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(TRAINING_TEXTS)
    sample = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "grade").toArrow())
    if not sample.num_rows:
        return GradeModel(np.zeros(SIZE, np.float32), np.full(1, np.inf))
    return fit_grades(sample["text"].combine_chunks(), sample["grade"].to_numpy())


def _graded(batches: Iterator[pa.RecordBatch], model: GradeModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        tails = model.tails(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1),
                               "tails": pa.array(list(tails), pa.list_(pa.float64()))})


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tails``: P(grade >= 1), P(grade >= 2), ..., for every row.

    NULL counts as an empty text, which is graded by the thresholds and its lack of words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_graded, model=model), f"doc_id {kind}, expected_grade double, tails array<double>")
