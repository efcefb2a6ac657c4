"""Language of a text by rank-order profiles of letter n-grams.

A language profile lists the most frequent n-grams of one to three letters by rank. A
text is ranked the same way and goes to the language whose profile it is closest to:
the distance adds up how far each n-gram is out of place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, slices
from strata.operators.ordering import top_k_per_group

PROFILE = 300
#: Texts that a language's profile is learned from, at most.
TRAINING_TEXTS = 2_000
UNKNOWN = "und"
_GRAM = np.uint64((1 << 44) - 1)
_AT_ONCE = 1 << 18


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def _counted_grams(codes: np.ndarray, row: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of text and n-gram, and their counts, for the n-grams that belong to the first ``own`` characters."""
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
    letter = codes != 32
    bits = np.uint64(21)
    two = codes[:-1] | (codes[1:] << bits)
    three = two[:-1] | (codes[2:] << (bits * np.uint64(2)))
    two, three = two[:own], three[:own]
    pair = (letter[:-1] | letter[1:])[:own]
    middle = letter[1:-1][:own]
    grams = np.concatenate([codes[:own][letter[:own]], two[pair], three[middle]])
    # An n-gram across the space before a text takes the row of its letter.
    sides = np.where(letter[:-1], row[:-1], row[1:])[:own]
    owner = np.concatenate([row[:own][letter[:own]], sides[pair], row[1:-1][:own][middle]])
    return _totals((owner << np.uint64(44)) | (mix(grams) & _GRAM))


def _totals(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts or how often they occur."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    total = np.diff(first, append=len(keys)) if counts is None else np.add.reduceat(counts, first) if len(first) else first
    return keys[first], total


def _ranked(texts: pa.Array, top: int | None) -> tuple[np.ndarray, ...]:
    """Row, n-gram, count and rank of each text's n-grams, the ``top`` most frequent of each.

    Long texts are counted in parts and the counts added, so memory does not grow with them.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    codes = np.frombuffer(" ".join(["", *lower, ""]).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lower])  # the space before a text belongs to it
    parts = []
    for start in range(0, len(codes), _AT_ONCE):
        part = codes[start : start + _AT_ONCE + 2]
        row = np.repeat(np.arange(len(lower)), np.diff(np.clip(ends - start, 0, len(part)), prepend=0))
        row = np.concatenate([row, [len(lower) - 1] * (len(part) - len(row))]).astype(np.uint64)
        parts.append(_counted_grams(part, row, _AT_ONCE))
    keys, count = parts[0] if len(parts) == 1 else _totals(*(np.concatenate(side) for side in zip(*parts, strict=True)))
    owner = (keys >> np.uint64(44)).astype(np.int64)
    order = np.lexsort((-count, owner))
    start = np.searchsorted(owner, np.arange(len(lower) + 1))
    rank = np.arange(len(order)) - start[owner]
    if top:
        order, rank = order[rank < top], rank[rank < top]
    return owner[order], keys[order] & _GRAM, count[order], rank


@dataclass
class Profiles:
    """Rank of every n-gram in every language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, gram, count, _ = _ranked(batch["text"], None)
        table = pa.table({"lang": batch["lang"].take(pa.array(row)), "gram": gram.view(np.int64), "n": count})
        yield from table.group_by(["lang", "gram"]).aggregate([("n", "sum")]).rename_columns(
            ["lang", "gram", "n"]).to_batches()


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    At most ``TRAINING_TEXTS`` texts of each language are read, chosen by a hash of their
    id. The profiles, ``PROFILE`` n-grams each, are all that reaches the driver.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    chosen = top_k_per_group(known.select("doc_id", "lang"), ["lang"], TRAINING_TEXTS,
                             [F.xxhash64("doc_id"), F.col("doc_id")]).select("doc_id", "lang").distinct()
    # Two columns per chosen text, at most TRAINING_TEXTS for each language.
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    counts = sample.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    top = top_k_per_group(counts, ["lang"], PROFILE, [F.desc("n"), F.col("gram")]).collect()
    languages = sorted({r.lang for r in top})
    grams = np.unique(np.array([r.gram for r in top], np.int64).view(np.uint64))
    ranks = np.full((len(languages), len(grams)), PROFILE)
    for r in top:
        ranks[languages.index(r.lang), np.searchsorted(grams, np.uint64(r.gram))] = r.rank - 1
    return Profiles(languages, grams, ranks)


def _placed(texts: pa.Array, profiles: Profiles) -> pa.Array:
    """The closest language of each text and how well its n-grams are in place."""
    names = np.array([*profiles.languages, UNKNOWN], object)
    found, scores = [np.zeros(0, object)], [np.zeros(0)]
    for batch in slices(iter([pa.record_batch({"text": texts})]), "text"):
        n = batch.num_rows
        best, score = np.full(n, len(profiles.languages)), np.zeros(n)
        row, gram, _, rank = _ranked(batch["text"], PROFILE)
        if len(row) and len(profiles.languages):
            at = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
            known = profiles.grams[at] == gram
            away = [np.bincount(row, np.where(known & (own[at] < PROFILE), np.abs(own[at] - rank), PROFILE), n)
                    for own in profiles.ranks]
            size, away = np.bincount(row, minlength=n), np.stack(away)
            best = np.where(size > 0, away.argmin(axis=0), best)
            score = np.where(size > 0, 1 - away.min(axis=0) / np.maximum(size * PROFILE, 1), 0.0)
        found.append(names[best])
        scores.append(score)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores))],
                                      ["lang_pred", "lang_score"])


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1: how well the n-grams are in place).

    Only ``text`` is read; columns of these two names are replaced. A NULL text, or one
    without a letter, is ``und`` with score 0, and so is every text if no language was
    learned. Equal distances go to the language that sorts first.
    """
    def place(texts: pa.Array) -> pa.Array:
        return _placed(texts, profiles)

    # A filter on the result would place each text a second time if Spark could repeat the function.
    placed = F.arrow_udf(place, "lang_pred string, lang_score double").asNondeterministic()(F.col("text"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.select(*kept, placed.alias("__placed")).select(*kept, "__placed.*")
