"""Find documents that contain benchmark items, by SimHash windows of the items' size.

Every window of a document as long as an item gets a 64-bit SimHash of its word pairs, and
so do windows as long as parts of the item: few edits leave at least one part as it was,
wherever they lie. Fingerprints are compared through a multi-index: two that differ in at
most seven bits differ in at most one bit of one of their four 16-bit blocks, so four
lookups per window find every fingerprint within that radius, and a window meets about one
in a thousand others. Around each hit, the window most like the item is then found by the
exact overlap of their weighted word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, folded_words, ranges, shingles, slices, span_hashes

SHINGLE = 5
RADIUS, BLOCKS = 7, 4
#: An item has two parts, and one more for every so many words.
PART_WORDS = 45
#: Items held by one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Items share a window length if it covers this share of their words.
_FIT = 1.3
_CACHED = 2048


def _fingerprints(votes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each position that has so many after it."""
    pairs = max(length - 1, 1)
    count = max(len(votes) - pairs, 0)
    out = np.empty(count, np.uint64)
    for i in range(0, count, _CACHED):  # parts that stay in the processor's cache
        part = votes[i + pairs : i + pairs + _CACHED] - votes[i : min(i + _CACHED, count)]
        ones = part.view(np.uint8 if votes.shape[1] == 8 else np.uint32)
        out[i : i + len(part)] = np.packbits(ones > pairs // 2).view(np.uint64)
    return out


def _votes(words: Words, longest: int) -> np.ndarray:
    """Running count of each bit over the word pairs, several counters in one 64-bit number.

    The difference of two rows holds the counts of the pairs between them. They fit
    their counters, although the running counts themselves flow over.
    """
    n = len(words.hashes)
    start = np.arange(n)
    pair = span_hashes(words.hashes, start, np.minimum(start + 2, n))
    bits = np.unpackbits(pair.view(np.uint8).reshape(n, 8), axis=1).astype(np.uint8 if longest <= 256 else np.uint32)
    packed = bits.view(np.uint64)
    sums = np.zeros((n + 1, packed.shape[1]), np.uint64)
    np.cumsum(packed, axis=0, out=sums[1:])
    return sums


def window_lengths(sizes: list[int]) -> list[int]:
    """Few window lengths so that each item size has one that covers most of it."""
    chosen: list[int] = []
    for size in sorted(set(sizes)):
        if not chosen or size > chosen[-1] * _FIT:
            chosen.append(size)
    return chosen


@dataclass
class Items:
    """Benchmark items of one pass: id, number of words and bag of shingles of each."""

    ids: list[int]
    sizes: np.ndarray
    bags: list[Counter]


@dataclass
class Prints:
    """Fingerprints of one window length, and where to find those that share a near block.

    ``first[b, v]`` to ``first[b, v + 1]`` are the places in ``near`` of the fingerprints
    whose block ``b`` differs from ``v`` in few enough bits.
    """

    values: np.ndarray
    items: np.ndarray
    first: np.ndarray
    near: np.ndarray

    def within_radius(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which windows lie within the radius of which items."""
        pairs = []
        for block, value in enumerate(found.view(np.uint16).reshape(-1, BLOCKS).T):
            count = self.first[block, value.astype(np.int64) + 1] - self.first[block, value]
            some = np.flatnonzero(count)
            other = self.near[ranges(self.first[block, value[some]], count[some])]
            window = np.repeat(some, count[some])
            close = np.bitwise_count(found[window] ^ self.values[other]) <= RADIUS
            pairs.append((window[close], self.items[other[close]]))
        return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def read_items(items: list[tuple[int, str]]) -> tuple[Items, Words]:
    """The items that have words."""
    words = folded_words(pa.array([text for _, text in items], pa.string()))
    hashes, offsets = shingles(words, SHINGLE)
    bags = [Counter(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)]
    return Items([name for name, _ in items], words.counts, bags), words


def _pieces(words: Words) -> np.ndarray:
    """Item, first word and length of every whole item and of its parts of five words or more."""
    out = [np.zeros((0, 3), np.int64)]
    for i, size in enumerate(words.counts.tolist()):
        part = size // (2 + size // PART_WORDS)
        starts = range(0, size - part + 1, part) if part >= SHINGLE else []
        out.append(np.array([(i, 0, size), *[(i, at, part) for at in starts]]) if size else out[0])
    return np.concatenate(out)


def build_index(words: Words) -> dict[int, Prints]:
    """The fingerprints of all items and their parts, by window length."""
    item, at, size = _pieces(words).T
    lengths = window_lengths(size.tolist())
    votes = _votes(words, max(lengths, default=0))
    flips = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                      for bits in combinations(range(16), n)], np.uint16)
    index = {}
    for length, after in zip(lengths, [*lengths[1:], np.inf], strict=True):
        mine = np.flatnonzero((size >= length) & (size < after))
        values = _fingerprints(votes, length)[words.offsets[item[mine]] + at[mine]]
        first, near, base = np.zeros((BLOCKS, (1 << 16) + 1), np.int64), [], 0
        for block, value in enumerate(values.view(np.uint16).reshape(-1, BLOCKS).T):
            keys = (value[:, None] ^ flips).ravel()
            near.append((np.argsort(keys, kind="stable") // len(flips)).astype(np.int32))
            first[block] = base + np.searchsorted(np.sort(keys), np.arange((1 << 16) + 1))
            base += len(keys)
        index[length] = Prints(values, item[mine], first, np.concatenate(near))
    return index


def build_lookup(words: Words, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each item, so many that every match holds one of them.

    Returns the distinct shingles in ascending order, where the items of each begin, and
    these items. Items of fewer than five words are left out: they match exact copies
    only, which have equal fingerprints.
    """
    hashes, offsets = shingles(words, SHINGLE)
    values, place, spread = np.unique(hashes, return_inverse=True, return_counts=True)
    found = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(words.counts >= SHINGLE):
        own = place[offsets[i] : offsets[i + 1]]
        # A match shares this many shingles, so it lacks fewer than are chosen here.
        least = max(int(np.ceil(threshold * len(own) - 1e-9)), 1)
        rare = np.unique(own[np.lexsort((own, spread[own]))][: len(own) - least + 1])
        found.append(np.stack([rare, np.full(len(rare), i)], axis=1))
    pairs = np.concatenate(found)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    keys, first = np.unique(pairs[:, 0], return_index=True)
    return values[keys], np.append(first, len(pairs)), pairs[:, 1]


def _by_fingerprint(words: Words, index: dict[int, Prints]) -> tuple[np.ndarray, np.ndarray]:
    """First words of windows like an item or a part of it, and these items."""
    votes, end = _votes(words, max(index, default=0)), np.repeat(words.offsets[1:], words.counts)
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for length, prints in index.items():
        window, item = prints.within_radius(_fingerprints(votes, length))
        inside = window + length <= end[window]
        hits.append((window[inside], item[inside]))
    return tuple(np.concatenate(side) for side in zip(*hits, strict=True))


def _by_shingle(hashes: np.ndarray, lookup: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles that are among the rarest of an item, and these items."""
    keys, first, owners = lookup
    if not len(keys) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    hit = np.flatnonzero(keys[near] == hashes)
    count = np.diff(first)[near[hit]]
    return np.repeat(hit, count), owners[ranges(first[near[hit]], count)]


def _windows_around(here: np.ndarray, low: int, high: int, hashes: np.ndarray, bag: Counter,
                    threshold: float) -> np.ndarray:
    """First shingles of the windows that hold one of the places ``here`` and may match, the likeliest first.

    Each comes with the most that its overlap with the item can be.
    """
    n = bag.total()
    begin = np.maximum(np.maximum(here - n + 1, low), np.concatenate([[0], here[:-1] + 1]))
    starts = ranges(begin, here - begin + 1)
    base, stops = starts[0], np.minimum(starts + n, high)
    known = np.isin(hashes[base : stops[-1]], np.fromiter(bag, np.uint64, len(bag)))
    sums = np.concatenate([[0], np.cumsum(known)])
    shared = sums[stops - base] - sums[starts - base]
    most = shared / (stops - starts + n - shared)
    able = np.flatnonzero(most >= threshold - 1e-9)
    able = able[np.argsort(-most[able], kind="stable")]
    return np.stack([starts[able] - low, most[able]], axis=1)


def _overlap(words: Words, start: int, end: int, item: Counter) -> float:
    size = min(SHINGLE, end - start)
    at = np.arange(start, end - size + 1)
    window = Counter(span_hashes(words.hashes[start:end], at - start, at - start + size).tolist())
    shared = sum((window & item).values())
    return shared / (sum(window.values()) + sum(item.values()) - shared)


def _best_windows(texts: pa.Array, items: Items, index: dict, lookup: tuple | None, threshold: float) -> dict:
    """Similarity, first word and length of the best window per text and item, if it reaches the threshold."""
    words = folded_words(texts)
    hashes, offsets = shingles(words, SHINGLE)
    at, item = _by_fingerprint(words, index)
    row = np.searchsorted(words.offsets, at, side="right") - 1
    # The shingle that starts there, or the last one of the text.
    place = np.minimum(at - words.offsets[row] + offsets[row], offsets[row + 1] - 1)
    if lookup:
        more, owner = _by_shingle(hashes, lookup)
        place, item = np.append(place, more), np.append(item, owner)
        at = np.append(at, np.full(len(more), -1))
        row = np.append(row, np.searchsorted(offsets, more, side="right") - 1)
    order = np.lexsort((at, place, item, row))
    at, place, item, row = at[order], place[order], item[order], row[order]
    groups = np.append(np.flatnonzero(np.diff(row, prepend=-1) | np.diff(item, prepend=-1)), len(at))
    best: dict = {}
    for a, b in zip(groups, groups[1:], strict=False):
        text, i = int(row[a]), int(item[a])
        size, bag, begin, end = int(items.sizes[i]), items.bags[i], *words.offsets[text : text + 2].tolist()
        if size < SHINGLE:  # one shingle, of fewer words than those of the text
            tries = np.stack([at[a:b] - begin, np.ones(b - a)], axis=1)
        else:
            tries = _windows_around(np.unique(place[a:b]), offsets[text], offsets[text + 1], hashes, bag, threshold)
        top = (0.0, 0, 0)
        for first, most in tries.tolist():
            if most < top[0] - 1e-9:
                break
            stop = min(begin + int(first) + size, end)
            score = _overlap(words, begin + int(first), stop, bag)
            if score >= threshold and (score, -first) > (top[0], -top[1]):
                top = score, int(first), stop - begin - int(first)
        if top[2]:
            best[text, items.ids[i]] = top
    return best


def _matches(batches: Iterator[pa.RecordBatch], **search) -> Iterator[pa.RecordBatch]:
    """The best window of every (document, item) whose similarity reaches the threshold."""
    for batch in slices(batches, "text"):
        best = _best_windows(batch["text"], **search)
        rows = sorted(best)
        yield pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array([r for r, _ in rows], pa.int64())),
            "item_id": pa.array([i for _, i in rows], pa.int64()),
            "similarity": pa.array([best[r][0] for r in rows], pa.float64()),
            "first_word": pa.array([best[r][1] for r in rows], pa.int64()),
            "n_words": pa.array([best[r][2] for r in rows], pa.int64()),
        })


def _clean(batches: Iterator[pa.RecordBatch], **search) -> Iterator[pa.RecordBatch]:
    """The rows whose text matches no item."""
    for batch in slices(batches, "text"):
        clean = np.ones(batch.num_rows, bool)
        clean[[row for row, _ in _best_windows(batch["text"], **search)]] = False
        yield batch.filter(pa.array(clean))


def _passes(benchmark: DataFrame, threshold: float, exact: bool) -> Iterator[dict]:
    """What to search for in each pass over the documents."""
    rows = benchmark.where("item_id is not null").select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator()
    while part := [tuple(row) for row in islice(rows, ITEMS_PER_PASS)]:
        items, words = read_items(part)
        yield {"items": items, "index": build_index(words), "lookup": build_lookup(words, threshold) if exact else None,
               "threshold": threshold}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the words of the best window, per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A
    window matches if the multisets of five-word shingles (letters and digits, lower
    case) of window and item overlap by at least ``threshold``; of equal windows the
    first counts. Items and documents without words match nothing; an item of fewer than
    five words is one shingle. Items without id are left out. A repeated row returns its
    matches again. The documents are never shuffled: items go to every task, at most
    ``ITEMS_PER_PASS`` per pass.

    Fingerprints can miss a match whose edits touch every part of an item. With ``exact``,
    places that hold one of an item's rarest shingles are tried too, which misses none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, similarity double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for search in _passes(benchmark, threshold, exact):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(partial(_matches, **search), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """The rows of ``docs``, all columns, without those that hold a benchmark passage.

    Every row is judged by its own text, whether its id is missing, repeated or unique.
    """
    for search in _passes(benchmark, threshold, exact):
        docs = docs.mapInArrow(partial(_clean, **search), docs.schema)
    return docs
