"""Words and word windows of whole text columns as 64-bit hashes.

Texts arrive as Arrow columns. Their bytes lie in one buffer, so words, hashes and
windows of all rows come from a few numpy passes, without a Python object per word.
Hashes are polynomials modulo 2**64 over a prefix sum, the rolling scheme of Rabin and
Karp, followed by a bit mixer. Callers work on slices of a few megabytes, which bounds
the memory of a task whatever the length of its partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
SLICE_BYTES = 2 << 20

#: Bytes of letters, digits and every non-ASCII character.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next call."""
    if len(_powers[base]) < n:
        full = np.full(max(n, 1 << 16), base, np.uint64)
        full[0] = 1
        _powers[base] = np.cumprod(full)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span ``values[start:end]``; equal sequences give equal hashes anywhere."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values; positions past the end count as largest."""
    low = np.concatenate([values, np.full(width, np.iinfo(np.uint64).max, np.uint64)])
    span = 1
    while span * 2 <= width:
        low = np.minimum(low, np.concatenate([low[span:], low[-span:]]))
        span *= 2
    return np.minimum(low[: len(values)], low[width - span : width - span + len(values)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` values each, joined."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum(), dtype=np.int64) + np.repeat(starts - before, counts)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]


@dataclass
class Words:
    """The words of some texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, keep: np.ndarray = VISIBLE) -> Words:
    """The maximal runs of bytes that ``keep`` allows, text by text."""
    data, offsets = flat(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = keep[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(span_hashes(BYTE_VALUES[data], begins, ends), begins, ends, np.searchsorted(begins, offsets))


def folded_words(texts: pa.Array) -> Words:
    """Lower-case words of letters and digits; punctuation and case make no difference."""
    return split_words(pc.utf8_lower(texts), LETTERS)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the offset of each text's first.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    starts = ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], counts))
    return span_hashes(words.hashes, starts, ends), np.concatenate([[0], np.cumsum(counts)])


def _bytes(column: pa.Array) -> np.ndarray:
    """Size of each text, or of all texts of each list."""
    if pa.types.is_list(column.type):
        column = column.fill_null([]) if column.null_count else column
        ends = np.concatenate([[0], np.cumsum(_bytes(column.flatten()))])
        return np.diff(ends[column.offsets.to_numpy() - column.offsets[0].as_py()])
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def release_memory() -> None:
    """Give freed memory back to the system: a worker process serves many tasks, and two share an executor's room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory, and have this
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text columns of a slice hold about two megabytes, or one row."""
    for batch in batches:
        release_memory()
        if not batch.num_rows:
            continue
        size = sum(_bytes(batch[c]) for c in columns)
        part = (np.cumsum(size) - size) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield batch.slice(start, end - start)
    release_memory()


def multiset_overlap(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Jaccard similarity of the two texts' shingle multisets, row by row; 1 if both are empty."""
    sides = [shingles(folded_words(side), size) for side in (left, right)]
    rows = np.concatenate([np.repeat(np.arange(len(left)), np.diff(offsets)) for _, offsets in sides])
    hashes = np.concatenate([h for h, _ in sides])
    sign = np.concatenate([np.full(len(h), s) for (h, _), s in zip(sides, (1, -1), strict=True)])
    order = np.lexsort((hashes, rows))
    rows, hashes, sign = rows[order], hashes[order], sign[order]
    total = np.bincount(rows, minlength=len(left)).astype(float)
    if not len(rows):
        return np.ones(len(left))
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])]))
    apart = np.bincount(rows[first], np.abs(np.add.reduceat(sign, first)), minlength=len(left))
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)
