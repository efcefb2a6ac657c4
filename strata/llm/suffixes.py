"""Equal strings among the suffixes of a text, sorted with a difference cover.

Suffixes are compared by their first bytes only, up to a fixed length. Long common beginnings make that slow for a plain
sort. A difference cover avoids it: of any two positions, the pair a few bytes further on,
the same number for both, lies in a small sample of all positions. The sample is sorted
once; the order of two suffixes then follows from a few leading bytes and two ranks.
"""

from __future__ import annotations

import numpy as np

PERIOD = 13
#: Every difference modulo 13 occurs between two of these residues.
COVER = np.array([0, 1, 3, 9])
_LEAD = PERIOD - 1
_INDEX = np.full(PERIOD, -1)
_INDEX[COVER] = np.arange(len(COVER))
#: For each pair of residues, the least step that takes both into the cover.
_STEPS = np.array([[next(s for s in range(PERIOD) if _INDEX[(a + s) % PERIOD] >= 0 and _INDEX[(b + s) % PERIOD] >= 0)
                    for b in range(PERIOD)] for a in range(PERIOD)])


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    out = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | data[k : len(data) - 7 + k]
    return out


def _pieces(eights: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The strings of ``size`` bytes from ``at`` on, in numbers of eight bytes; the last one cut."""
    full, rest = divmod(size, 8)
    pieces = [eights[at + 8 * k] for k in range(full)]
    return pieces + ([eights[at + 8 * full] >> np.uint64(64 - 8 * rest)] if rest else [])


def _changes(pieces: list[np.ndarray]) -> np.ndarray:
    """Where a row of ``pieces`` differs from the row before it; true for the first."""
    out = np.zeros(len(pieces[0]), bool)
    out[:1] = True
    for piece in pieces:
        out[1:] |= piece[1:] != piece[:-1]
    return out


def _common(pieces: list[np.ndarray]) -> np.ndarray:
    """How many leading bytes each row of ``pieces`` shares with the row before it; none for the first."""
    shared = np.zeros(len(pieces[0]), np.int64)
    equal = np.arange(1, len(shared))
    for piece in pieces:
        apart = piece[equal] ^ piece[equal - 1]
        differs = apart != 0
        lead = (apart[differs][:, None] < (np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64))).sum(axis=1)
        shared[equal[differs]] += lead
        equal = equal[~differs]
        shared[equal] += 8
    return shared


def _sample_ranks(eights: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """For each step: rank of every sample string by its first ``size`` bytes less that step."""
    whole = -(-size // 8) * 8
    pieces = _pieces(eights, sample, whole)
    order = np.lexsort(pieces[::-1])
    shared = _common([piece[order] for piece in pieces])
    ranks = np.empty((PERIOD, len(sample)), np.int64)
    for step in range(PERIOD):
        ranks[step, order] = np.cumsum(shared < size - step)
    return ranks


def equal_strings(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[at:at + size]``; returns their order and where a new string begins in it."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    eights = _eights(np.concatenate([data, np.zeros(size + 2 * PERIOD + 16, np.uint8)]))
    near = np.zeros(len(data) + 2 * PERIOD, np.int64)  # only what a step from a string's start can reach is ranked
    near[at] = 1
    near = np.cumsum(near)
    near[PERIOD:] -= near[:-PERIOD].copy()
    sample = np.flatnonzero((near > 0) & (_INDEX[np.arange(len(near)) % PERIOD] >= 0))
    number = np.zeros(len(near), np.int64)
    number[sample] = np.arange(len(sample))
    ranks = _sample_ranks(eights, sample, size)

    first = _pieces(eights, at, min(_LEAD, size))
    by_lead = np.lexsort(first[::-1])
    lead = np.empty(len(at), np.int64)
    lead[by_lead] = np.cumsum(_changes([piece[by_lead] for piece in first]))

    def keys(members: np.ndarray, step: int) -> np.ndarray:
        return lead[members] * (len(sample) + 1) + ranks[step, number[at[members] + step]]

    classes = []
    for a in range(PERIOD):
        members = np.flatnonzero(at % PERIOD == a)
        classes.append(members[np.argsort(keys(members, _STEPS[a, a]), kind="stable")])
    order = np.empty(len(at), np.int64)
    for a, members in enumerate(classes):
        place = np.arange(len(members))
        for b, others in enumerate(classes):
            if a != b and len(members) and len(others):
                step = _STEPS[a, b]
                place += np.searchsorted(keys(others, step), keys(members, step), "right" if b < a else "left")
        order[place] = members
    return order, _changes(_pieces(eights, at[order], size))
