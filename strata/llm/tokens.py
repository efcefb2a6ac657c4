"""Token ids of whole text columns with a byte-level BPE vocabulary.

The ids are those that the ``tokenizers`` library gives for the same vocabulary file.
Spaces bound tokens, so a word with its leading space always has the same ids: each
distinct word is encoded once, remembered by its hash, and the ids of all texts are then
gathered by numpy.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from strata.llm.words import flat, ranges, split_words

VOCABULARY = "byte_bpe_50k.json"
#: How a text falls apart before merging: contractions, words, numbers, symbols, white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space before more white space is not a boundary between tokens.
_SPACES = r" ([\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
_WORD = np.arange(256) != 32
_REMEMBERED = 1_000_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes text columns; remembers the ids of recent words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in data["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self._known = np.array([2**64 - 1], np.uint64)
        self._start, self._size = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def one(self, text: str) -> list[int]:
        return self._bpe.encode(text, allowed_special="all", disallowed_special=())

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._known, hashes)
        return at, self._known[at] != hashes

    def _learn(self, data: np.ndarray, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words in one go: all of them, each after its space, cut where a word's bytes end."""
        hashes, first = np.unique(hashes, return_index=True)
        size = ends[first] - begins[first] + 1
        ids = np.array(self._bpe.encode_ordinary(data[ranges(begins[first] - 1, size)].tobytes().decode()), np.uint32)
        cuts = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(size)) + 1
        if len(self._known) + len(hashes) > _REMEMBERED:
            self._forget()
        place = np.searchsorted(self._known, hashes)
        start = np.concatenate([[0], cuts[:-1]])
        self._start = np.insert(self._start, place, start + len(self._ids))
        self._size = np.insert(self._size, place, cuts - start)
        self._known = np.insert(self._known, place, hashes)
        self._ids = np.concatenate([self._ids, ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offset of each text's first; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _SPACES)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        plain = pc.if_else(whole, "", texts)
        words, (data, offsets) = split_words(plain, _WORD), flat(plain)
        # A text's first word may have no space before it; a text with runs of spaces is encoded in one go.
        some = np.flatnonzero(words.counts > 0)
        head = words.offsets[some]
        head = head[words.begins[head] == offsets[some]]
        later = np.ones(len(words.hashes), bool)
        later[head] = False
        later = np.flatnonzero(later)
        at, new = self._find(words.hashes[later])
        if new.any():
            missing = later[new]
            self._learn(data, words.hashes[missing], words.begins[missing], words.ends[missing])
            at, new = self._find(words.hashes[later])
            if new.any():  # the memory was full and began anew
                self._forget()
                self._learn(data, words.hashes[later], words.begins[later], words.ends[later])
                at, _ = self._find(words.hashes[later])
        alone = [self.one(t) for t in pc.filter(texts, whole).to_pylist()]
        first = [self._bpe.encode_ordinary(data[a:b].tobytes().decode())
                 for a, b in zip(words.begins[head].tolist(), words.ends[head].tolist(), strict=True)]
        extra = [*first, *alone]
        sizes = np.array([len(x) for x in extra], np.int64)
        values = np.concatenate([self._ids, np.array([i for x in extra for i in x], np.uint32)])
        begin = len(self._ids) + np.cumsum(sizes) - sizes
        # One entry per word, and one per text that was encoded whole, in the order of the texts.
        entire = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        start, count = np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), np.int64)
        start[later], count[later] = self._start[at], self._size[at]
        start[head], count[head] = begin[: len(head)], sizes[: len(head)]
        before = words.offsets[entire]
        start, count = np.insert(start, before, begin[len(head) :]), np.insert(count, before, sizes[len(head) :])
        entries = words.counts.copy()
        entries[entire] += 1
        total = np.concatenate([[0], np.cumsum(count)])
        return values[ranges(start, count)], total[np.concatenate([[0], np.cumsum(entries)])]


@lru_cache(2)
def encoder(path: str | None = None) -> Encoder:
    """One encoder per process and file; None names the file of ``default_vocabulary``."""
    return Encoder(path or default_vocabulary())
