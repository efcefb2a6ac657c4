"""Repeated byte strings against a plain search on small texts."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from strata.llm import byte_dedup
from strata.llm.suffixes import equal_strings
from strata.session import ensure_checkpoint_dir


@pytest.mark.parametrize("size", [5, 12, 13, 50, 64])
def test_suffixes_sort_like_their_strings(size):
    rng = np.random.default_rng(size)
    data = np.concatenate([rng.integers(97, 99, 400), np.tile(rng.integers(97, 110, 70), 6), np.full(200, 97)]).astype(np.uint8)
    at = rng.permutation(len(data) - size)[:700]
    order, new = equal_strings(data, at, size)
    strings = [bytes(data[i : i + size]) for i in at]
    assert sorted(order.tolist()) == list(range(len(at)))
    ranked = [strings[i] for i in order]
    assert ranked == sorted(strings)
    assert new.tolist() == [i == 0 or ranked[i] != ranked[i - 1] for i in range(len(at))]


def _plain(docs, size):
    """Removed positions by a dictionary of all strings."""
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            key = data[i : i + size]
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first[data[i : i + size]] < (float("inf") if doc is None else doc):
                gone[i : i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared passages, a common line, loops, copies and odd rows."""
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared, line = noise(600), noise(70)
    docs = []
    for i in range(60):
        at = rng.randrange(500)
        docs.append((i, noise(rng.randrange(90)) + shared[at : at + rng.randrange(130)] + noise(30) + line + noise(40)))
    docs += [(100, docs[3][1]), (101, docs[3][1]), (102, "ha" * 150), (103, "x" + "ha" * 120), (104, None), (105, ""),
             (106, "short"), (106, docs[7][1]), (7, docs[8][1]), (None, docs[9][1]), (None, noise(80) + "same" * 30),
             (None, "same" * 30)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("crowded", [byte_dedup.CROWDED, 3])
def test_earlier_strings_equal_plain_search(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(byte_dedup, "CROWDED", crowded)
    monkeypatch.setattr(byte_dedup, "_AT_ONCE", 1000)  # long texts are read in parts
    monkeypatch.setattr(byte_dedup, "_RUNS_PER_BUCKET", 50)
    table = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS run", "text AS mark")
    got = byte_dedup.remove_earlier_strings(table.repartition(4))
    assert got.columns == ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    found = sorted(((r.doc_id, bytes(r.kept), *r[2:]) for r in got.collect()), key=repr)
    assert found == _plain(texts, 50)


def test_many_equal_rows_without_ids_and_no_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    table = spark.createDataFrame([(1, text)] + [(None, text)] * 3000, "doc_id long, text string")
    got = byte_dedup.remove_earlier_strings(table)
    assert got.where("doc_id is null and n_removed = n_bytes and n_spans = 1").count() == 3000
    assert got.where("doc_id = 1 and n_removed = 0").count() == 1
    assert byte_dedup.remove_earlier_strings(table.limit(0)).count() == 0


def test_used_up_tables_are_deleted(spark, texts):
    """Only the table that the result is read from stays on disk."""
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("staged-*/*"))
    got = byte_dedup.remove_earlier_strings(spark.createDataFrame(texts, "doc_id long, text string"))
    assert len(set(folder.glob("staged-*/*")) - before) == 1
    assert got.count() == len(texts)
