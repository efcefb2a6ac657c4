"""Token ids against the tokenizers library; packed sequences and matrices as exact round trips."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import token_output, tokens, vector_packing

#: Odd spacing and symbols, made up for the test.
ODD = ["", None, "a  b", "a \n b", "  x", " x ", "a\n\n b", "<|endoftext|>x <|endoftext|> y", "é ü  z", "don't stop 123 45,6 ",
       "tab\t x", "x \u0085y", "中文 字 🙂", " ", "   ", "x " * 3000, "w" * 30_000, "a\x00 b", "x  y"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(i, " ".join(rng.choice(["the", "of", "ingest", "Wort", "été"]) for _ in range(rng.randrange(2500))))
            for i in range(40)] + [(100 + i, t) for i, t in enumerate(ODD)]


def test_ids_equal_those_of_the_library(reference, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 5)  # forget words all the time
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices("ab \n\t'1é.", k=30)) for _ in range(500)]
    encode = tokens.Encoder(tokens.default_vocabulary())
    for part in (texts, texts[::-1], texts[:1]):
        ids, offsets = encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [reference(t) for t in part]


def test_packed_documents(spark, reference, rows):
    got = vector_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for key, text in rows:
        pieces = sorted(by_doc[key])
        joined = [i for _, ids, _ in pieces for i in ids]
        assert joined == reference(text) + [0] and {t for *_, t in pieces} == {len(joined)}
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
    for pieces in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_conversations_keep_to_all_limits(spark):
    """Invented chat turns."""
    rng = random.Random(8)
    turns = [(c, t, ["user", "assistant"][t % 2], "word " * rng.randrange(1, 60)) for c in range(80) for t in range(4)]
    turns += [(900, None, None, None), (901, 1, "assistant", "x " * 5000)]
    limits = vector_packing.Limits(tokens=512, segments=3, loss_tokens=200)
    got = vector_packing.pack_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), limits).collect()
    use = defaultdict(lambda: np.zeros(3))
    for r in got:
        use[r.sequence_id] += (r.length, 1, r.loss_tokens)
    assert all((u <= (512, 3, 200)).all() for u in use.values())
    assert {r.doc_id for r in got} == {t[0] for t in turns}
    whole = [r for r in got if r.doc_id != 901]
    assert all(r.length == r.doc_tokens for r in whole if r.doc_tokens <= 512 and r.loss_tokens <= 200)


def test_matrices(spark, reference, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    parts, used, room = defaultdict(dict), 0, 0
    for m in token_output.token_matrices(docs, length=256, end_id=7, pad_id=9).collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (m.input_ids, m.position_ids))
        assert len(ids) == len(positions) == m.n_rows * 256 == m.cu_seqlens[-1]
        for key, start, a, b in zip(m.doc_ids, m.starts, m.cu_seqlens[:-1], m.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 256 == (b - 1) // 256
            if start is None:
                assert set(ids[a:b]) == {9}
            else:
                parts[key][start] = ids[a:b].tolist()
                used += b - a
        room += len(ids)
    for key, text in rows:
        assert [i for _, ids in sorted(parts[key].items()) for i in ids] == reference(text) + [7]
    assert used > 0.9 * room


def test_best_fit_takes_the_smallest_room_that_is_enough():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 101) for _ in range(500)]
    left, expected = [], []
    for i in sorted(range(500), key=lambda i: (-sizes[i], i)):
        fitting = [r for r in left if r >= sizes[i]]
        room = min(fitting, default=100)
        if fitting:
            left.remove(room)
        left.append(room - sizes[i])
        expected.append(room)
    packed = token_output.best_fit_decreasing(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in s) for s in packed) == sorted(left)
    assert sorted(i for s in packed for i in s) == list(range(500))


@pytest.mark.parametrize("operator", [vector_packing.pack_documents, token_output.token_matrices])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packing_time_is_in_proportion_to_the_text():
    """A text of four million ids fills its sequences in order, in a moment."""
    ids = np.arange(4_000_000, dtype=np.uint32)
    packer = vector_packing.Packer(vector_packing.Limits(loss_tokens=1000), True)
    started = time.monotonic()
    found = list(packer.add(vector_packing.Piece(0, ids, np.ones(len(ids), bool), 0, len(ids))))
    assert time.monotonic() - started < 5
    assert [piece.start for (piece,) in found] == list(range(0, 3_999_000, 1000))  # the rest waits
