"""Whitening and hard negatives against plain computations on small vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from strata.llm import hard_negatives, whitening
from strata.llm.vectors import quantised


def test_strassen_equals_plain_product():
    rng = np.random.default_rng(0)
    for shape in [(1, 1, 1), (33, 65, 40), (130, 64, 77), (200, 129, 131)]:
        a = rng.integers(-(10**6), 10**6, shape[:2])
        b = rng.integers(-(10**6), 10**6, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_quantised_leaves_out_unusable_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.5, -0.1]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [])]
    got = quantised(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v", 10, 3).select("vec_id", "x").collect()
    assert sorted((r.vec_id, r.x) for r in got) == [(1, [8, 1]), (6, [])]


def _plain_negatives(rows, anchors, positives=5, negatives=10):
    out = []
    for a, label, x in anchors:
        scored = [(-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if other is not None]
        best = sorted((s, i) for s, i, other in scored if other == label and i != a)[:positives]
        for s, p in best:
            fits = sorted((t, i) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s)
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(fits[:negatives])]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), rng.integers(-9, 30, 40).tolist()) for i in range(700)]
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(60)]  # many ties
    rows += [(2000, 1, [0] * 40), (2001, 9, [1] * 40), (2002, None, [1] * 40)]
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)  # several blocks
    table = spark.createDataFrame(rows, "vec_id long, label int, x array<long>").repartition(5)
    got = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _plain_negatives(rows, [r for r in rows if r[0] % 20 == 0 and r[1] is not None])
    assert sorted(tuple(r) for r in got.collect()) == want
    assert len(want) > 1000


def test_hard_negatives_without_rows(spark):
    table = spark.createDataFrame([(1, None, [1]), (2, 3, None)], "vec_id long, label int, x array<long>")
    assert hard_negatives.mine_hard_negatives(table, table).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (30, 7)).astype(object)
    rows = (x.T @ x).tolist()
    found = whitening.characteristic_polynomial(spark, rows)
    power, plain = np.eye(7, dtype=object), [1]  # Faddeev and Le Verrier: another exact way
    for k in range(1, 8):
        product = np.array(rows, object) @ power
        plain.append(-sum(product[i][i] for i in range(7)) // k)
        power = product + plain[-1] * np.eye(7, dtype=object).astype(object)
    assert found == [int(c) for c in plain[::-1]]


def test_equal_and_close_roots_are_told_apart():
    roots = [0, 3, 10**9, 10**9 + 1, 10**9 + 1]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    found = whitening.largest_roots(polynomial, 5)
    assert [round(r) for r in found] == [10**9 + 1, 10**9 + 1, 10**9, 3]
    assert found[0] == found[1] and abs(found[3] - 3) < Fraction(1, 2**60)


@pytest.mark.parametrize("shift", [0, 100_000])
def test_whitening_matches_floating_point(spark, shift):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 12)) * np.arange(1, 13) * 40).astype(int) + shift
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(299, x[299].tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(3), 8)
    found = got.orderBy("vec_id", "component").collect()
    assert len(found) == 301 * 8
    x = np.vstack([x, x[299]])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for row in found[:80]:
        e, axis = values[-row.component], vectors[:, -row.component]
        assert abs(row.whitened) == pytest.approx(abs((x[row.vec_id] - x.mean(axis=0)) @ axis) / math.sqrt(e), abs=1e-8)
        assert row.explained == pytest.approx(e / values.sum())
        assert row.deviation == sum((301 * int(a) - int(s)) ** 2 for a, s in zip(x[row.vec_id], x.sum(axis=0)))
        assert row.n == 301 and row.identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, x array<long>"
    for rows in ([], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    # Equal variance in both directions, one vector shorter than the others, and a missing id.
    rows = [(1, [10, 0]), (None, [-10]), (3, [0, 10]), (4, [0, -10])]
    got = whitening.whiten(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 8 and {r.explained for r in got} == {0.5} and got[0].identity_error < 1e-12
