"""Whitening of embedding vectors by principal components from exact integer statistics.

The scatter matrix of integer vectors is an integer matrix, summed without rounding. Its
characteristic polynomial is computed modulo many primes, one Hessenberg reduction each,
and put together by Chinese remaindering, so it is exact. All its roots are real: counting
sign changes (Descartes) isolates each one to any precision, and inverse iteration with
the matrix less a root, in long decimals, gives the component that belongs to it. Close
or equal eigenvalues therefore cost no accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.vectors import longest, matrix

_ROOT_BITS = 120
_DIGITS = 80


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, without rounding."""
    largest = int(np.abs(x).max(initial=1))
    total = np.zeros((x.shape[1], x.shape[1]), object)
    if largest >= 1 << 26:
        whole = x.astype(object)
        return total + whole.T @ whole
    step = (1 << 53) // largest**2  # doubles hold every partial sum of so many rows exactly
    for start in range(0, len(x), step):
        part = x[start : start + step].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sums of products of all entries, with a one before each vector: number, sums and squares."""
    upper = np.triu_indices(width + 1)
    total = np.zeros((width + 1, width + 1), object)
    for batch in batches:
        x = matrix(batch["x"], width)
        total += _exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    if total[0, 0]:
        yield pa.record_batch({"k": pa.array(np.arange(len(upper[0])), pa.int32()),
                               "v": pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))})


def exact_sums(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x``, their sums per dimension, and their scatter times that number."""
    parts = vectors.select("x").mapInArrow(partial(_sums, width=width), "k int, v decimal(38,0)")
    total = np.zeros((width + 1, width + 1), object)
    upper = np.triu_indices(width + 1)
    for k, v in parts.groupBy("k").agg(F.sum("v")).collect():
        total[upper[0][k], upper[1][k]] = total[upper[1][k], upper[0][k]] = int(v)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums.tolist(), (n * total[1:, 1:] - np.outer(sums, sums)).tolist()


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test; these bases decide it for every 32-bit number."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(base, odd, n) in (1, n - 1) or any(pow(base, odd << i, n) == n - 1 for i in range(1, twos))
               for base in (2, 3, 5, 7))


def _primes(bits: int) -> list[int]:
    """The largest 31-bit primes whose product has more than ``bits`` bits."""
    found, left, n = [], bits, 2**31 - 1
    while left >= 0:
        if _is_prime(n):
            found.append(n)
            left -= n.bit_length() - 1
        n -= 2
    return found


def characteristic_modulo(rows: list[list[int]], p: int) -> list[int]:
    """Coefficients modulo ``p`` of the characteristic polynomial, lowest power first."""
    a = np.array([[v % p for v in row] for row in rows], np.int64)
    d = len(a)
    for j in range(d - 2):
        filled = np.flatnonzero(a[j + 1 :, j])
        if not len(filled):
            continue
        swap = [j + 1 + filled[0], j + 1]
        a[swap[::-1]] = a[swap]
        a[:, swap[::-1]] = a[:, swap]
        factor = a[j + 2 :, j] * pow(int(a[j + 1, j]), -1, p) % p
        a[j + 2 :] = (a[j + 2 :] - factor[:, None] * a[j + 1] % p) % p
        a[:, j + 1] = (a[:, j + 1] + (a[:, j + 2 :] * factor % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)  # row k: polynomial of the leading k by k block
    blocks[0, 0] = 1
    for k in range(d):
        below = accumulate((int(a[i, i - 1]) for i in range(k, 0, -1)), lambda x, y: x * y % p, initial=1)
        weight = a[: k + 1, k] * np.array(list(below)[::-1]) % p
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weight[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[d].tolist()


def _residues(batches: Iterator[pa.RecordBatch], rows: list[list[int]], primes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = [primes[i] for i in batch["id"].to_pylist()]
        yield pa.record_batch({"prime": pa.array(chosen, pa.int64()), "rest": pa.array(
            [characteristic_modulo(rows, p) for p in chosen], pa.list_(pa.int64()))})


def characteristic_polynomial(spark: SparkSession, rows: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest power first, for a symmetric integer matrix without negative eigenvalues."""
    d = len(rows)
    # Every coefficient is at most the product of (1 + eigenvalue), and that at most its mean to the power d.
    bits = d * (1 + sum(rows[i][i] for i in range(d)) // d + 1).bit_length() + 1
    primes = _primes(bits)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(
        partial(_residues, rows=rows, primes=primes), "prime long, rest array<long>").collect()
    modulus, found = 1, [0] * (d + 1)
    for p, rest in rests:
        inverse = pow(modulus, -1, p)
        found = [c + modulus * ((r - c) * inverse % p) for c, r in zip(found, rest, strict=True)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in found]


def _roots_above(highest_first: list[int], at: int) -> int:
    """How many roots exceed ``at``, for a polynomial with real roots only."""
    rest, signs = highest_first, []
    while rest:
        rest = list(accumulate(rest, lambda value, c: value * at + c))
        if rest[-1]:
            signs.append(rest[-1] > 0)
        rest = rest[:-1]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest roots in falling order, repeated ones as often as they occur.

    All roots must be real and none negative. Roots are rounded down at ``_ROOT_BITS``
    binary digits of their sum; those that come out as zero are left out.
    """
    d = len(polynomial) - 1
    total = -polynomial[d - 1]
    scale = max(0, _ROOT_BITS - total.bit_length())
    scaled = [c << scale * (d - k) for k, c in enumerate(polynomial)][::-1]
    roots, high = [], (total << scale) + 1
    for k in range(1, min(count, d) + 1):
        low, high = -1, high + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) >= k else (low, middle)
        if low <= 0:
            break
        roots.append(Fraction(low, 1 << scale))
    return roots


def _solve(rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row swaps; a vanishing pivot counts as tiny."""
    work, d = np.hstack([rows, right]), len(rows)
    for j in range(d):
        at = max(range(j, d), key=lambda i: abs(work[i, j]))
        work[[j, at]] = work[[at, j]]
        work[j, j] = work[j, j] or Decimal(10) ** -_DIGITS
        work[j + 1 :, j:] -= np.outer(work[j + 1 :, j] / work[j, j], work[j, j:])
    out = work[:, d:]
    for j in range(d - 1, -1, -1):
        out[j] = (out[j] - work[j, j + 1 : d] @ out[j + 1 :]) / work[j, j]
    return out


def eigenvectors(rows: list[list[int]], root: Fraction, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors, one per row, of the eigenspace that belongs to ``root``."""
    with localcontext(prec=_DIGITS):
        less = np.array([[Decimal(v) for v in row] for row in rows], object)
        less[np.diag_indices(len(rows))] -= Decimal(root.numerator) / root.denominator
        start = np.random.default_rng(1).integers(1, 1000, (len(rows), count))
        found = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        for _ in range(2):
            found = _solve(less, found)
            for i in range(count):
                for j in range(i):
                    found[:, i] -= (found[:, i] @ found[:, j]) * found[:, j]
                found[:, i] /= (found[:, i] @ found[:, i]).sqrt()
        return found.T.astype(float)


@dataclass
class Whitening:
    """Components of some integer vectors and what their projections are divided by."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x`` less the sums, exact: as Python integers if 64 bits could be too few."""
        wide = float(np.abs(x).max(initial=0)) * self.n > 2.0**61
        return (x.astype(object) if wide else x) * self.n - self.sums.astype(object if wide else np.int64)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) @ self.axes


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn from all vectors ``x``; None if they do not differ. Only sums reach the driver."""
    width = longest(vectors)
    if not width:
        return None
    n, sums, scatter = exact_sums(vectors, width)
    if not any(scatter[i][i] for i in range(width)):
        return None
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    axes = np.vstack([eigenvectors(scatter, root, roots.count(root)) for root in dict.fromkeys(roots)])
    spread = np.array([float(root) for root in roots])
    total = sum(scatter[i][i] for i in range(width))
    return Whitening(n, np.array(sums, object), axes.T / np.sqrt(spread),
                     np.array([float(root / total) for root in roots]))


def _moments(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    size = model.axes.shape[1] + 1
    total = np.zeros((size, size))
    for batch in batches:
        z = model.project(model.centred(matrix(batch["x"], len(model.sums))))
        z = np.hstack([np.ones((len(z), 1)), z])
        total += z.T @ z
    yield pa.record_batch({"k": pa.array(np.arange(size * size), pa.int32()), "v": total.ravel()})


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = model.axes.shape[1] + 1
    parts = vectors.select("x").mapInArrow(partial(_moments, model=model), "k int, v double")
    total = np.zeros(size * size)
    for k, v in parts.groupBy("k").agg(F.sum("v")).collect():
        total[k] = v
    total = total.reshape(size, size) / model.n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max())


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening, error: float) -> Iterator[pa.RecordBatch]:
    k = len(model.explained)
    for batch in batches:
        centred = model.centred(matrix(batch["x"], len(model.sums)))
        z = model.project(centred)
        wide = float(np.abs(centred.astype(float)).max(initial=0)) ** 2 * centred.shape[1] > 2.0**62
        squares = (centred.astype(object) if wide else centred) ** 2
        deviation = [v if v < 2**63 else None for v in squares.sum(axis=1).tolist()]
        row = np.repeat(np.arange(len(z)), k)
        yield pa.record_batch({
            "vec_id": batch["vec_id"].take(pa.array(row)),
            "component": pa.array(np.tile(np.arange(1, k + 1), len(z)), pa.int32()),
            "n": np.full(len(row), model.n, np.int64),
            "deviation": pa.array(deviation, pa.int64()).take(pa.array(row)),
            "whitened": z.ravel(),
            "explained": np.tile(model.explained, len(z)),
            "identity_error": np.full(len(row), error),
        })


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: its projection, divided by the component's standard deviation.

    ``vectors`` has ``vec_id`` and ``x``, an array of integers. Columns: ``component`` from 1
    by falling variance; ``n``, all vectors; ``deviation``, the squared distance of ``n * x``
    from the sums, NULL beyond 64 bits; ``whitened``; ``explained``, the component's share of
    the variance; ``identity_error`` as measured over all vectors. A shorter vector counts as
    filled up with zeros. Directions without any variance have no component, so equal
    vectors, a single one or none give no rows. Repeated rows return as often as they came.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select("vec_id", "x").mapInArrow(
        partial(_whitened, model=model, error=identity_error(vectors, model)), schema)
