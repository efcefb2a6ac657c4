"""Binary training matrices of token ids, packed by best fit decreasing.

Texts longer than a sequence are cut without loss into full sequences; the rests are
sorted by length and each goes to the sequence whose free room it leaves smallest. A
segment tree over room sizes finds that sequence in logarithmic time. Beside the ids,
each matrix has the cumulative segment lengths that variable-length attention reads,
and positions that start again at 0 with every segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.tokens import encoder
from strata.llm.words import slices

#: Rests that are packed together, at most; bounds the memory of a task.
GROUP = 4096
MATRIX_ROWS = 64


class Rooms:
    """Open sequences by free room: finds the smallest room of at least a given size."""

    def __init__(self, largest: int):
        self._leaves = 1 << largest.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(largest + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence that still has ``needed`` room, as room and number."""
        node = needed + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._change(room, -1)
        return room, self._open[room].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Which pieces share a sequence; the largest pieces choose first."""
    rooms, sequences = Rooms(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[i])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        sequences[found[1]].append(i)
        rooms.add(found[0] - sizes[i], found[1])
    return sequences


def _matrices(batches: Iterator[pa.RecordBatch], length: int, end_id: int, pad_id: int,
              vocabulary: str | None) -> Iterator[pa.RecordBatch]:
    encode, task = encoder(vocabulary), TaskContext.get()
    number = (task.partitionId() if task else 0) << 40
    rests: list[tuple] = []
    full: list[list[tuple]] = []
    kind = None

    def matrix(sequences: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal number
        ids = np.full((len(sequences), length), pad_id, "<u4")
        positions = np.zeros((len(sequences), length), "<u4")
        segments, keys, starts = [0], [], []
        for r, pieces in enumerate(sequences):
            at = 0
            for key, start, own in pieces:
                ids[r, at : at + len(own)] = own
                positions[r, at : at + len(own)] = np.arange(len(own))
                at += len(own)
                segments.append(r * length + at)
                keys.append(key)
                starts.append(start)
            if at < length:  # padding is a segment of its own, without a document
                positions[r, at:] = np.arange(length - at)
                segments.append((r + 1) * length)
                keys.append(None)
                starts.append(None)
        number += 1
        return pa.record_batch({
            "matrix_id": pa.array([number - 1], pa.int64()), "n_rows": pa.array([len(sequences)], pa.int32()),
            "input_ids": [ids.tobytes()], "position_ids": [positions.tobytes()],
            "cu_seqlens": pa.array([segments], pa.list_(pa.int32())), "doc_ids": pa.array([keys], pa.list_(kind)),
            "starts": pa.array([starts], pa.list_(pa.int64())),
        })

    def packed() -> None:
        full.extend([rests[i] for i in group] for group in best_fit_decreasing([len(x[2]) for x in rests], length))
        rests.clear()

    for batch in slices(batches, "text"):
        kind = batch["doc_id"].type
        ids, offsets = encode(batch["text"])
        for key, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
            own = np.append(ids[a:b], np.uint32(end_id))
            whole = len(own) - len(own) % length
            full.extend([(key, i, own[i : i + length])] for i in range(0, whole, length))
            if whole < len(own):
                rests.append((key, whole, own[whole:]))
            if len(rests) >= GROUP:
                packed()
            while len(full) >= MATRIX_ROWS:
                yield matrix(full[:MATRIX_ROWS])
                del full[:MATRIX_ROWS]
    packed()
    for i in range(0, len(full), MATRIX_ROWS):
        yield matrix(full[i : i + MATRIX_ROWS])


def token_matrices(docs: DataFrame, length: int = 1024, end_id: int = 50256, pad_id: int = 50256,
                   vocabulary: str | None = None) -> DataFrame:
    """Texts as matrices of ``length`` token ids a row, one DataFrame row per matrix.

    ``docs`` has ``doc_id`` and ``text``. Returns ``matrix_id``, ``n_rows``, ``input_ids``
    and ``position_ids`` (row-major, little-endian 32-bit), ``cu_seqlens`` (ends of all
    segments in the flattened matrix, from 0), and per segment ``doc_ids`` and ``starts``
    (ids of the text before the segment). Every text is closed by ``end_id``. Padding is a
    segment with neither; a NULL or empty text is its end mark alone. Repeated rows are
    written as often as they come.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_matrices, length=length, end_id=end_id, pad_id=pad_id, vocabulary=vocabulary),
        f"matrix_id long, n_rows int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{kind}>, starts array<long>")


def write_token_matrices(docs: DataFrame, path: str, **options) -> None:
    """Write ``token_matrices`` as Parquet files, which any worker can read one by one."""
    token_matrices(docs, **options).write.parquet(path)
