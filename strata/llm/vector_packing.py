"""Pack training examples under several limits at once, by a dot-product heuristic.

A sequence has room for so many tokens, segments and loss-bearing tokens. From the
waiting examples, the one whose needs point most in the direction of the room left (the
largest dot product) goes in next, so no limit runs out long before the others. Where
texts may be cut, the last room of a sequence takes the beginning of another text.

Every task packs the examples of its own partition while it reads them, and holds a
bounded number of them; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import encoder
from strata.llm.words import slices

WAITING = 128


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


@dataclass
class Piece:
    """Part of one example: its ids, which of them bear loss, and where it starts in the example."""

    key: object
    ids: np.ndarray
    loss: np.ndarray
    start: int
    total: int

    def within(self, loss_tokens: float, tokens: int) -> int:
        """How many of the first ``tokens`` ids hold at most so many that bear loss."""
        return int(np.searchsorted(np.cumsum(self.loss[:tokens]), loss_tokens, side="right"))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.ids[:at], self.loss[:at], self.start, self.total),
                Piece(self.key, self.ids[at:], self.loss[at:], self.start + at, self.total))


class Packer:
    """Turns a stream of pieces into sequences, with at most ``WAITING`` pieces in memory."""

    def __init__(self, limits: Limits, cut: bool):
        self._limits, self._cut = limits, cut
        self._waiting: list[Piece] = []
        self._needs = np.zeros((WAITING + 1, 3))

    def _put(self, at: int, piece: Piece) -> None:
        if at == len(self._waiting):
            self._waiting.append(piece)
        self._waiting[at] = piece
        self._needs[at] = len(piece.ids), 1, np.count_nonzero(piece.loss)

    def _take(self, at: int) -> Piece:
        piece, last = self._waiting[at], self._waiting.pop()
        if at < len(self._waiting):
            self._waiting[at] = last
            self._needs[at] = self._needs[len(self._waiting)]
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; yield the sequences that are complete now. A piece too long for one is cut."""
        tokens, loss_tokens = self._limits.tokens, self._limits.loss_tokens
        while len(piece.ids) >= tokens or len(piece.ids) > piece.within(loss_tokens, tokens):
            full, piece = piece.cut(piece.within(loss_tokens, tokens))
            yield [full]
        if len(piece.ids):
            self._put(len(self._waiting), piece)
        if len(self._waiting) > WAITING:
            yield self._sequence()

    def rest(self) -> Iterator[list[Piece]]:
        while self._waiting:
            yield self._sequence()

    def _sequence(self) -> list[Piece]:
        limit = self._limits.room()
        room, chosen = limit.copy(), []
        while self._waiting:
            needs = self._needs[: len(self._waiting)]
            match = needs @ (room / limit**2)
            fits = (needs <= room).all(axis=1)
            if fits.any():
                piece = self._take(int(np.where(fits, match, -1.0).argmax()))
            else:
                at = int(match.argmax())
                size = self._waiting[at].within(room[2], int(room[0]))
                if not self._cut or room[1] < 1 or not size:
                    break
                piece, after = self._waiting[at].cut(size)
                self._put(at, after)
            room -= len(piece.ids), 1, np.count_nonzero(piece.loss)
            chosen.append(piece)
        return chosen


_FIELDS = {"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
           "offset": pa.int64(), "loss_tokens": pa.int64(), "ids": pa.binary()}


def _packed(batches: Iterator[pa.RecordBatch], limits: Limits, cut: bool, end_id: int,
            vocabulary: str | None) -> Iterator[pa.RecordBatch]:
    packer, encode = Packer(limits, cut), encoder(vocabulary)
    task = TaskContext.get()
    number = (task.partitionId() if task else 0) << 40

    def table(sequences: list[list[Piece]], kind: pa.DataType) -> pa.RecordBatch:
        nonlocal number
        rows = []
        for pieces in sequences:
            offset = 0
            for p in pieces:
                rows.append((p.key, p.start, len(p.ids), p.total, number, offset, int(np.count_nonzero(p.loss)),
                             p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            number += 1
        columns = zip(*rows, strict=True) if rows else [[]] * (1 + len(_FIELDS))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [kind, *_FIELDS.values()], strict=True)],
                               ["doc_id", *_FIELDS])

    kind = None
    for batch in slices(batches, "texts"):
        kind, done = batch["doc_id"].type, []
        texts, bears = batch["texts"], batch["loss"].flatten().to_numpy(zero_copy_only=False)
        ids, offsets = encode(texts.flatten())
        bears = np.repeat(bears, np.diff(offsets))
        bounds = offsets[texts.offsets.to_numpy() - texts.offsets[0].as_py()]
        for key, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
            own = np.append(ids[a:b], np.uint32(end_id))
            loss = np.append(bears[a:b], b == a or bears[b - 1]).astype(bool)
            done.extend(packer.add(Piece(key, own, loss, 0, len(own))))
        yield table(done, kind)
    if kind is not None:
        yield table(list(packer.rest()), kind)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False, end_id: int = 0,
                  vocabulary: str | None = None) -> DataFrame:
    """Tokenize examples and place them in sequences; one row per piece.

    ``examples`` has ``doc_id``, ``texts`` (the parts of an example in order) and ``loss``
    (whether each part bears loss). ``end_id`` closes each example and bears loss if its
    last part does. Examples stay whole unless ``cut`` is set or they fit no sequence.
    Returns ``doc_id``, ``start`` (ids of the example before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``loss_tokens`` and
    ``ids`` (little-endian 32-bit). An example without text is its end mark alone;
    repeated rows are packed as often as they come.
    """
    kind = examples.schema["doc_id"].dataType.simpleString()
    types = ", ".join(f"`{n}` {'binary' if t == pa.binary() else 'long'}" for n, t in _FIELDS.items())
    return examples.select("doc_id", "texts", "loss").mapInArrow(
        partial(_packed, limits=limits, cut=cut, end_id=end_id, vocabulary=vocabulary), f"doc_id {kind}, {types}")


def pack_documents(docs: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None) -> DataFrame:
    """Whole documents as examples whose every token bears loss, cut wherever a sequence ends."""
    whole = docs.select("doc_id", F.array(F.coalesce("text", F.lit(""))).alias("texts"),
                        F.array(F.lit(True)).alias("loss"))
    return pack_examples(whole, limits, cut=True, vocabulary=vocabulary)


def pack_conversations(turns: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None) -> DataFrame:
    """Conversations as examples in which only the assistant's turns bear loss; ``doc_id`` is the conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns without a number come first.
    """
    part = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").alias("doc_id")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    loss = F.transform("parts", lambda p: F.coalesce(p["role"] == "assistant", F.lit(False)))
    return pack_examples(whole.select("doc_id", F.col("parts.text").alias("texts"), loss.alias("loss")), limits,
                         vocabulary=vocabulary)
