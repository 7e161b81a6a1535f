"""Packing examples into training sequences under several limits at once.

Each sequence has limits on its tokens, its segments and its loss-bearing
tokens. Sequences are filled one after another: of the examples that still fit
in every dimension, the one whose demand points most in the direction of the
remaining room (largest dot product) goes in next. Examples wait in a pool of
bounded size, so each task packs its own rows in one pass, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from offerflow.llm.arrays import text_slices
from offerflow.llm.encoding import tokenizer_path
from offerflow.llm.tables import read
from offerflow.llm.words import word_encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. A document's first token has nothing before
    it to be predicted from, so it bears no loss."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    #: Examples that wait for a place in a task.
    pool: int = 4096
    #: Gaps of at least so many tokens are filled by cutting an example.
    least_cut: int = 16


class Pool:
    """Examples waiting in one task. `demand` has a column for each limit."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = first_sequence
        self.demand = np.zeros((0, 3))
        self.items: list[tuple[int, int, np.ndarray, int]] = []

    def add(self, items: list[tuple[int, int, np.ndarray, int]]) -> None:
        """Items: document, start in it, ids, and the document's tokens."""
        self.items += items
        self.demand = np.concatenate([self.demand, [(len(ids), 1, len(ids) - (start == 0)) for _, start, ids, _ in items]]) if items else self.demand

    def fill(self, keep: int) -> Iterator[tuple]:
        """Pack whole sequences until at most `keep` items wait; yields rows of PIECES."""
        share = self.demand / self.capacity
        waiting = np.ones(len(self.items), bool)
        left = len(self.items)
        while left > keep:
            room, offset = self.capacity.copy(), 0
            while left and (room > 0).all():
                fits = waiting & (self.demand <= room).all(axis=1)
                cut = not fits.any()
                if cut and room[[0, 2]].min() < self.limits.least_cut:
                    break
                score = share @ (room / self.capacity)
                best = int(np.where(waiting if cut else fits, score, -1).argmax())
                doc, start, ids, total = self.items[best]
                if cut:
                    size = int(min(room[0], room[2] + (start == 0)))
                    self.items[best] = doc, start + size, ids[size:], total
                    self.demand[best] = len(ids) - size, 1, len(ids) - size
                    share[best] = self.demand[best] / self.capacity
                    ids = ids[:size]
                else:
                    waiting[best] = False
                    left -= 1
                loss = len(ids) - (start == 0)
                yield doc, start, len(ids), zlib.crc32(ids), total, loss, self.sequence, offset
                offset += len(ids)
                room -= len(ids), 1, loss
            self.sequence += 1
        self.items = [item for item, stays in zip(self.items, waiting.tolist(), strict=True) if stays]
        self.demand = self.demand[waiting]


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 0) -> DataFrame:
    """Cut the token ids of every text, closed by `end_id`, into pieces and place
    them in sequences. One row per piece: where it lies in its document
    (`start`, `length`, of `doc_tokens`) and in its sequence (`offset`), with the
    CRC-32 of its ids as little-endian 32-bit numbers.

    Every id lies in exactly one piece; a null or empty text is one piece that
    holds `end_id`. Repeated rows are packed as often as they occur. Sequence
    ids are unique, not gapless."""
    if min(limits.tokens, limits.loss_tokens) < limits.least_cut or limits.least_cut < 2 or limits.segments < 1:
        raise ValueError("limits must leave room for the smallest piece")
    whole = min(limits.tokens, limits.loss_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        pool = Pool(limits, TaskContext.get().partitionId() << 33)
        names = [field.split()[0] for field in PIECES.split(", ")]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, offsets)
                ids = np.insert(ids, rows[1:], end_id).astype("<u4")
                rows = rows + np.arange(len(rows))
                placed, waiting = [], []
                for doc, a, b in zip(batch.column(0)[row : row + len(rows) - 1].to_pylist(), rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    for at in range(a, b, whole):
                        piece = ids[at : min(b, at + whole)]
                        if len(piece) == whole == limits.tokens and limits.loss_tokens >= whole:
                            placed.append((doc, at - a, whole, zlib.crc32(piece), b - a, whole - (at == a), pool.sequence, 0))
                            pool.sequence += 1
                        else:
                            waiting.append((doc, at - a, piece.copy(), b - a))
                pool.add(waiting)
                if len(pool.items) >= 2 * limits.pool:
                    placed += pool.fill(limits.pool)
                if placed:
                    yield table(placed)
        if rest := list(pool.fill(0)):
            yield table(rest)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
