"""Packing documents into training sequences of equal length and balanced attention cost.

Each task packs the documents of its own partition, so nothing is shuffled.
It gathers a window of tokens and cuts whole sequences off documents that are
longer than one.  The remainders go, longest first, to the sequence of lowest
cost that still has room for them, where a piece of n tokens costs
``n + n * n / balance``: a linear part for the feed-forward layers and a
quadratic one for attention.  Remainders that fit nowhere whole are cut to fill
the gaps, and what is left opens the next window.  Only the last sequence of a
partition can stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.bpe import SPLIT_PATTERN, read_ranks

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc: int, start: int, ids: np.ndarray, total: int) -> None:
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:size], self.total),
                Piece(self.doc, self.start + size, self.ids[size:], self.total))


def pack(pieces: list[Piece], capacity: int, balance: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of the pieces, and the pieces left over: less than one sequence."""
    full, rest = [], []
    for piece in pieces:
        while len(piece.ids) >= capacity:
            head, piece = piece.cut(capacity)
            full.append([head])
        if len(piece.ids):
            rest.append(piece)
    count = sum(len(p.ids) for p in rest) // capacity
    if not count:
        return full, rest
    rest.sort(key=lambda p: (-len(p.ids), p.doc, p.start))
    sequences: list[list[Piece]] = [[] for _ in range(count)]
    room, cost, unplaced = np.full(count, capacity), np.zeros(count), []
    for piece in rest:
        size = len(piece.ids)
        open_cost = np.where(room >= size, cost, np.inf)
        best = int(open_cost.argmin())
        if open_cost[best] == np.inf:
            unplaced.append(piece)
            continue
        sequences[best].append(piece)
        room[best] -= size
        cost[best] += size + size * size / balance
    for k in np.flatnonzero(room):
        while room[k]:
            head, tail = unplaced.pop().cut(int(room[k]))
            sequences[k].append(head)
            room[k] -= len(head.ids)
            if len(tail.ids):
                unplaced.append(tail)
    return full + sequences, unplaced


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int = 0, capacity: int = 1024,
                   balance: float = 1024.0, window_tokens: int = 1 << 21) -> DataFrame:
    """Token sequences made of ``docs`` (doc_id, text): one row per piece of a document.

    ``tokens`` holds the piece's ids as little-endian 32-bit integers,
    ``start`` its place in the document, ``offset`` its place in the sequence.
    Every document ends with ``end_id``, so null and empty texts give one token.
    Repeated rows are packed as often as they occur.  A task keeps about
    ``window_tokens`` tokens in memory, or one document if that is longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_path).encode_to_numpy
        number, window, held = TaskContext.get().partitionId() << 33, [], 0

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for at in range(0, len(sequences), 4096):
                out = []
                for sequence in sequences[at:at + 4096]:
                    offset = 0
                    for p in sequence:
                        out.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.total, number, offset))
                        offset += len(p.ids)
                    number += 1
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                names = [part.split()[0] for part in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "", disallowed_special=())
                ids = np.append(ids, end_id).astype("<u4")
                window.append(Piece(doc.as_py(), 0, ids, len(ids)))
                held += len(ids)
                if held >= window_tokens:
                    sequences, window = pack(window, capacity, balance)
                    held = sum(len(p.ids) for p in window)
                    yield from rows(sequences)
        sequences, window = pack(window, capacity, balance)
        yield from rows(sequences + [window] * bool(window))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
