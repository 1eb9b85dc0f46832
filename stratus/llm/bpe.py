"""Byte-level BPE encoding with a bitmap rank queue, and decoding.

A text is cut into pre-tokens by the vocabulary's split pattern, and each is
encoded on its own.  The symbols of a pre-token form a linked list.  Every
neighbouring pair that the vocabulary can merge waits in the bucket of its
merge rank, and a two-level bitmap marks the buckets in use, so the lowest
rank is found by two find-first-set steps however long the pre-token is.
Merging leaves entries of pairs that no longer exist; they are skipped when
they come up.  A pre-token of n bytes takes O(n log n) steps, also if it is a
megabyte of one letter.

Words are short but many, so all new words of a batch share one queue: a bucket
then holds the positions of one merge in thousands of words, which are merged
together.  Long pre-tokens have a queue of their own.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from stratus.llm.columns import per_value

# The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_WORD = 64
SHARED_BYTES = 1 << 21


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if word in ranks:
        return [ranks[word]]
    size, rank_of = len(word), ranks.get
    following = list(range(1, size + 2))
    previous = list(range(-1, size + 1))
    waiting = [*map(rank_of, map(word.__getitem__, map(slice, range(size - 1), range(2, size + 1)))), None, None]
    # The queue: positions by rank, the ranks in use by block of 256, and the blocks in use.
    buckets: dict[int, list[int]] = {}
    used: dict[int, int] = {}
    blocks = 0
    fresh = [(rank, i) for i, rank in enumerate(waiting) if rank is not None]
    while True:
        for rank, i in fresh:
            if bucket := buckets.get(rank):
                heappush(bucket, i)
            else:
                buckets[rank] = [i]
                block = rank >> 8
                used[block] = used.get(block, 0) | 1 << (rank & 255)
                blocks |= 1 << block
        if not blocks:
            break
        block = (blocks & -blocks).bit_length() - 1
        bits = used[block]
        low = bits & -bits
        lowest = (block << 8) + low.bit_length() - 1
        bucket = buckets[lowest]
        left = heappop(bucket)
        if not bucket:
            used[block] = bits = bits ^ low
            if not bits:
                blocks ^= 1 << block
        fresh = []
        if waiting[left] != lowest:
            continue
        right = following[left]
        following[left] = end = following[right]
        previous[end], waiting[right], waiting[left] = left, None, None
        if end < size and (rank := rank_of(word[left:following[end]])) is not None:
            waiting[left] = rank
            fresh.append((rank, left))
        if (before := previous[left]) >= 0:
            waiting[before] = rank = rank_of(word[before:end])
            if rank is not None:
                fresh.append((rank, before))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i:following[i]]])
        i = following[i]
    return ids


class Merges:
    """The merges of a vocabulary: which two tokens join, and the rank of the result, which is its id too."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.border = max(ranks.values()) + 1
        joined = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        # The last pair is larger than all others, so that every search ends at a pair.
        self.pairs, self.ranks = np.array(sorted(joined) + [(2**63 - 1, -1)]).T.copy()
        self.letters = np.array([ranks[bytes([i])] for i in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, -1 for those that do not join."""
        wanted = left << 32 | right
        at = self.pairs.searchsorted(wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], -1)


def merge_words(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many words in one array, and the number of tokens of each word.

    The words form one linked list with a border before and after each.  In
    each step, every word that holds the lowest rank merges its leftmost pair
    of that rank, just as it would on its own.
    """
    borders = np.cumsum([0] + [len(w) + 1 for w in words])
    symbol = merges.letters[np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)]
    symbol[borders] = merges.border
    following, previous = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
    word = np.repeat(np.arange(len(borders)), np.diff(borders, append=len(symbol)))
    waiting = np.append(merges.rank(symbol[:-1], symbol[1:]), -1)
    # The queue: positions by rank, the ranks in use by block of 256, and the blocks in use.
    places = np.argsort(waiting, kind="stable")[np.count_nonzero(waiting < 0):]
    lowest, begin = np.unique(waiting[places], return_index=True)
    buckets = {rank: array("q", held.tobytes()) for rank, held in zip(lowest.tolist(), np.split(places, begin[1:]))}
    used: dict[int, int] = {}
    for rank in buckets:
        used[rank >> 8] = used.get(rank >> 8, 0) | 1 << (rank & 255)
    blocks = sum(1 << block for block in used)
    while blocks:
        block = (blocks & -blocks).bit_length() - 1
        low = used[block] & -used[block]
        lowest = (block << 8) + low.bit_length() - 1
        places = np.frombuffer(buckets.pop(lowest), np.int64)
        places = places[waiting[places] == lowest]
        if len(places) > 1:
            places = np.unique(places)
            leftmost = np.diff(word[places], prepend=-1) > 0
            if not leftmost.all():
                buckets[lowest] = array("q", places[~leftmost].tobytes())
                places = places[leftmost]
        if lowest not in buckets:
            used[block] ^= low
            if not used[block]:
                blocks ^= 1 << block
        if not len(places):
            continue
        right = following[places]
        end = following[right]
        symbol[places], symbol[right], waiting[right] = lowest, -1, -1
        following[places], previous[end] = end, places
        changed = np.concatenate([previous[places], places])
        waiting[changed] = ranks = merges.rank(symbol[changed], symbol[following[changed]])
        joins = ranks >= 0
        for rank, place in zip(ranks[joins].tolist(), changed[joins].tolist()):
            if bucket := buckets.get(rank):
                bucket.append(place)
            else:
                buckets[rank] = array("q", [place])
                block = rank >> 8
                used[block] = used.get(block, 0) | 1 << (rank & 255)
                blocks |= 1 << block
    left = (symbol >= 0) & (symbol != merges.border)
    return symbol[left], np.bincount(word[left], minlength=len(words))[:len(words)]


class Numbers(dict):
    """Numbers pre-tokens from 0 in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts and remembers the ids of their pre-tokens, since words repeat.

    Once it knows more than ``remembered`` pre-tokens, it starts afresh with the
    next batch of texts, so memory stays bounded.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str, remembered: int) -> None:
        self.ranks, self.merges, self.split = ranks, Merges(ranks), regex.compile(pattern).findall
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.starts, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Find the ids of the pre-tokens numbered since the last call."""
        words = [piece.encode() for piece in islice(self.numbers, len(self.sizes), None)]
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found, held = [self.ids], len(self.ids)

        def add(numbers: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
            nonlocal held
            sizes[numbers], starts[numbers] = counts, held + np.cumsum(counts) - counts
            found.append(ids.astype("<u4"))
            held += len(ids)

        shared, size = [], 0
        for number, word in enumerate(words):
            if len(word) > LONG_WORD or word in self.ranks:
                ids = np.array(merge(word, self.ranks))
                add([number], ids, np.array([len(ids)]))
                continue
            shared.append(number)
            size += len(word)
            if size >= SHARED_BYTES:
                add(shared, *merge_words([words[i] for i in shared], self.merges))
                shared, size = [], 0
        if shared:
            add(shared, *merge_words([words[i] for i in shared], self.merges))
        self.ids = np.concatenate(found)
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        if len(self.numbers) > self.remembered:
            self.forget()
        numbered = [np.fromiter(map(self.numbers.__getitem__, self.split(text or "")), np.int32) for text in texts]
        self.learn()
        return [self.packed(numbers) for numbers in numbered]

    def packed(self, numbers: np.ndarray) -> bytes:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[numbers] - ends + sizes, sizes)
        return self.ids[places + np.arange(len(places))].tobytes()


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def encoder(path: str, pattern: str = SPLIT_PATTERN, remembered: int = 600_000) -> Encoder:
    return Encoder(read_ranks(path), pattern, remembered)


@cache
def tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode(path: str) -> Callable:
    """A column function from text to its token ids, packed as little-endian 32-bit integers.

    ``path`` is the rank file, which every executor must be able to open.
    Null and empty texts give no ids.
    """

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(path).encode(text.as_py() for text in texts), pa.binary())

    return F.arrow_udf(batch, "binary")


def round_trip(path: str) -> Callable:
    """A column function from text to its packed token ids (``ids``) and the bytes that they decode to (``decoded``)."""

    def batch(texts: pa.Array) -> pa.Array:
        ids, table = encoder(path).encode(text.as_py() for text in texts), tokens(path)
        decoded = [b"".join([table[i] for i in np.frombuffer(packed, "<u4").tolist()]) for packed in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(batch, "struct<ids: binary, decoded: binary>")


def decode(path: str) -> Callable:
    """A column function from packed token ids to the bytes they stand for; null gives no bytes."""

    def join(ids: bytes | None) -> bytes:
        table = tokens(path)
        return b"".join([table[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])

    return per_value(join, "binary")
