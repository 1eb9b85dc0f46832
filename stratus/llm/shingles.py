"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for many texts at once.

Words are runs of characters other than ASCII white space; A-Z is lower-cased.
The hash of a word is a polynomial in its bytes, so one running sum over a
buffer yields the hashes of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BUFFER = 1 << 20
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit integers over all their bits (the splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@cache
def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words up to the end of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    size = max(BUFFER, 1 << len(data).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers(BASE, size)[:len(data)])])
    edges = np.diff(IS_SPACE[data], prepend=True)
    bounds = np.flatnonzero(edges)
    starts, ends = bounds[::2], bounds[1::2]
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
    return hashes, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text with fewer than ``words`` words has one shingle of all its words;
    null texts and those without words have none.
    """
    encoded = [(t or "").encode().lower() for t in texts]
    at = 0
    while at < len(encoded):
        upto, held = at, 0
        while upto < len(encoded) and (upto == at or held + len(encoded[upto]) < BUFFER):
            held += len(encoded[upto]) + 1
            upto += 1
        hashes, ends = word_hashes(encoded[at:upto])
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined = mix(joined + hashes[k:k + len(joined)])
        start = 0
        for end in ends.tolist():
            if end - start >= words:
                yield np.unique(joined[start:end - words + 1])
            elif end > start:
                short = np.array([end - start], np.uint64)
                for value in hashes[start:end]:
                    short = mix(short + value)
                yield short
            else:
                yield np.zeros(0, np.uint64)
            start = end
        at = upto
