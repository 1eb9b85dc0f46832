"""Document quality rules: word statistics and tokeniser fertility.

A public subword vocabulary splits well-formed prose into pieces of a typical
length.  Text that a vocabulary hardly knows (debris of markup, encoded data,
random keys, one phrase over and over) needs more pieces, falls back to single
bytes, or repeats its pieces.  Under each vocabulary three measures are taken of a
document: characters per token, the share of single-byte tokens, and the entropy
of its tokens relative to the highest possible.  Entropy is taken over runs of 64
tokens and averaged, so that it does not fall as texts grow.

Bands per language or script, placed by the quartiles of all documents, tell which
values are usual, and a document outside any band is rejected.  How many quartile
distances a band spans on either side is learned from documents labelled good or bad.

Null and empty texts have no words and fail the base rules.  Repeated rows are
judged alike, each on its own.  Empty tables give empty results.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.bpe import SPLIT_PATTERN, read_ranks
from stratus.llm.columns import per_value

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# The fertility measures, and the least distance of a quartile from the median that a band counts with.
LEAST_DISTANCE = {"chars_per_token": 0.02, "byte_share": 0.005, "entropy": 0.002}
WIDEST = 20.0
# Words are joined by single spaces, so the lookahead for runs of white space, which slows matching, is not needed.
WORD_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
STATISTICS = "n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, script: string"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words which the text holds more than once."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated, covered = 0, 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            repeated += start + window - max(start, covered)
            covered = start + window
    return repeated


@cache
def vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding by a file of ranks, and for each id whether its token is a single byte."""
    ranks = read_ranks(path)
    is_byte = np.zeros(max(ranks.values()) + 1, bool)
    is_byte[[rank for token, rank in ranks.items() if len(token) == 1]] = True
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), is_byte


def relative_entropy(ids: np.ndarray, run: int = 64) -> float:
    """Mean entropy of the runs of a token sequence, as a share of the highest possible.

    The last run ends with the text, so it may overlap the one before.
    """
    if len(ids) < 2:
        return 0.0
    run = min(run, len(ids))
    starts = np.minimum(np.arange(0, len(ids), run), len(ids) - run)
    runs = np.sort(ids[starts[:, None] + np.arange(run)], axis=1)
    first = np.ones(runs.shape, bool)
    first[:, 1:] = runs[:, 1:] != runs[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), first.size))
    return float(1 - (counts * np.log(counts)).sum() / (first.size * np.log(run)))


@cache
def script(character: str) -> str | None:
    """The script of a letter, as the first word of its Unicode name: LATIN, CYRILLIC, CJK, ..."""
    return unicodedata.name(character, "NONE").split()[0] if character.isalpha() else None


def main_script(text: str) -> str:
    """The script with the most different letters in a text; NONE without letters."""
    letters = Counter(filter(None, map(script, set(text))))
    return min(letters, key=lambda name: (-letters[name], name), default="NONE")


def measure(paths: list[str]) -> Callable:
    """A column function with the word statistics of a text and its fertility under each vocabulary of ``paths``."""

    def one(text: str | None) -> tuple:
        text = text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        word_chars, fertility = len(text) - sum(map(text.count, WHITE_SPACE)), []
        spaced = b" ".join([b"", *words]).decode()  # white space costs no tokens of its own
        for encoding, is_byte in map(vocabulary, paths):
            ids = np.array(encoding.encode_ordinary(spaced), np.uint32)
            total = max(len(ids), 1)
            fertility += [word_chars / total, np.count_nonzero(is_byte[ids]) / total, relative_entropy(ids)]
        return (len(words), word_chars, sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(words), main_script(text), *fertility)

    fields = [f"{name}_{number}: double" for number in range(1, len(paths) + 1) for name in LEAST_DISTANCE]
    return per_value(one, f"struct<{', '.join([STATISTICS, *fields])}>")


def measures(measured: DataFrame, column: str) -> list[str]:
    """The fertility measures among the fields of a column made by ``measure``."""
    return [name for name in measured.schema[column].dataType.names if name.rpartition("_")[0] in LEAST_DISTANCE]


def base_failed(m: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (m.n_words < least_words) | (100 * m.n_repeat_words > most_repeated * m.n_words)


def fit_bands(measured: DataFrame, group: Column, column: str = "m") -> DataFrame:
    """Median of each measure per language or script and the distances of its quartiles, from all
    documents that pass the base rules.
    """
    m, names = F.col(column), measures(measured, column)
    quartiles = [F.percentile_approx(m[name], [0.25, 0.5, 0.75], 10_000).alias(name) for name in names]
    found = measured.where(~base_failed(m)).groupBy(group.alias("band_group")).agg(*quartiles)

    def band(name: str) -> Column:
        q, least = F.col(name), F.lit(LEAST_DISTANCE[name.rpartition("_")[0]])
        return F.struct(q[1].alias("middle"), F.greatest(q[1] - q[0], least).alias("below"),
                        F.greatest(q[2] - q[1], least).alias("above")).alias(f"band_{name}")

    return found.select("band_group", *map(band, names))


def distances(m: Column, names: list[str]) -> list[Column]:
    """How far each measure lies below and above its median, in quartile distances; 0 without a band."""
    found = []
    for name in names:
        band = F.col(f"band_{name}")
        found += [(band.middle - m[name]) / band.below, (m[name] - band.middle) / band.above]
    return [F.coalesce(distance, F.lit(0.0)) for distance in found]


def fit_widths(distance: np.ndarray, bad: np.ndarray, cost: float = 4.0) -> list[float]:
    """The width of each band side (a column of ``distance``) that rejects the most bad rows.

    A good row rejected outweighs ``cost`` bad ones.  Sides are set in turn, each
    for the rows that the others leave, until they settle.  An edge lies halfway
    between two rows, and a side that gains nothing stays at the widest.
    """
    widths = np.full(distance.shape[1], WIDEST)
    for _ in range(5):
        before = widths.copy()
        for side in range(len(widths)):
            others = np.arange(len(widths)) != side
            left = (distance[:, others] <= widths[others]).all(axis=1)
            order = np.argsort(-distance[left, side], kind="stable")
            values = distance[left, side][order]
            gain = np.cumsum(np.where(bad[left][order], 1.0, -cost))
            edges = (values[:-1] + values[1:]) / 2
            usable = (values[:-1] > values[1:]) & (edges > 0) & (edges < WIDEST)
            beyond = gain[np.count_nonzero(values > WIDEST) - 1] if (values > WIDEST).any() else 0.0
            best = int(np.argmax(np.where(usable, gain[:-1], -np.inf))) if usable.any() else None
            widths[side] = edges[best] if best is not None and gain[best] > beyond else WIDEST
        if (widths == before).all():
            break
    return widths.tolist()


def learn_widths(measured: DataFrame, bands: DataFrame, group: Column, labels: DataFrame, column: str = "m",
                 most_labels: int = 10_000) -> list[float]:
    """Band widths fitted on ``labels`` (doc_id, quality 0 or 1).

    The sample is the ``most_labels`` labels with the smallest hash of doc_id, so
    it keeps the share of bad documents; only their distances reach the driver.
    Without labelled documents that pass the base rules all bands are at their widest.
    """
    m, names = F.col(column), measures(measured, column)
    sample = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most_labels))
    rows = (measured.where(~base_failed(m)).join(sample, F.col("doc_id") == F.col("_id"))
            .join(bands, group == F.col("band_group"), "left")
            .groupBy("_id").agg(F.min(F.array(F.col("_quality").cast("double"), *distances(m, names))).alias("row")).orderBy("_id").collect())
    table = np.array([r.row for r in rows]).reshape(len(rows), 1 + 2 * len(names))
    return fit_widths(table[:, 1:], table[:, 0] == 0)


def judge(measured: DataFrame, bands: DataFrame, group: Column, column: str = "m", into: str = "kept",
          widths: list[float] | None = None) -> DataFrame:
    """Adds whether a document passes the base rules and lies in every band of its language or script.

    ``widths`` are those of ``learn_widths``, by default the widest.  Documents of
    a group without bands are judged by the base rules alone.
    """
    m, names = F.col(column), measures(measured, column)
    verdict = ~base_failed(m)
    for distance, width in zip(distances(m, names), widths or [WIDEST] * 2 * len(names)):
        verdict &= distance <= width
    return measured.join(bands, group == F.col("band_group"), "left").withColumn(into, verdict).drop(*bands.columns)
