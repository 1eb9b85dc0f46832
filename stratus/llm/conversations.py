"""Repair of the turn structure of conversations.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn; it may also be empty.  The cheapest edits that make a
conversation sound are found by dynamic programming over a compressed form:

* Each turn becomes one symbol for its role and fault.  Re-Pair replaces frequent
  pairs of symbols by rules, over all conversations of a batch at once.
* Every rule gets one min-plus transfer matrix: for each state before and after it,
  the least cost and the edits that achieve it.  A rule's matrix is the product of
  its two halves', so a passage that many conversations share is solved once.
* The edits are kept as ropes: pairs of shorter ropes, never copied, and written
  out only for whole conversations.

Turns are ordered by turn number, nulls first; turns of equal number by role and
digest of their text.  Null roles and texts count as one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
# What a conversation looks like so far: empty, a system turn, ending with a user turn, ending with an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND = (EMPTY, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

Rope = str | tuple  # a text, or the pair of ropes that it is made of
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[Rope]:
    """The parts of a rope, left to right."""
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += part[::-1]


def precedes(one: Rope, other: Rope) -> bool:
    """Whether the text of a rope comes before that of another; parts that both share are skipped."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, tuple) or isinstance(b, tuple):
            # The parts that may still be shared are the larger ones, so only pairs are opened.
            left += a[::-1] if isinstance(a, tuple) else (a,)
            right += b[::-1] if isinstance(b, tuple) else (b,)
            continue
        shared = min(len(a), len(b))
        if a[:shared] != b[:shared]:
            return a < b
        left += [a[shared:]] if len(a) > shared else []
        right += [b[shared:]] if len(b) > shared else []
    return not left and bool(right)


def better(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    return other is None or one[0] < other[0] or one[0] == other[0] and precedes(one[1], other[1])


def product(first: Matrix, second: Matrix) -> Matrix:
    """Least costs of going through one matrix and then the other."""
    out: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                way = (cost + more, (edits, rest) if edits and rest else edits or rest)
                if better(way, out.get((start, end))):
                    out[start, end] = way
    return out


def insertions() -> Matrix:
    """Turns put in between others; two of them lead back to the same state, so more are never worth it."""
    out: Matrix = {(state, state): (0, "") for state in range(4)}
    one: Matrix = {(state, after): (INSERT, "I") for (state, role), after in NEXT.items() if role in ROLES}
    for way in (one, product(one, one)):
        for states, entry in way.items():
            if better(entry, out.get(states)):
                out[states] = entry
    return out


def turn_matrix(role: str, fault: int) -> Matrix:
    """Insertions before a turn and then its own edit."""
    own: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    extra = KEEP_TRUNCATED * (fault == TRUNCATED)
    for (state, given), after in NEXT.items() if fault not in (BLANK, DUPLICATE) else ():
        for entry in ([(extra, "K")] if given == role else []) + ([(extra + REROLE, "R")] if given in ROLES else []):
            if better(entry, own.get((state, after))):
                own[state, after] = entry
    return product(insertions(), own)


def re_pair(text: np.ndarray, size: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace pairs of symbols that repeat by new symbols, from ``size`` on, until no pair repeats.

    Zeros separate texts and are in no pair.  Each round replaces the most frequent
    pairs that have no symbol in common.  Returns the text and the pair of each new symbol.
    """
    rules: list[tuple[int, int]] = []
    while True:
        base = size + len(rules)
        pairs = np.where((text[:-1] > 0) & (text[1:] > 0), text[:-1] * base + text[1:], -1)
        same = np.append(False, (pairs[1:] == pairs[:-1]) & (text[:-2] == text[1:-1])) if len(pairs) else np.zeros(0, bool)
        start = np.maximum.accumulate(np.where(same, 0, np.arange(len(pairs)))) if len(pairs) else same
        pairs[(np.arange(len(pairs)) - start) % 2 == 1] = -1  # in a run of one symbol, every second pair counts
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        used: set[int] = set()
        chosen = {}
        for pair in found[np.argsort(-counts, kind="stable")][:int((counts > 1).sum())].tolist():
            both = divmod(pair, base)
            if used.isdisjoint(both):
                used.update(both)
                chosen[pair] = size + len(rules)
                rules.append(both)
        if not chosen:
            return text, rules
        known = np.array(sorted(chosen))
        place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = np.flatnonzero(known[place] == pairs)
        text = text.copy()
        text[hit] = np.array([chosen[p] for p in known.tolist()])[place[hit]]
        text = np.delete(text, hit + 1)


def cheapest_edits(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of each conversation, given as pairs of role initial and fault digit for every turn.

    Edits are K (keep), R (change the role), D (delete) and I (insert), in order.
    Of equally cheap ones, those first in the alphabet are taken.
    """
    distinct = sorted(set(conversations))
    turns = sorted({c[i:i + 2] for c in distinct for i in range(0, len(c), 2)})
    number = {turn: i for i, turn in enumerate(turns, 1)}
    text = np.array([n for c in distinct for n in (*(number[c[i:i + 2]] for i in range(0, len(c), 2)), 0)], np.int64)
    text, rules = re_pair(text, len(turns) + 1)
    matrices: list[Matrix] = [{}, *(turn_matrix(turn[0], int(turn[1])) for turn in turns)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    out, at = {}, 0
    for conversation, end in zip(distinct, np.flatnonzero(text == 0).tolist()):
        ways: Matrix = {(EMPTY, EMPTY): (0, "")}
        for symbol in text[at:end].tolist():
            ways = product(ways, matrices[symbol])
        best = None
        for (_, state), way in product(ways, insertions()).items():
            if state in SOUND and better(way, best):
                best = way
        out[conversation], at = (best[0], "".join(letters(best[1]))), end + 1
    return out


def prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"))


def fault(text: str) -> Column:
    """The fault that a text shows by itself, 0 if it has none."""
    last = F.right(F.rtrim(F.col(text), F.lit(" \t\n\v\f\r")), F.lit(1))
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)


def diagnose(turns: DataFrame, batch_turns: int = 1 << 20) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (conv_id, turn, role, text).

    Counts missing turn numbers between the first and the last (gaps), blank,
    duplicate and truncated turns, each by its first fault, and neighbouring roles
    that may not follow each other (illegal); ``audit`` holds the edits.  Only
    digests of texts are moved.  Conversations are solved in batches of at least
    ``batch_turns`` turns, and of a long one only two characters a turn are kept.
    """
    rows = prepared(turns)
    first = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    rows = rows.select("conv_id", "turn", "role", "digest", fault("text").alias("fault")).withColumn("copy", F.row_number().over(first))
    symbol = F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")).cast("string")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    slim = (rows.withColumn("symbol", F.concat(initial, symbol)).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "turn", "symbol"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        held = 0
        for conversation in grouped(batches):
            waiting.append(conversation)
            held += len(conversation[-1]) // 2
            if held >= batch_turns:
                yield solved(waiting, arrow)
                waiting, held = [], 0
        yield solved(waiting, arrow)

    return slim.mapInArrow(solve, schema)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, gaps and symbols out of sorted turns; a conversation may span batches."""
    known, conv, numbers, last, symbols = False, None, 0, None, []
    low = None
    for batch in batches:
        for own, turn, symbol in zip(*(column.to_pylist() for column in batch.columns)):
            if not known or own != conv:
                if known:
                    yield conv, 0 if low is None else last - low + 1 - numbers, "".join(symbols)
                known, conv, numbers, low, last, symbols = True, own, 0, None, None, []
            if turn is not None and turn != last:
                low, last, numbers = turn if low is None else low, turn, numbers + 1
            symbols.append(symbol)
    if known:
        yield conv, 0 if low is None else last - low + 1 - numbers, "".join(symbols)


def solved(conversations: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    edits = cheapest_edits(symbols for _, _, symbols in conversations)
    rows = []
    for conv, gaps, symbols in conversations:
        roles, faults = symbols[::2], symbols[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((conv, gaps, *(faults.count(str(f)) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *edits[symbols]))
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The turns of each conversation after its edits: conv_id, place (from 0), edit, role, text.

    Deleted turns are left out and inserted ones have an empty text.  The rows of
    a conversation come in order and without rows of others between them, and
    texts pass through one at a time.
    """
    rows = prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = diagnosed.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                              F.lit(None).cast("binary").alias("digest"), "audit")
    together = (rows.unionByName(audits).repartition("conv_id")
                .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, edit string, role string, text string"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, EMPTY
        for batch in batches:
            out = []
            for conv, role, text, edits in zip(*(column.to_pylist() for column in batch.columns)):
                if edits is not None:
                    audit, at, place, state = edits, 0, 0, EMPTY
                elif audit[at] == "D":
                    at += 1
                else:
                    if audit[at] == "R":
                        role = ROLES["a" if state == USER else "u"]
                    state = NEXT[state, role[0]]
                    out.append((conv, place, audit[at], role, text))
                    at, place = at + 1, place + 1
                while audit[at:at + 1] == "I":
                    role = "a" if state == USER else "u"
                    out.append((conv, place, "I", ROLES[role], ""))
                    at, place, state = at + 1, place + 1, NEXT[state, role]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[] for _ in arrow], arrow)], schema=arrow)

    return together.select("conv_id", "role", "text", "audit").mapInArrow(apply, schema)
