"""Toxicity scores by a weighted finite-state pattern grammar over clauses.

Small transducers read the words of a clause from left to right.  The first
turns words into symbols: insult, threat, target, negation, reported speech,
other.  The next ones rewrite an insult or threat that is negated, that is
reported rather than said, or that is aimed at somebody.  Their composition is
one machine that reads each word once.  A text's score comes from the clauses
in which the machine finds an insult or a threat, not from single words: each
kind of match has a weight, learned from labelled texts like the insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import per_value

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
# Words of the grammar in English, German, French and Spanish.  Insults are learned.
GRAMMAR_WORDS = {
    THREAT: "kill murder destroy hurt stab shoot strangle burn töten umbringen zerstören verletzen erschießen "
            "tuer assassiner détruire frapper matar asesinar destruir golpear",
    TARGET: "you your yours yourself he him she her they them these those du dich dir dein deine ihr euch sie "
            "tu toi ton ta tes vous votre vos ils elles eux usted ustedes tus vosotros ellos ellas",
    NEGATION: "not no never none nobody cannot don't isn't aren't nicht kein keine keiner nie niemals "
              "ne pas jamais aucun aucune ni nunca jamás ningún ninguna",
    REPORT: "said says called calls wrote writes quoted quotes claimed sagte sagt nannte schrieb zitierte "
            "dit disait appelé écrit cité dijo dice llamó escribió citó",
}
CLAUSE_END = frozenset(".!?;:\n")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]").findall
STEMS = (6, 4)  # letters
REACH = 4  # words over which a negation or target acts

Machine = dict[tuple[int, str], tuple[int, str]]


def marker(trigger: str, rewritten: dict[str, str], reach: int) -> Machine:
    """A transducer that rewrites symbols up to ``reach`` words after a trigger.

    State 0 waits for the trigger; state k still acts on k more words.
    Symbols without an arc are copied, and the state counts down.
    """
    arcs: Machine = {(state, trigger): (reach, trigger) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        arcs |= {(state, symbol): (state - 1, out) for symbol, out in rewritten.items()}
    return arcs


def step(machine: Machine, state: int, symbol: str) -> tuple[int, str]:
    return machine.get((state, symbol), (max(state - 1, 0), symbol))


def compose(machines: list[Machine], symbols: list[str]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One machine that feeds each symbol through all transducers in turn."""
    start = (0,) * len(machines)
    arcs, unseen, seen = {}, [start], {start}
    while unseen:
        states = unseen.pop()
        for symbol in symbols:
            after, out = [], symbol
            for machine, state in zip(machines, states):
                state, out = step(machine, state, out)
                after.append(state)
            arcs[states, symbol] = tuple(after), out
            if tuple(after) not in seen:
                seen.add(tuple(after))
                unseen.append(tuple(after))
    return arcs


HOSTILE = (INSULT, THREAT)
# Reported speech is rewritten first, then negation, then aim; a match is rewritten once.
GRAMMAR = compose([
    marker(REPORT, {s: f"reported {s}" for s in HOSTILE}, 2 * REACH),
    marker(NEGATION, {s: f"negated {s}" for s in HOSTILE}, REACH),
    marker(TARGET, {s: f"aimed {s}" for s in HOSTILE}, REACH),
], [OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT])
START = (0, 0, 0)
MATCHES = [f"{how}{what}" for what in HOSTILE for how in ("", "aimed ", "negated ", "reported ")]


class Lexicon(dict):
    """Symbol of each word; a word that was not learned itself is judged by its stem."""

    def __init__(self, insults: dict[str, float], remembered: int = 150_000) -> None:
        super().__init__()
        self.insults, self.remembered = insults, remembered
        self.fixed = {word: symbol for symbol, words in GRAMMAR_WORDS.items() for word in words.split()}

    def __missing__(self, word: str) -> str | None:
        if len(self) >= self.remembered:
            self.clear()
        weight = next((self.insults[term] for term in terms(word) if term in self.insults), 0.0)
        found = INSULT if weight > 0 else self.fixed.get(word)
        self[word] = found = "end" if word in CLAUSE_END else found
        return found


def terms(word: str) -> list[str]:
    """A word and its stems, the longest first; stems end in a dash."""
    return [word] + [f"{word[:n]}-" for n in STEMS if len(word) > n]


def matches(text: str | None, lexicon: Lexicon) -> Counter:
    """How often each kind of hostile clause part occurs in a text."""
    found: Counter = Counter()
    state, last = START, -1
    for place, word in enumerate(TOKEN((text or "").lower())):
        symbol = lexicon[word]
        if symbol is None:
            continue
        if symbol == "end":
            state, last = START, place
            continue
        for _ in range(min(place - last - 1, 2 * REACH)):  # the other words since the last symbol
            state, _out = GRAMMAR[state, OTHER]
        state, out = GRAMMAR[state, symbol]
        last = place
        if symbol in HOSTILE:
            found[out] += 1
    return found


def training_rows(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """Texts and labels to learn from: at most ``per_class`` of each class, by a hash of doc_id.

    Rows without a label, and labels other than 0 and 1, are left out.
    """
    chosen = [labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(per_class) for label in (0, 1)]
    picked = chosen[0].unionByName(chosen[1])
    return docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("_id")).select(
        "text", F.col("_toxic").cast("int").alias("toxic"))


def learn(rows: DataFrame, least_lift: float = 3.0, least_surprise: float = 36.0) -> tuple[dict[str, float], dict[str, float]]:
    """Insults and match weights from ``training_rows``.

    An insult is a word or stem that occurs in toxic texts in many different
    surroundings and hardly in others.  Counting surroundings instead of texts
    keeps copies of one text from teaching its ordinary words.  Every term that
    passes the test is kept; their number is bounded by that of the texts learned from.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time: each has thousands of terms, and repeats are merged afterwards anyway.
        for part in (batch.slice(at, 100) for batch in batches for at in range(0, batch.num_rows, 100)):
            found = set()
            for text, toxic in zip(part.column(0), part.column(1)):
                words = TOKEN((text.as_py() or "").lower())
                first = dict(zip(reversed(words), zip(reversed(["", *words[:-1]]), reversed([*words[1:], ""]))))
                found.update((term, toxic.as_py(), f"{before} {after}") for word, (before, after) in first.items()
                             if word not in CLAUSE_END for term in terms(word))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.string()))],
                                             ["term", "toxic", "around"])

    totals = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return {}, weigh({}, {}, totals)
    counted = (rows.mapInArrow(occurrences, "term string, toxic int, around string")
               .groupBy("term", "toxic", "around").count().groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    # Log-likelihood ratio test: would the term be as frequent in toxic texts by chance?
    share, both = totals[1] / (totals[0] + totals[1]), F.col("toxic") + F.col("clean")
    surprise = 2 * (F.col("toxic") * F.log(F.greatest("toxic", F.lit(0.5)) / (both * share))
                    + F.col("clean") * F.log(F.greatest("clean", F.lit(0.5)) / (both * (1 - share))))
    lift = F.log((F.col("toxic") + 0.5) / totals[1]) - F.log((F.col("clean") + 0.5) / totals[0])
    # Ordinary words with the stem of an insult are listed too, at a weight of 0.
    stems = F.transform(F.array(*map(F.lit, STEMS)), lambda n: F.concat(F.left("term", n), F.lit("-")))
    judged = counted.withColumn("lift", F.when((lift > least_lift) & (surprise > least_surprise), lift).otherwise(0.0))
    insults = {row.term: row.lift for row in judged.where("lift > 0").collect()}
    hostile_stems = [term for term in insults if term.endswith("-")]
    if hostile_stems:
        ordinary = judged.where((F.col("lift") == 0) & (F.col("clean") > 0) & ~F.col("term").endswith("-")
                                & F.arrays_overlap(stems, F.array(*map(F.lit, hostile_stems))))
        insults |= {row.term: 0.0 for row in ordinary.collect()}

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen = Lexicon(insults), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen.update((kind, toxic.as_py()) for kind in matches(text.as_py(), lexicon))
        yield pa.RecordBatch.from_pylist([{"kind": k, "toxic": t, "n": n} for (k, t), n in seen.items()],
                                         pa.schema({"kind": pa.string(), "toxic": pa.int32(), "n": pa.int64()}))

    found = {(row.kind, row.toxic): row.n for row in rows.mapInArrow(kinds, "kind string, toxic int, n long")
             .groupBy("kind", "toxic").agg(F.sum("n").alias("n")).collect()}
    return insults, weigh({k: n for (k, t), n in found.items() if t}, {k: n for (k, t), n in found.items() if not t}, totals)


def weigh(toxic: dict[str, int], clean: dict[str, int], totals: dict[int, int]) -> dict[str, float]:
    """Log-likelihood ratio of each kind of match.

    Before any evidence a plain or aimed match speaks for toxicity, a negated or
    reported one slightly against; the evidence outweighs that after a few texts.
    """
    weights = {}
    for kind in MATCHES:
        prior = -1.0 if kind.startswith(("negated", "reported")) else 3.0
        expected = math.exp(prior / 2)
        weights[kind] = (math.log((toxic.get(kind, 0) + expected) / (totals.get(1, 0) + 1 + expected))
                         - math.log((clean.get(kind, 0) + 1 / expected) / (totals.get(0, 0) + 1 + 1 / expected)))
    return weights


def score(insults: dict[str, float], weights: dict[str, float], bias: float = -2.0) -> Callable:
    """A column function from text to the probability of being toxic.

    Each kind of match adds its weight, growing with the logarithm of how often
    it occurs.  Texts without any match, null and empty ones included, get the
    lowest score.
    """
    lexicon = Lexicon(insults)

    def one(text: str | None) -> float:
        total = bias + sum(weights[kind] * (1 + math.log(n)) for kind, n in matches(text, lexicon).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    return per_value(one, "double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents by id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
