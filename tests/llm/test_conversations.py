"""Repair of conversations against all possible edits of short ones."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from stratus.llm import conversations


def exhaustive(turns: str, longest: int) -> tuple[int, str]:
    """The cheapest edits among all strings of up to ``longest`` letters."""
    rows, best = [turns[i:i + 2] for i in range(0, len(turns), 2)], None
    for length in range(len(rows), longest + 1):
        for edits in map("".join, itertools.product("DIKR", repeat=length)):
            if len(edits) - edits.count("I") != len(rows):
                continue
            left, roles, cost = iter(rows), "", 0
            for edit in edits:
                role, fault = next(left) if edit != "I" else ("", "0")
                cost += {"D": 4, "I": 3, "R": 3, "K": 0}[edit] + (3 if fault == "3" and edit != "D" else 0)
                if edit in "KR" and fault in "12" and fault != "0":
                    cost += 1000
                roles += role if edit == "K" else "" if edit == "D" else "au"[not roles or roles[-1] != "u"]
            if re.fullmatch("(s?(ua)+)?", roles) and cost < 1000:
                best = min(best or (cost, edits), (cost, edits))
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(5)
    given = {"".join(rng.choice("suaau-") + rng.choice("0000123") for _ in range(rng.randrange(1, 5))) for _ in range(60)}
    found = conversations.cheapest_edits(given)
    for turns in given:
        assert found[turns] == exhaustive(turns, len(turns) // 2 + 2), turns


def test_rules_expand_to_the_text():
    rng = np.random.default_rng(1)
    text = np.append(np.tile(rng.integers(1, 4, 50), 20), [3] * 101)
    short, rules = conversations.re_pair(text, 4)

    def expand(symbol: int) -> list[int]:
        return [symbol] if symbol < 4 else expand(rules[symbol - 4][0]) + expand(rules[symbol - 4][1])

    assert [s for symbol in short.tolist() for s in expand(symbol)] == text.tolist() and len(short) < 150


def test_long_conversations_are_solved_by_their_rules():
    long = "s0" + "u0a0u0u0a3a0" * 50_000
    cost, edits = conversations.cheapest_edits([long, "u0a0"])[long]
    assert len(edits) == edits.count("I") + 300_001 and edits.startswith("KKK") and cost % 50_000 == 0


def test_repair_of_odd_rows(spark):
    # Made-up turns: nulls, equal turn numbers, copies, an unknown role, and a column that clashes with a result.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (2, None, None, None), (2, 3, "user", "So"),
            (3, 5, "system", "Be kind."), (3, 9, "tool", "42."), (None, 0, "assistant", "Yes!"), (4, 1, "user", "\t\n")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, cost int")
    found = conversations.diagnose(turns)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (0, 0, 1, 0, 1, 4, "KKD"), 2: (0, 1, 0, 1, 1, 8, "DD"), 3: (3, 0, 0, 0, 1, 6, "KIR"), None: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D")}
    left = [(r.conv_id, r.place, r.role, r.text) for r in conversations.repair(turns, found).collect()]
    assert sorted(left, key=str) == sorted([
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (3, 0, "system", "Be kind."), (3, 1, "user", ""), (3, 2, "assistant", "42."),
        (None, 0, "user", ""), (None, 1, "assistant", "Yes!")], key=str)
    assert conversations.diagnose(turns.limit(0)).count() == 0
