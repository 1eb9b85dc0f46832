"""Licence scan: which licences a text names or quotes, by a positional rare-word index.

The words of all licence notices form an index from word to the notices and
places that hold it.  A word is the rarer, the fewer notices share it (its
inverse document frequency).  In a text, only the rarest words of each notice
are looked up.  Each hit proposes where the notice would begin; the postings of
its other words are intersected at those relative positions, and the notice
counts only if its mandatory phrase stands there word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np

from stratus.llm.columns import per_value

# Phrases that every scan counts, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence notices as they stand in texts: label, notice, and the phrase in it that must match exactly.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    ("cc", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
]
RESULT = ("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, "
          "labels: string, score: double>")

# ASCII apart from letters and digits separates words; the rest of Unicode belongs to them.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_numbers(padded: bytes, starts: list[int]) -> list[int]:
    """The numbers, from 0, of the words that begin at the given places of a text with a space around every word."""
    spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == 32) if starts else np.zeros(0, np.int64)
    return (np.searchsorted(spaces, starts) - 1).tolist()


class Index:
    """Rare words of the notices with their postings."""

    def __init__(self, notices: list[tuple[str, str, str]], anchors: int) -> None:
        self.notices = [(label, notice.encode().split(), phrase.encode().split()) for label, notice, phrase in notices]
        shared = Counter(word for _, words, _ in self.notices for word in set(words))
        self.idf = {word: math.log(1 + len(notices) / n) for word, n in shared.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.places: list[int] = []
        self.anchors: list[int] = []
        for number, (_, words, phrase) in enumerate(self.notices):
            # The anchors come from the mandatory phrase, which every match holds, so all of them must agree.
            start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
            rarest = sorted(range(start, start + len(phrase)), key=lambda i: (-self.idf[words[i]], i))[:anchors]
            self.places.append(start)
            self.anchors.append(len(rarest))
            for place in rarest:
                self.postings[words[place]].append((number, place))
        self.rare = re.compile(rb"(?<= )(?:" + b"|".join(sorted(self.postings, key=len, reverse=True)) + rb")(?= )")

    def find(self, padded: bytes, words: list[bytes]) -> dict[str, float]:
        """Each licence found, with the best share of its notice's word weight in place."""
        matches = [(match.start(), match[0]) for match in self.rare.finditer(padded)]
        numbers = word_numbers(padded, [start for start, _ in matches])
        hits = Counter((number, at - place) for at, (_, word) in zip(numbers, matches) for number, place in self.postings[word])
        found: dict[str, float] = {}
        for (number, start), agreeing in hits.items():
            label, notice, phrase = self.notices[number]
            at = start + self.places[number]
            if agreeing < self.anchors[number] or at < 0 or words[at:at + len(phrase)] != phrase:
                continue
            held = sum(self.idf[w] for i, w in enumerate(notice) if 0 <= start + i < len(words) and words[start + i] == w)
            found[label] = max(found.get(label, 0.0), held / sum(self.idf[w] for w in notice))
        return found


@cache
def index(anchors: int = 3) -> Index:
    return Index(NOTICES, anchors)


def scan() -> Callable:
    """A column function with the licences of a text.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts
    (null without any), and ``labels`` adds the notices found to the base
    labels.  ``score`` is the best match: 1 for a base phrase or a whole notice.
    Null and empty texts have no words and no labels; every row is scanned for itself.
    """
    phrases = {re.compile(b"(?<= )" + phrase.encode() + b"(?= )"): label for phrase, label in BASE_PHRASES.items()}

    def one(text: str | None) -> tuple:
        words = (text or "").encode().lower().translate(SEPARATORS).split()
        padded = b" " + b" ".join(words) + b" "
        places, base = [], set()
        for phrase, label in phrases.items():
            found = word_numbers(padded, [match.start() for match in phrase.finditer(padded)])
            places += found
            base |= {label} if found else set()
        licences = index().find(padded, words)
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | set(licences))), 1.0 if base else max(licences.values(), default=0.0))

    return per_value(one, RESULT)
