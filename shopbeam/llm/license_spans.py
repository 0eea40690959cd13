"""License scans: which documents carry licence text, and where.

Whole licences and short notices are stored as word sequences in one generalised
suffix automaton. A document's words are streamed through it; at every word the
automaton gives the longest run that ends there and occurs in a template. Long
runs are chained in the order of the template they come from, so reworded,
interrupted and partial licences are still found. A chain is a span of the
document; where spans of several licences overlap, the longest match stands.

Fixed phrases are looked up beside that, and their labels always stand.

Defined results for odd rows: a null or wordless text has no words, no places,
no spans and score zero; overlapping places of a phrase all count; repeated rows
are scanned alike.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Phrases whose presence alone gives a label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
# Opening sentences and short forms of common licences.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under cc by 4 0"),
)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words a run needs to count: in any template, and in one of more than SHORT words.
LEAST_RUN = 3
LEAST_LONG_RUN = 6
SHORT = 30
# A span has this share of its template or this many of its words, whichever is less;
# of a template below TINY words it has all.
LEAST_COVER = 0.8
LEAST_WORDS = 50
TINY = 10
# Words between two runs of one chain, at most.
GAP = 30


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a document that follow a licence, and the share of it they cover."""

    license: str
    first: int
    last: int
    coverage: float


def templates() -> tuple[tuple[str, str], ...]:
    """Name and text of the short notices and of every licence stored beside this module.

    A licence's name is its label, followed by its version if it has several.
    """
    files = sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name)
    return NOTICES + tuple((f.name.removesuffix(".txt"), f.read_text()) for f in files if f.name.endswith(".txt"))


class Templates:
    """A suffix automaton over the words of several licences and notices."""

    def __init__(self, named: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in named]
        texts = [_WORD.findall(text.encode().lower()) for _, text in named]
        self.lengths = [len(t) for t in texts]
        self.least = [LEAST_RUN if n <= SHORT else LEAST_LONG_RUN for n in self.lengths]
        self.needed = [n if n < TINY else min(LEAST_COVER * n, LEAST_WORDS) for n in self.lengths]
        self.codes: dict[bytes, int] = {}
        for word in (w for t in texts for w in t):
            self.codes.setdefault(word, len(self.codes) + 1)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, self.codes[word], ends)
                ends[last].add((number, place + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        coded = [np.array([self.codes[w] for w in t], np.int64) for t in texts]
        self.base = len(self.codes) + 1
        self.starts = np.unique(np.concatenate([np.zeros(1, np.int64), *map(self._threes, coded)]))

    def _threes(self, codes: np.ndarray) -> np.ndarray:
        """A number for every three consecutive words, the shortest run there is."""
        return (codes[:-2] * self.base + codes[1:-1]) * self.base + codes[2:]

    def stretches(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """The parts of ``codes`` whose every three consecutive words stand so in a template."""
        known = np.where(codes < self.base, codes, 0).astype(np.int64)
        at = np.flatnonzero(known[:-2] * known[1:-1] * known[2:])
        threes = (known[at] * self.base + known[at + 1]) * self.base + known[at + 2]
        place = np.minimum(np.searchsorted(self.starts, threes), len(self.starts) - 1)
        at = at[self.starts[place] == threes]
        new = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        return list(zip(at[new].tolist(), (at[np.append(new[1:], len(at)) - 1] + LEAST_RUN).tolist())) if len(at) else []

    def _state(self, length: int, moves: dict[int, int], link: int, ends: list) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: int, ends: list) -> int:
        """The state for exactly ``before`` and ``word``; splits off longer strings that share it."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state], ends)
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int, ends: list) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._state(self.length[last] + 1, {}, 0, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def runs(self, codes: list[int], start: int) -> Iterator[tuple[int, int, int, int]]:
        """Longest runs in ``codes`` that occur in a template: (template, end there, end here, words)."""
        state = size = 0
        for at, word in enumerate([*codes, 0]):
            here, had = state, size
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size <= had and had >= LEAST_RUN:
                for template, end in self.ends[here]:
                    if had >= self.least[template]:
                        yield template, end, start + at, had

    def spans(self, runs: list[tuple[int, int, int, int]]) -> tuple[list[Span], float]:
        """The spans that chains of ``runs`` make, and the largest share of a template that any covers."""
        live: dict[int, list[tuple[int, int, int, int]]] = {}
        found, best = [], 0.0
        for template, there, here, words in runs:
            # Only chains that ended a few words ago can go on.
            held = [c for c in live.get(template, ()) if here - words - c[1] <= GAP]
            before = max((c for c in held if c[0] <= there - words and c[1] <= here - words), key=lambda c: c[2], default=None)
            score, first = (words + before[2], before[3]) if before else (words, here - words)
            live[template] = [*held, (there, here, score, first)]
            best = max(best, score / self.lengths[template])
            if score >= self.needed[template]:
                found.append((-score, self.lengths[template], first, here, template))
        return self._longest(found), best

    def _longest(self, found: list[tuple[int, int, int, int, int]]) -> list[Span]:
        """Of overlapping matches the longest, and of equally long ones that of the shorter template."""
        taken: list[tuple[int, int]] = []
        spans = []
        for score, total, first, end, template in sorted(found):
            at = bisect.bisect(taken, (first, end))
            if (at == 0 or taken[at - 1][1] <= first) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (first, end))
                spans.append(Span(self.names[template], first, end - 1, -score / total))
        return sorted(spans, key=lambda s: s.first)


def _places(codes: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the codes of ``phrase`` stand consecutively."""
    n = len(codes) - len(phrase) + 1
    if n < 1:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.logical_and.reduce([codes[i : i + n] == c for i, c in enumerate(phrase)]))


def scan(text: str | None, known: Templates, phrases: tuple[tuple[str, str], ...]) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score and spans of one text."""
    words = _WORD.findall((text or "").encode().lower())
    codes = np.fromiter(map(known.codes.get, words, [0] * len(words)), np.int32, len(words))
    base = {phrase: _places(codes, [known.codes[w] for w in phrase.encode().split()]) for phrase, _ in phrases}
    found = np.concatenate(list(base.values()))
    base_labels = {label for phrase, label in phrases if len(base[phrase])}
    runs = [r for a, z in known.stretches(codes) for r in known.runs(codes[a:z].tolist(), a)]
    spans, score = known.spans(runs)
    labels = base_labels | {s.license.split("_")[0] for s in spans}
    first, last = (int(found.min()), int(found.max())) if len(found) else (None, None)
    return len(words), len(found), first, last, ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, [s._asdict() for s in spans]


def license_spans(
    docs: DataFrame,
    known: tuple[tuple[str, str], ...] | None = None,
    phrases: tuple[tuple[str, str], ...] = PHRASES,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (smallest and largest start of these), base_labels, labels, score, the largest share of
    a template found, and spans: licence, first and last word, and coverage of each.

    ``known`` holds name and text of every template; by default those of ``templates``.
    """
    named = templates() if known is None else known

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Templates(named)
        for phrase, _ in phrases:
            for word in phrase.encode().split():
                table.codes.setdefault(word, len(table.codes) + 1)
        columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        for b in batches:
            out = pd.DataFrame([scan(t, table, phrases) for t in b["text"]], columns=columns)
            out = out.astype({"first_word": "Int64", "last_word": "Int64"})
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<license: string, first: long, last: long, coverage: double>>",
    )
