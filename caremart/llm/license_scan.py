"""Find licences in text, by name and by wording.

Names are fixed phrases whose words stand consecutively. Wording is matched by templates with optional and
replaceable regions: each template is compiled into a token automaton that accepts a passage only if all of
its mandatory words are there, in order, with nothing between them that the template does not allow. An
automaton runs only from places where the template's first mandatory words stand.

Words are runs of ASCII digits, letters (case ignored) and all characters beyond ASCII. Null and empty
texts have no words and no licences.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.license_templates import TEMPLATES
from caremart.llm.texts import per_text, with_fields

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(begin|end|var)(?::(\d+))?>>")
VAR_WORDS = 8
ANCHOR_WORDS = 4


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


class Automaton(NamedTuple):
    """States by number: the word that leads to the next state (None: any word) and states reached for free."""

    words: list[bytes | None]
    free: list[set[int]]
    anchor: bytes

    def closure(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = self.free[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted passage that starts at ``start``."""
        final, states, stop = len(self.words) - 1, self.closure({0}), None
        for place in range(start, len(words) + 1):
            if final in states:
                stop = place
            if place == len(words) or not states:
                break
            word = words[place]
            states = self.closure({s + 1 for s in states if s < final and self.words[s] in (None, word)})
        return stop


def compile_template(template: str) -> Automaton:
    """The token automaton of a template."""
    words, free, opened = [], [], []

    def state(word: bytes | None) -> None:
        words.append(word)
        free.append(set())

    done = 0
    for mark in [*MARKUP.finditer(template), None]:
        for word in words_of(template[done : mark.start() if mark else None]):
            state(word)
        if not mark:
            break
        done = mark.end()
        if mark[1] == "begin":
            opened.append(len(words))
            state(b"")  # no word equals this one, so the region is entered or passed only for free
            free[-1].add(len(words))
        elif mark[1] == "end":
            free[opened.pop()].add(len(words))
        else:
            for _ in range(int(mark[2] or VAR_WORDS)):
                state(None)
                free[-1].add(len(words))
    state(b"")
    fixed = next((n for n, word in enumerate(words) if not word), len(words))
    return Automaton(words, free, b" " + b" ".join(words[: min(fixed, ANCHOR_WORDS)]) + b" ")


@functools.cache
def automata() -> list[tuple[str, Automaton]]:
    return [(label, compile_template(one)) for label, templates in TEMPLATES.items() for one in templates]


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which a phrase stands; both are joined by, and enclosed in, single spaces."""
    found, word, done, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", done, at)
        found.append(word)
        done, at = at, joined.find(phrase, at + 1)
    return found


def longest(matches: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Matches that lie in no longer one: wording that another licence goes on from belongs to that licence."""
    kept, last = [], (-1, -1)
    for start, stop, label in sorted(matches, key=lambda match: (match[0], -match[1])):
        if stop > last[1] or (start, stop) == last:
            kept.append((start, stop, label))
            last = (start, stop)
    return kept


def scan(text: str) -> dict:
    """Names and wording found in one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    base, matches = [], []
    for phrase, label in PHRASES.items():
        size = phrase.count(" ") + 1
        base += [(start, start + size, label) for start in places(joined, f" {phrase} ".encode())]
    for label, automaton in automata():
        for start in places(joined, automaton.anchor):
            stop = automaton.match(words, start)
            if stop is not None:
                matches.append((start, stop, label))
    matches = longest(matches)
    covered, done = 0, 0
    for start, stop, _ in sorted(base + matches):
        covered += max(0, stop - max(start, done))
        done = max(done, stop)
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": min((start for start, *_ in base), default=None),
        "last_word": max((start for start, *_ in base), default=None),
        "base_labels": sorted({label for *_, label in base}),
        "labels": sorted({label for *_, label in base + matches}),
        "score": covered / len(words) if words else 0.0,
    }


FIELDS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
licenses_of = per_text(
    scan,
    pa.struct([
        *((name, pa.int64()) for name in FIELDS[:4]),
        *((name, pa.list_(pa.string())) for name in FIELDS[4:6]),
        ("score", pa.float64()),
    ]),
)


def find_licenses(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the words of each text, where licence names stand, labels by name, all labels, and ``score``.

    The score is the share of the text's words that belong to licence names or accepted wording.
    """
    return with_fields(df, licenses_of(F.col(text_col)), {name: name for name in FIELDS})


def license_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text, with labels joined by commas."""
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return find_licenses(df.select(id_col, text_col), text_col).withColumns(joined).select(id_col, *FIELDS)
