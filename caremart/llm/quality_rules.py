"""Clean texts line by line, then reject texts that lose too much.

A line fails, and is removed, if it breaks one of these rules:

* punctuation: at least 4 marks that make up over a fifth of its characters, or 30 or more words
  without any mark that ends or joins clauses
* navigation: at least 3 menu separators (such as ``|``) that stand alone and make up over a fifth of its words
* boilerplate: a short line with a standard phrase of web pages, such as ``all rights reserved``

A text is kept if it passes the whole-text limits (at least 50 words, at most half of them in
three-word phrases that the text repeats) and its failing lines hold at most half of its
non-space characters. Words are separated by ASCII white space. Null and empty texts are rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.texts import SPACES, free_name, per_text, with_fields

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLAUSE_MARKS = re.compile("[.,;:!?…。、，；：！？।؟،]")
SEPARATORS = frozenset("| / > » › · • – — ::".encode().split())
BOILERPLATE_WORDS = 25
BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|cookie (?:policy|settings)|we use cookies|privacy policy|terms of (?:use|service)"
    rb"|(?:enable|requires?) javascript|skip to (?:main )?content|lorem ipsum|click here|sign up for our newsletter"
    rb"|subscribe to our|share (?:this|on) (?:page|post|article|facebook|twitter)|powered by wordpress|back to top"
)


def line_fails(line: bytes) -> bool:
    """Whether a line that has a word breaks a line rule."""
    words = line.split()
    size = sum(map(len, words))
    marks = size - sum(map(len, line.translate(None, MARKS).split()))
    if marks >= 4 and 5 * marks > size:
        return True
    if len(words) >= 30 and not CLAUSE_MARKS.search(line.decode()):
        return True
    separators = sum(word in SEPARATORS for word in words)
    if separators >= 3 and 5 * separators > len(words):
        return True
    return len(words) <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None


def repeated_phrase_words(words: list[bytes]) -> int:
    """Words that lie in a three-word phrase found twice or more in the text."""
    phrases = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(phrases)
    if len(counts) == len(phrases):
        return 0
    covered, done = 0, 0
    for start, phrase in enumerate(phrases):
        if counts[phrase] > 1:
            covered += start + 3 - max(start, done)
            done = start + 3
    return covered


def assess(text: str) -> dict:
    """The measures, the verdict and the cleaned text of one text."""
    raw = text.encode()
    words = raw.split()
    all_lines = raw.split(b"\n")
    lines = [line for line in all_lines if line.strip()]
    n_words, n_repeat = len(words), repeated_phrase_words(words)
    failed = {line for line in set(lines) if line_fails(line)}
    size = sum(map(len, words))
    lost = sum(len(line.translate(None, SPACES)) for line in lines if line in failed)
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    return {
        "n_words": n_words,
        "word_chars": len(text) - (len(raw) - size),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": not base_failed and 100 * lost <= MAX_LOST_PERCENT * size,
        "clean_text": b"\n".join(line for line in all_lines if line not in failed).decode() if failed else text,
    }


FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "clean_text": pa.string(),
}


def quality(fields: list[str]):
    """A column function that returns the named fields of ``assess``."""
    return per_text(assess, pa.struct([(name, FIELDS[name]) for name in fields]))


def quality_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its measures, whether the whole-text limits reject it, and the verdict."""
    fields = [name for name in FIELDS if name != "clean_text"]
    measured = df.select(F.col(id_col), quality(fields)(F.col(text_col)).alias("measured"))
    return measured.select(id_col, "measured.*")


def clean_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove failing lines from every text and drop the rows whose texts are rejected."""
    kept = free_name(df, "_kept")
    # Not deterministic: else the filter below runs the rules a second time.
    result = quality(["kept", "clean_text"]).asNondeterministic()(F.col(text_col))
    return with_fields(df, result, {kept: "kept", text_col: "clean_text"}).where(kept).drop(kept)
