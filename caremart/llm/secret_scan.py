"""Find and mask credentials in text.

One Aho-Corasick pass over the lower-cased text finds every place where a
credential can start. A regular expression anchored at that place then decides,
so no expression ever searches a whole text. Kinds that carry a checksum are
reported only if it holds.

Kinds, in reporting order:

* ``assign``: a name such as ``password`` or ``api_key``, ``=`` or ``:``, and a value of 6 or more characters
* ``access``: ``AKIA`` and capitals or digits, 20 or more characters in all
* ``hex``: 24 or more lower-case hexadecimal digits
* ``platform``: ``ghp_``, ``npm_`` and similar tokens, whose last 6 characters are the CRC-32 of the 30 before
* ``wallet``: extended private keys (``xprv``), whose last 4 bytes are a double SHA-256 of the rest

Within a kind, matches run from left to right and do not overlap; kinds may overlap each other.
Null and empty texts hold no secrets.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import zlib
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.texts import hex_digest, per_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "platform", "wallet")
MASK = "<SECRET>"

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Lower-case texts at which a secret of the kind can start. Each run of 24 hexadecimal
# digits starts with one of the 4,096 groups of three.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "hex": tuple(map("".join, itertools.product("0123456789abcdef", repeat=3))),
    "platform": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "wallet": ("xprv",),
}
# The last group is the secret itself.
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
    "platform": re.compile(r"((?:gh[pousr]|npm)_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "wallet": re.compile(r"(xprv[1-9A-HJ-NP-Za-km-z]{107})(?![A-Za-z0-9])"),
}


class Span(NamedTuple):
    """A match in code points; the secret itself runs from ``value_start`` to ``stop``."""

    kind: str
    start: int
    stop: int
    value_start: int


def crc_token_holds(token: str) -> bool:
    """Whether a platform token ends in the base-62 CRC-32 of its random part."""
    body, digits = token[4:-6], token[-6:]
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def base58_check_holds(key: str) -> bool:
    """Whether a base-58 key ends in the first 4 bytes of its double SHA-256."""
    value = 0
    for digit in key:
        value = value * 58 + BASE58.index(digit)
    if value >= 1 << 8 * 82:
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


HOLDS = {
    "assign": lambda value: len(value) >= 6,
    "access": lambda value: len(value) >= 20,
    "hex": lambda value: len(value) >= 24,
    "platform": crc_token_holds,
    "wallet": base58_check_holds,
}


@functools.cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word) - 1))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """All secrets of a text by start, then by kind in reporting order."""
    lowered = text.encode().lower().decode()  # bytes lower A-Z only, so places stay the same
    done = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, before) in keyword_automaton().iter(lowered):
        start = last - before
        if start < done[kind]:
            continue
        match = PATTERNS[kind].match(text, start)
        if match:
            done[kind] = match.end()
            if HOLDS[kind](match[1]):
                found.append(Span(kind, start, match.end(), match.start(1)))
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def mask_text(text: str) -> str:
    """The text with every secret replaced by ``MASK``; names before the secrets stay."""
    parts, done = [], 0
    for start, stop in sorted((span.value_start, span.stop) for span in find_spans(text)):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, stop)
    return "".join([*parts, text[done:]])


SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
spans_of = per_text(
    lambda text: [{"kind": s.kind, "start": s.start, "stop": s.stop} for s in find_spans(text)],
    SPANS_TYPE,
)
masked = per_text(mask_text, pa.string())


def find_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: array of (kind, start, stop) in code points, stop exclusive; empty if none."""
    return df.withColumn("secrets", spans_of(F.col(text_col)))


def mask_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each secret in the text column by ``<SECRET>``; null texts stay null."""
    return df.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked(F.col(text_col))))


def secret_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: matches per base kind, a digest of the base spans, and all spans as text."""

    def joined(spans):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    found = find_secrets(df.select(id_col, text_col), text_col)
    return found.select(
        id_col,
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        hex_digest(joined(base)).alias("base_sha256"),
        F.array_join(joined(F.col("secrets")), ",").alias("spans"),
    )
