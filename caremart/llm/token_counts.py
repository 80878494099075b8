"""Count the tokens of texts as the tokenizer of a sentencepiece model file does.

Tokens are counted without building them. Texts are cut into words, and an Aho-Corasick automaton enumerates all
vocabulary pieces by the place where they end. For every place, dynamic programming carries one number of pieces and
what decides the next step, which depends on the kind of the model:

* Unigram vocabularies: the best total score. A word begins at every space. Of equal scores, the one with the longest
  last piece wins. A character without a piece of its own may stand alone, at 10 below the lowest score.
* Merges, whose scores only rank them: the last piece. Spaces before a word belong to it.

The first word gets a leading space; spaces are written as ``▁``. A character without a piece counts as its UTF-8 bytes.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORD_AFTER_SPACES = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_WORDS = 1_000_000


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model file with their scores, by id."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    return [(processor.id_to_piece(n), processor.get_score(n)) for n in ids]


class UnigramCounter:
    """Counts the best pieces of each distinct word once while the cache lasts."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.chars = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of pieces on the best path through a word."""
        edges = self.automaton.iter(word)  # by end; of the same end, the longest piece first
        if not self.chars.issuperset(word):
            alone = [(at, (1, self.unknown, len(c.encode()))) for at, c in enumerate(word) if c not in self.chars]
            edges = sorted([*edges, *alone], key=itemgetter(0))
        # By last character; the entry at -1 stands for the start of the word.
        scores, counts = [-math.inf] * len(word) + [0.0], [0] * (len(word) + 1)
        for last, (length, score, count) in edges:
            total = scores[last - length] + score
            if total > scores[last]:
                scores[last], counts[last] = total, counts[last - length] + count
        return counts[-2]

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        known, total = self.known, 0
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in text.removeprefix(SPACE).split(SPACE):
            count = known.get(word)
            if count is None:
                count = known[word] = self.count_word(SPACE + word)
            total += count
        return total


class MergeCounter:
    """Counts the pieces that merging leaves, once for each distinct word while the cache lasts.

    What merging makes of the first n characters of a word ends in one certain piece, whatever follows. So of all
    pieces that end at a place, one can follow the last piece of the text before it: the one that merging the two
    together would leave apart.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.automaton = ahocorasick.Automaton()
        for piece in scores:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.chars = {piece for piece in scores if len(piece) == 1}
        self.known: dict[str, int] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbours with the highest score, the leftmost first, until no two make a piece."""
        parts, scores = list(text), self.scores
        while joined := [(scores[a + b], -at) for at, (a, b) in enumerate(pairwise(parts)) if a + b in scores]:
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves a piece as it is after another, or at the start of a word."""
        key = before, piece
        if key not in self.apart:
            self.apart[key] = self.merge(before + piece) == [part for part in key if part]
        return self.apart[key]

    def count_word(self, word: str) -> int:
        """The number of pieces of a word; only the last piece and the count are carried from place to place."""
        edges = self.automaton.iter(word)
        if not self.chars.issuperset(word):
            edges = sorted([*edges, *((at, c) for at, c in enumerate(word) if c not in self.chars)], key=itemgetter(0))
        # By last character; the entry at -1 stands for the start of the word.
        pieces, counts = [""] * (len(word) + 1), [0] * (len(word) + 1)
        for last, piece in edges:
            start = last - len(piece)
            if not pieces[last] and self.can_follow(pieces[start], piece):
                pieces[last], counts[last] = piece, counts[start] + (1 if piece in self.scores else len(piece.encode()))
        return counts[-2]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.known) + len(self.apart) > CACHED_WORDS:
            self.known.clear()
            self.apart.clear()
        known, total = self.known, 0
        for word in WORD_AFTER_SPACES.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(word)
            if count is None:
                count = known[word] = self.count_word(word)
            total += count
        return total


def merge_scores(model: bytes) -> dict[str, float]:
    """The pieces that a model of merges can make, with their scores.

    Raises ValueError for a model whose tokenizer does more than merge the characters of each word.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    proto = ModelProto.FromString(model)
    rules, kinds = proto.normalizer_spec, ModelProto.SentencePiece
    scores = {piece.piece: piece.score for piece in proto.pieces if piece.type == kinds.NORMAL}
    supported = {
        "merges": proto.trainer_spec.model_type == TrainerSpec.BPE,
        "bytes for unknown characters": proto.trainer_spec.byte_fallback,
        "texts as they are": rules.name == "identity" and not rules.remove_extra_whitespaces,
        "a space before each text": rules.add_dummy_prefix and rules.escape_whitespaces,
        "no pieces of special kinds": not any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in proto.pieces),
        "no pieces over the end of a word": not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores),
    }
    if missing := [rule for rule, holds in supported.items() if not holds]:
        raise ValueError(f"cannot count tokens of this model, as it lacks: {', '.join(missing)}")
    return scores


@functools.lru_cache(maxsize=1)
def make_counter(model: bytes) -> UnigramCounter | MergeCounter:
    """The counter for the kind of a sentencepiece model; tasks that follow each other in a process share it."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    if ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.UNIGRAM:
        return UnigramCounter(read_pieces(model))
    return MergeCounter(merge_scores(model))


def count_tokens(df: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text under a sentencepiece model file."""
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = make_counter(model.value)
        for texts in batches:
            yield pa.array([counter.count(text or "") for text in texts.to_pylist()], pa.int64())

    return df.withColumn(count_col, count(F.col(text_col)))
