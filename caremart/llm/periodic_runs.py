"""Find stretches of a text that say the same thing over and over, and keep each of them once.

A run is a stretch of words with a smallest period: words that far apart are equal, and no word next to the
stretch continues it. Runs of at least ``min_words`` words and ``min_periods`` periods are reported.

A run with a period from B to below 2B, with B a power of two, holds neighbouring blocks of B words (cut at
multiples of B) that all stand again one period later. So, for every B:

1. Blocks with a word that does not return within 2B words are out. In ordinary text this leaves next to none.
2. For the others, the sums of squared differences between the block and every place of the window behind it
   come from one convolution, a number-theoretic transform in exact integers. A sum of zero is a copy.
3. Neighbouring blocks with a copy at one distance make a seed, which is extended word by word to both sides.
   What lies in a run of a smaller period only repeats that run and is dropped.

All texts of a batch are searched at once; a separator of its own stands between any two. Null texts have no
words, and a text without runs is returned with its words joined by one space.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from caremart.llm.texts import with_fields

MIN_WORDS = 6
MIN_PERIODS = 4  # the search by blocks needs three at least
# A prime below 2**31 whose field has roots of unity for all powers of two up to 2**27, and a generator of it.
PRIME, GENERATOR = 2013265921, 31
BATCH_CHARS = 4 << 20
CELLS = 1 << 20

RUN = np.dtype([("start", "<i8"), ("length", "<i8"), ("period", "<i8")])
RESULT = pa.struct([
    ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))),
    ("collapsed", pa.string()),
])


@functools.cache
def roots(size: int, inverse: bool = False) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, with its values in the order of reversed bits."""
    size = rows.shape[1]
    while size > 1:
        pairs = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * roots(size) % PRIME], axis=2)
        size //= 2
    return rows.reshape(len(rows), -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    width, size = rows.shape[1], 2
    while size <= width:
        pairs = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(size, inverse=True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2)
        size *= 2
    return rows.reshape(-1, width) * np.uint64(pow(width, -1, PRIME)) % PRIME


def copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the first third of each row stands again, from one third on to below two: row and distance."""
    size = rows.shape[1] // 3
    block, window = np.zeros((len(rows), 2 * size), np.uint64), rows[:, size:]
    block[:, :size] = rows[:, size - 1 :: -1]
    products = restore(transform(block) * transform(window) % PRIME)[:, size - 1 : -1]
    squares = np.cumsum(rows * rows % PRIME, axis=1)
    both = squares[:, size - 1, None] + squares[:, 2 * size - 1 : -1] - squares[:, size - 1 : -size - 1]
    row, shift = np.nonzero((both + 2 * (PRIME - products)) % PRIME == 0)
    return row, shift + size


def return_distances(words: np.ndarray) -> np.ndarray:
    """How far after each word it stands again; words that never do get the length of the whole."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    distance = np.full(len(words), len(words), np.int64)
    distance[order[:-1][again]] = np.diff(order)[again]
    return distance


def equal_words(words: np.ndarray, start: np.ndarray, step: int, distance: np.ndarray, most: int) -> np.ndarray:
    """How many words from each start on, in steps of 1 or -1, stand again at its distance."""
    counts = [np.zeros(0, np.int64)]
    for low in range(0, len(start), max(1, CELLS // most)):
        part = slice(low, low + max(1, CELLS // most))
        at = np.clip(start[part, None] + step * np.arange(most), 0, len(words) - 1)
        equal = words[at] == words[np.minimum(at + distance[part, None], len(words) - 1)]
        counts.append(np.logical_and.accumulate(equal, axis=1).sum(axis=1))
    return np.concatenate(counts)


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs in an array of word numbers, by period.

    The first and the last number, and those between texts, occur once each. No text is longer than ``longest``.
    """
    found, ends, size = [np.zeros(0, RUN)], np.zeros(len(words), np.int64), 1
    widest = return_distances(words)
    while min_periods * size <= longest:
        # ends: how far runs of smaller periods reach that start at a place or before it.
        starts = np.arange(len(widest)) * size
        starts = starts[(widest < 2 * size) & (ends[starts] < starts + 3 * size - 1)]
        padded = np.concatenate([words, np.zeros(3 * size, np.uint64)])
        block, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low in range(0, len(starts), max(1, CELLS // size)):
            some = starts[low : low + max(1, CELLS // size)]
            row, shift = copies(np.lib.stride_tricks.sliding_window_view(padded, 3 * size)[some])
            block.append(some[row])
            distance.append(shift)
        block, distance = np.concatenate(block), np.concatenate(distance)
        new = ends[block] < block + distance + size
        block, distance = block[new], distance[new]

        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        edge = np.ones(len(block) + 1, bool)
        edge[1:-1] = (np.diff(block) != size) | (np.diff(distance) != 0)
        first, last, period = block[edge[:-1]], block[edge[1:]] + size, distance[edge[:-1]]
        least = np.maximum(min_words, min_periods * period)
        able = last - first + 2 * (size - 1) + period >= least
        first, last, period, least = first[able], last[able], period[able], least[able]

        runs = np.empty(len(first), RUN)
        runs["start"] = first - equal_words(words, first - 1, -1, period, size)
        runs["length"] = last + equal_words(words, last, 1, period, size) + period - runs["start"]
        runs["period"] = period
        stops = runs["start"] + runs["length"]
        whole = (runs["length"] >= least) & (ends[runs["start"]] < stops)
        found.append(runs[whole])
        np.maximum.at(ends, runs["start"][whole], stops[whole])
        ends = np.maximum.accumulate(ends)

        widest = np.append(widest, [0] * (len(widest) % 2))
        widest = np.maximum(widest[::2], widest[1::2])
        size *= 2
    return np.concatenate(found)


def collapse(texts: list[str | None], min_words: int, min_periods: int) -> Iterator[dict]:
    """The runs of each text and what is left of it when each run keeps its first period."""
    split = [(text or "").encode().split() for text in texts]
    numbers = defaultdict(itertools.count(len(texts) + 2).__next__)
    words, starts = [np.ones(1, np.uint64)], [1]
    for number, own in enumerate(split):
        words += [np.fromiter(map(numbers.__getitem__, own), np.uint64, len(own)), np.array([number + 2], np.uint64)]
        starts.append(starts[-1] + len(own) + 1)
    words = np.concatenate(words)
    runs = np.sort(find_runs(words, max(map(len, split), default=0), min_words, min_periods), order=["start", "period"])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs["start"] + runs["period"], 1)
    np.add.at(change, runs["start"] + runs["length"], -1)
    kept = np.cumsum(change) == 0
    cuts = np.searchsorted(runs["start"], starts)
    for own, start, low, high in zip(split, starts, cuts[:-1], cuts[1:], strict=False):
        here = runs[low:high].copy()
        here["start"] -= start
        left = itertools.compress(own, kept[start : start + len(own)].tolist()) if len(here) else own
        yield {"runs": [dict(zip(RUN.names, run, strict=True)) for run in here.tolist()], "collapsed": b" ".join(left).decode()}


def batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in lists of bounded length; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text or "") > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text or "")
    yield batch


def runs_of(text: Column, min_words: int, min_periods: int) -> Column:
    @arrow_udf(from_arrow_type(RESULT))
    def apply(texts: pa.Array) -> pa.Array:
        found = (collapse(batch, min_words, min_periods) for batch in batches(texts.to_pylist()))
        return pa.array(itertools.chain.from_iterable(found), RESULT)

    return apply(text)


def collapse_runs(df: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add ``runs`` (start, length and period of each, in words, by start) and the ``collapsed`` text.

    In the collapsed text, each run keeps its first period alone, and one space stands between words.
    """
    if min_periods < 3:
        raise ValueError("runs need three periods at least")
    return with_fields(df, runs_of(F.col(text_col), min_words, min_periods), {"runs": "runs", "collapsed": "collapsed"})


def runs_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: number of runs, the one with most periods, and digests of all runs and of what is left.

    Of several runs with equally many periods, the first counts, then the one with the smaller period.
    """
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"),
    )))
    return collapse_runs(df.select(id_col, text_col), text_col).withColumn("most", most).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
