"""Find phrases whose words stand together more often than their parts would by chance, for each language.

Most word sequences of a corpus are rare, so their texts never leave the part of the corpus they stand in:

1. Documents are dealt into parts of bounded size. Polynomials over the bytes of each word, and over the words
   of the part, give every sequence a fingerprint by a difference of two prefixes (Rabin-Karp). A part sends each
   fingerprint once, with its count; its place in the list that was sent points back to its occurrences.
2. Buckets of fingerprints add up the counts and tell every part which of its fingerprints are frequent.
3. Parts look up the texts of those alone. Occurrences that share a fingerprint are compared word by word, and
   counts are added up again by text, so fingerprints that collide change nothing but the work.

Words are separated by blanks and tabs, and no phrase goes beyond a line or a mark such as a comma. A-Z count as
a-z. Null texts are empty, and documents without a language have the language ``und``.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.session import scratch_dir, stage

MOST_WORDS = 3
MIN_COUNT = 10
PART_CHARS = 4 << 20
PARTS_A_BUCKET = 4
SLICES = 64
UNKNOWN = "und"

# Marks and line breaks end a piece: all become a full stop, which then stands as a word of its own.
ENDS = b".,;:!?\n\x0b\x0c\r"
READ = bytes.maketrans(ENDS + bytes(range(65, 91)), b"." * len(ENDS) + bytes(range(97, 123)))
# Odd multipliers of the polynomials over bytes and over words, modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def prefix_polynomial(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of values[i] * base**i before each place, and the inverse powers of the base."""
    powers, inverse = np.full((2, len(values) + 1), 1, np.uint64)
    powers[1:], inverse[1:] = base, pow(base, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(powers)[:-1], out=sums[1:])
    return sums, np.cumprod(inverse)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BYTE_BASE)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(WORD_BASE)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The polynomial over the bytes of each word."""
    stops = np.cumsum([0, *map(len, words)])
    sums, inverse = prefix_polynomial(np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1), BYTE_BASE)
    return mix((sums[stops[1:]] - sums[stops[:-1]]) * inverse[stops[:-1]])


class Part:
    """The word sequences of one part of the corpus, in the order of their fingerprints."""

    def __init__(self, table: pa.Table, most_words: int):
        numbers = defaultdict(itertools.count().__next__)
        numbers[b"."]  # gets 0
        table = table.sort_by("lang")
        self.langs, words, langs = [], [], []
        for lang, text in zip(table.column("lang").to_pylist(), table.column("text").to_pylist(), strict=True):
            own = text.encode().translate(READ).replace(b".", b" . ").split()
            own.append(b".")
            if not self.langs or self.langs[-1] != lang:
                self.langs.append(lang)
            words.append(np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)))
            langs.append(np.full(len(own), len(self.langs) - 1, np.int32))
        self.names = list(numbers)
        self.words, self.lang = np.concatenate(words), np.concatenate(langs)
        self.word_counts = np.bincount(self.lang[self.words > 0], minlength=len(self.langs))

        sums, inverse = prefix_polynomial(word_hashes(self.names)[self.words], WORD_BASE)
        seeds = word_hashes([lang.encode() for lang in self.langs])[self.lang]
        hashes, starts, sizes, inside = [], [], [], np.ones(len(self.words), bool)
        for size in range(1, most_words + 1):
            inside = inside[: len(self.words) - size + 1] & (self.words[size - 1 :] > 0)
            start = np.flatnonzero(inside)
            hashes.append(mix((sums[start + size] - sums[start]) * inverse[start] + seeds[start] * np.uint64(2 * size + 1)))
            starts.append(start.astype(np.int32))
            sizes.append(np.full(len(start), size, np.int8))
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.start, self.size = hashes[order], np.concatenate(starts)[order], np.concatenate(sizes)[order]
        self.first = np.flatnonzero(np.concatenate([[True], self.hashes[1:] != self.hashes[:-1]])[: len(order)])
        self.counts = np.diff(self.first, append=len(order))

    def buckets(self, buckets: int) -> np.ndarray:
        """Where the fingerprints of each bucket begin, and where the last ends; buckets are equal ranges."""
        edges = [(number << 64) // buckets for number in range(buckets)]
        return np.append(np.searchsorted(self.hashes[self.first], np.array(edges, np.uint64)), len(self.first))

    def phrases(self, chosen: np.ndarray) -> Iterator[dict]:
        """The rows of ``phrase_table``."""
        yield from self.phrase_table(chosen).to_pylist()

    def phrase_table(self, chosen: np.ndarray) -> pa.Table:
        """Texts and counts of the chosen fingerprints; a text comes more than once where fingerprints collide."""
        first, counts = self.first[chosen], self.counts[chosen]
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        like = np.repeat(first, counts)
        same = (self.size[at] == self.size[like]) & (self.lang[self.start[at]] == self.lang[self.start[like]])
        for word in range(int(self.size.max(initial=0))):
            place, other = (np.minimum(self.start[one] + word, len(self.words) - 1) for one in (at, like))
            same &= (self.words[place] == self.words[other]) | (self.size[like] <= word)
        sure = np.add.reduceat(same, np.cumsum(counts) - counts, dtype=np.int64) if len(counts) else counts
        rows = np.concatenate([first, at[~same]])
        counts = np.concatenate([sure, np.ones(len(rows) - len(first), np.int64)])
        names, langs, found = pa.array(self.names, pa.binary()).cast(pa.string()), pa.array(self.langs, pa.string()), []
        for size in np.unique(self.size[rows]).tolist():
            alike = self.size[rows] == size
            start = self.start[rows[alike]]
            words = [names.take(pa.array(self.words[start + word])) for word in range(size)]
            found.append(pa.Table.from_arrays([
                langs.take(pa.array(self.lang[start])), pa.array(np.full(len(start), size, np.int32)),
                pc.binary_join_element_wise(*words, " "), pa.array(counts[alike])], schema=COUNTED))
        return pa.concat_tables([COUNTED.empty_table(), *found])


SENT = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
REPLY = pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("frequent", pa.binary())])
COUNTED = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def send(key: tuple, table: pa.Table, most_words: int, min_count: int, buckets: int) -> pa.Table:
    """The fingerprints of a part by bucket: their upper half within the bucket, and counts up to ``min_count``."""
    part = Part(table, most_words)
    hashes = part.hashes[part.first]
    # Ranges share their upper bits, so those are multiplied away.
    short = (hashes * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    counts = np.minimum(part.counts, min_count).astype(np.uint32 if min_count > 255 else np.uint8)
    rows = [
        {"bucket": bucket, "part": key[0].as_py(), "hashes": short[low:high].tobytes(), "counts": counts[low:high].tobytes()}
        for bucket, (low, high) in enumerate(itertools.pairwise(part.buckets(buckets).tolist()))
        if low < high
    ]
    return pa.Table.from_pylist(rows, SENT)


def add_up(table: pa.Table, min_count: int) -> pa.Table:
    """For each part, which of the fingerprints that it sent to a bucket are frequent in all parts together."""
    lists = [np.frombuffer(one, np.uint32) for one in table.column("hashes").to_pylist()]
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32 if min_count > 255 else np.uint8)
    hashes = np.concatenate(lists)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    totals = np.add.reduceat(counts[order], first, dtype=np.int64)
    frequent = np.empty(len(hashes), bool)
    frequent[order] = np.repeat(totals >= min_count, np.diff(first, append=len(hashes)))
    stops = np.cumsum([0, *map(len, lists)])
    packed = [np.packbits(frequent[low:high]).tobytes() for low, high in itertools.pairwise(stops)]
    return pa.Table.from_arrays([table.column("part"), table.column("bucket"), pa.array(packed, pa.binary())], schema=REPLY)


def look_up(table: pa.Table, replies: pa.Table, most_words: int, buckets: int) -> pa.Table:
    """The texts behind the frequent fingerprints of a part, and its words by language as the phrase of no words."""
    if not table.num_rows:
        return COUNTED.empty_table()
    part = Part(table, most_words)
    edges, chosen = part.buckets(buckets), np.zeros(len(part.first), bool)
    for bucket, frequent in zip(replies.column("bucket").to_pylist(), replies.column("frequent").to_pylist(), strict=True):
        low, high = edges[bucket], edges[bucket + 1]
        chosen[low:high] = np.unpackbits(np.frombuffer(frequent, np.uint8), count=high - low)
    rows = [{"lang": lang, "size": 0, "phrase": "", "n": n} for lang, n in zip(part.langs, part.word_counts.tolist(), strict=True)]
    return pa.concat_tables([pa.Table.from_pylist(rows, COUNTED), part.phrase_table(np.flatnonzero(chosen))])


def count_phrases(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = MOST_WORDS,
    min_count: int = MIN_COUNT,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Every sequence of up to ``most_words`` words with at least ``min_count`` occurrences in a language.

    Columns: ``lang``, ``size`` (words), ``phrase`` and ``n``. The phrase of no words has the number of all words.
    """
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = total // part_chars + 1
    buckets = parts // PARTS_A_BUCKET + 1
    rows = df.select(
        F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("part"),
    )
    dealt = rows.repartition("part")
    sent = dealt.groupBy("part").applyInArrow(
        lambda key, table: send(key, table, most_words, min_count, buckets), "bucket bigint, part bigint, hashes binary, counts binary"
    )
    replies = sent.groupBy("bucket").applyInArrow(lambda table: add_up(table, min_count), "part bigint, bucket bigint, frequent binary")
    counted = dealt.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        lambda table, found: look_up(table, found, most_words, buckets), "lang string, size int, phrase string, n bigint"
    )
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Add ``a``, ``l``, ``r`` and ``score`` to the phrases of two or more words in ``count_phrases``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that explains it best: the one with the lowest
    a * a / (l * r), given in whole millionths. Of equal cuts, the first counts.
    """
    part = lambda side: counts.where("size > 0").select(F.col("lang"), F.col("phrase").alias(side), F.col("n").alias(side[0]))
    cuts = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "size", "phrase", F.col("n").alias("a"), "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"),
    )
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    joined = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    scored = joined.withColumn("above", 1_000_000 * exact("a") * exact("a")).withColumn("below", exact("l") * exact("r"))
    best = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("best")
    return scored.groupBy("lang", "size", "phrase", "a").agg(best).select("lang", "size", "phrase", "a", "best.l", "best.r", "best.score")


def drop_parts(phrases: DataFrame, percent: int = 50) -> DataFrame:
    """Drop phrases that are part of a longer phrase with at least ``percent`` of their occurrences."""
    spans = F.expr(
        "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, w), ' '))))"
    )
    longer = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    cover = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_cover"))
    covered = (100 * F.col("_cover")) >= percent * F.col("a")
    return phrases.join(cover, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("_cover")


def first_of_each_language(phrases: DataFrame, most: int) -> DataFrame:
    """Number the phrases of each language from the best on, and keep the first ``most``.

    Slices of a language choose their own first ones, so no task orders all phrases of a language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_slice = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order))
    chosen = phrases.withColumn("rank", in_slice).where(F.col("rank") <= most)
    return chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def phrases_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, with their counts and the number of its words."""
    counts = stage(count_phrases(df, id_col, text_col, lang_col), scratch_dir(df.sparkSession, "phrases"))
    words = counts.where("size = 0").select("lang", "n")
    best = first_of_each_language(drop_parts(score_phrases(counts)), most)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
