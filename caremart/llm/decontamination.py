"""Find passages of evaluation items inside documents.

A window is 13 consecutive words of an item, or the whole item if it is shorter. A document word
is hit if it lies inside any occurrence of a window. Words are runs of ASCII digits, letters
(case ignored) and all characters beyond ASCII.

The search is a prefix-filtered containment join:

1. Windows are taken as sets of 5-word shingles (one shorter shingle for shorter windows). How often
   each shingle occurs is counted over all documents.
2. As a document must contain a window whole, one shingle is a sufficient prefix: the rarest.
   Only these shingles are looked up in the documents.
3. A hit gives the place where the window would start. Places outside the document are dropped
   (length and position bound), and the words of the rest are compared with the window.

Items are a stated query set. They are taken in blocks of bounded size, and each block is broadcast
to all tasks, so any number of items works and no task holds more than one block. The documents are
never shuffled with their texts.

Null and empty documents have no words and no hits; null and empty items have no windows. Items that
share an id count as one; windows of items without an id mark words but are not listed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caremart.llm.texts import free_name, hex_digest
from caremart.session import scratch_dir, stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 16 << 20  # of item text in one broadcast block

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items as lists of (id, text), each of at most ``block_bytes`` of text or a single item; at least one list."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull())
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def windows_of(block: list[tuple]) -> dict[tuple, set]:
    """Each window of a block (a tuple of words) with the ids of the items that have it."""
    windows = defaultdict(set)
    for item_id, text in block:
        words = words_of(text)
        size = min(WINDOW_WORDS, len(words))
        for start in range(len(words) - size + 1) if size else ():
            windows[tuple(words[start : start + size])].add(item_id)
    return windows


def shingles_of(window: tuple) -> list[tuple]:
    size = min(SHINGLE_WORDS, len(window))
    return [window[start : start + size] for start in range(len(window) - size + 1)]


def shingles_in(words: list[bytes], sizes: list[int]) -> Iterator[tuple[int, tuple]]:
    """All (start, shingle) of a document for the shingle sizes that windows use."""
    for size in sizes:
        yield from enumerate(zip(*(words[offset:] for offset in range(size)), strict=False))


def shingle_counts(documents: DataFrame, text_col: str, shingles: set[tuple]) -> dict[tuple, int]:
    """How often each of the given shingles occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast({shingle: n for n, shingle in enumerate(shingles)})
    sizes = sorted({len(shingle) for shingle in shingles})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        counts = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, shingle in shingles_in(words_of(text or ""), sizes):
                    if shingle in numbers:
                        counts[numbers[shingle]] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["number", "n"])

    counted = documents.select(text_col).mapInArrow(count, "number bigint, n bigint")
    totals = {row.number: row.n for row in counted.groupBy("number").agg(F.sum("n").alias("n")).toLocalIterator()}
    return {shingle: totals.get(n, 0) for shingle, n in shared.value.items()}


class Index:
    """The windows of one block of items, found by their rarest shingle."""

    def __init__(self, windows: dict[tuple, set], counts: dict[tuple, int]):
        self.windows = {window: sorted(ids - {None}) for window, ids in windows.items()}
        self.places = defaultdict(set)  # prefix shingle: (words before it in the window, window length)
        for window in windows:
            rarest = min(shingles_of(window), key=lambda shingle: (counts[shingle], shingle))
            self.places[rarest].add((shingles_of(window).index(rarest), len(window)))
        self.places = dict(self.places)
        self.sizes = sorted({len(shingle) for shingle in self.places})

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The (start, stop) of each window found, by start, and the ids of its items."""
        found, spans = set(), []
        for at, shingle in shingles_in(words, self.sizes):
            for before, size in self.places.get(shingle, ()):
                start = at - before
                if start < 0 or start + size > len(words):
                    continue
                window = tuple(words[start : start + size])
                if window in self.windows:
                    found.add(window)
                    spans.append((start, start + size))
        return sorted(spans), {item_id for window in found for item_id in self.windows[window]}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans by start, with overlapping and touching ones joined."""
    out = []
    for start, stop in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


RESULT = "struct<n_words:bigint,n_hit:bigint,hits:array<struct<start:bigint,stop:bigint>>,item_ids:array<string>>"
ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("item_ids", pa.list_(pa.string())),
])


def matcher(shared: Broadcast):
    """A column function of (text, result of earlier blocks) that adds what this block finds."""

    @arrow_udf(RESULT)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist(), strict=True):
            words = words_of(text or "")
            spans, ids = shared.value.find(words)
            if before:
                spans = sorted(spans + [(hit["start"], hit["stop"]) for hit in before["hits"]])
                ids |= set(before["item_ids"])
            hits = merged(spans)
            rows.append({
                "n_words": len(words),
                "n_hit": sum(stop - start for start, stop in hits),
                "hits": [{"start": start, "stop": stop} for start, stop in hits],
                "item_ids": sorted(ids),
            })
        return pa.array(rows, ARROW_RESULT)

    return match


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits`` (word spans) and ``item_ids`` (of the items found) to documents."""
    spark = documents.sparkSession
    result = free_name(documents, "_contamination")
    marked = documents.withColumn(result, F.lit(None).cast(RESULT))
    for number, block in enumerate(item_blocks(items, item_id_col, item_text_col, block_bytes)):
        if number:  # one block per job, so that no worker holds two
            marked = stage(marked, scratch_dir(spark, "contamination"))
        windows = windows_of(block)
        counts = shingle_counts(documents, text_col, {s for window in windows for s in shingles_of(window)})
        match = matcher(spark.sparkContext.broadcast(Index(windows, counts)))
        marked = marked.withColumn(result, match(F.col(text_col), F.col(result)))
    return marked.withColumns({
        name: F.col(f"{result}.{name}") for name in ("n_words", "n_hit", "hits", "item_ids")
    }).drop(result)


def is_contaminated(min_hit_percent: int = MIN_HIT_PERCENT) -> Column:
    """Whether hit words make up at least the given share of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_hit_percent * F.col("n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    own = {name: free_name(documents, f"_own_{number}") for number, name in enumerate(documents.columns)}
    renamed = documents.withColumnsRenamed(own)
    clean = find_contamination(renamed, items, text_col=own["text"]).where(~is_contaminated())
    return clean.select(*(F.col(column).alias(name) for name, column in own.items()))


def contamination_report(documents: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: words, hit words, items found with a digest of their ids, and the verdict."""
    return find_contamination(documents.select(id_col, "text"), items).select(
        id_col,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        hex_digest(F.col("item_ids")).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
