"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Bit i is set if it is set in over half of the XXH64 hashes (seed 42) of the
text's word shingles, repeats included. Words are separated by ASCII white space and A-Z is lowered;
a text shorter than a shingle counts as one shingle, and a text without words has fingerprint 0.
Documents whose fingerprints differ in at most ``radius`` bits are linked, and links chain.

How all links are found without comparing all pairs:

1. Equal fingerprints become one row, with their smallest document id.
2. Fingerprints are cut into ``radius + 2`` segments. Two that link agree in at least two of them, so they
   meet under some pair of segments; every pair of segments is a table of buckets.
3. Inside a bucket, fingerprints are ordered by population count and cut into tiles. Tiles are compared
   with exclusive-or and bit counts; pairs of tiles whose population counts are further apart than the
   radius are skipped, as they cannot hold a link.
4. Each bucket returns a spanning forest of its links, not all pairs, and connected components join them.

Null texts count as empty. Rows that share a document id count as one document in components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.components import connected_components
from caremart.llm.texts import free_name, per_text
from caremart.session import scratch_dir, stage

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BITS = 64
TILE = 1024


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, int)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    return per_text(lambda value: fingerprint(value, shingle_words), pa.int64())(text)


def segment_masks(radius: int) -> list[int]:
    """For every pair of segments, the bits that they cover, as a signed 64-bit integer."""
    edges = [BITS * n // (radius + 2) for n in range(radius + 3)]
    segments = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    masks = [a | b for a, b in itertools.combinations(segments, 2)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def bucket_forest(prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect all fingerprints of a bucket that chain within the radius.

    ``prints`` are in the order of their population counts.
    """
    root = np.arange(len(prints))
    counts = np.bitwise_count(prints)
    starts = range(0, len(prints), TILE)
    for left in starts:
        a = slice(left, left + TILE)
        for right in range(left, len(prints), TILE):
            if int(counts[right]) - int(counts[a][-1]) > radius:
                break  # all later tiles have larger population counts still
            b = slice(right, right + TILE)
            near = np.bitwise_count(prints[a, None] ^ prints[None, b]) <= radius
            i, j = np.nonzero(near)
            i, j = i + left, j + right
            while (apart := root[i] != root[j]).any():
                i, j = i[apart], j[apart]
                np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
                while not np.array_equal(root, root[root]):
                    root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return nodes[linked], nodes[root[linked]]


def links_in_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each bucket; rows arrive in the order of (mask, bucket, population count)."""

    def links(run: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, buckets, prints, nodes = (
            np.concatenate([batch.column(n).to_numpy() for batch in run]) for n in range(4)
        )
        new = np.flatnonzero((np.diff(keys) != 0) | (np.diff(buckets) != 0)) + 1
        edges = np.concatenate([[0], new, [len(keys)]])
        sizes = np.diff(edges)
        found = [
            bucket_forest(prints[start : start + size].view("u8"), nodes[start : start + size], radius)
            for start, size in zip(edges[:-1][sizes > 1], sizes[sizes > 1], strict=True)
        ]
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found, strict=True) if found else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def bucket(batch: pa.RecordBatch, row: int) -> tuple:
        return batch.column(0)[row].as_py(), batch.column(1)[row].as_py()

    held: list[pa.RecordBatch] = []  # from the start of the first unfinished bucket
    for batch in batches:
        if not batch.num_rows:
            continue
        last = bucket(batch, batch.num_rows - 1)
        if held and bucket(held[-1], held[-1].num_rows - 1) == last:
            held.append(batch)
            continue
        same = (batch.column(0).to_numpy() == last[0]) & (batch.column(1).to_numpy() == last[1])
        start = int(np.argmax(same))
        yield links([*held, batch.slice(0, start)])
        held = [batch.slice(start)]
    if held:
        yield links(held)


def near_duplicate_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints; ``prints`` has ``fingerprint`` and ``node``."""
    masks = F.explode(F.array(*(F.lit(mask) for mask in segment_masks(radius))))
    buckets = prints.select(masks.alias("mask"), "fingerprint", "node").select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint", "node"
    )
    ordered = buckets.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", F.bit_count("fingerprint"))
    return ordered.mapInArrow(lambda batches: links_in_buckets(batches, radius), "a bigint, b bigint")


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` (signed) and ``component_id``, the smallest linked id."""
    spark = df.sparkSession
    own = df.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint"))
    own = stage(own, scratch_dir(spark, "fingerprints"))
    distinct = stage(own.groupBy("fingerprint").agg(F.min("id").alias("node")), scratch_dir(spark, "fingerprints"))
    links = near_duplicate_links(distinct.where("node IS NOT NULL"), radius)
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint in hexadecimal digits and its group."""
    groups = near_duplicate_groups(df, id_col, text_col)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(id_col, digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Rows that share this id are one document given several times, and all stay.
    """
    groups = near_duplicate_groups(df, id_col, text_col)
    key = free_name(df, "_later_copy")
    later = groups.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias(key)).distinct()
    return df.join(later, df[id_col] == later[key], "left_anti")
