"""Remove passages that already stand in an earlier document.

A byte of a text (as UTF-8) is removed if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Overlaps count, repeats inside one document do not, and all strings are judged on the
input, so the first copy of every passage stays whole.

A suffix array finds such strings: in the order of suffixes, the longest match of a place with a smaller document
(its longest previous factor) is with the nearest smaller document before it or after it. The place is removed if
that match has 50 bytes. One array over a whole corpus fits no machine, so it is built in independent buckets:

1. Every 50-byte string picks one of its 20-byte substrings as its anchor: the one with the smallest hash.
   Equal strings pick equal anchors, and neighbouring strings mostly share theirs. Documents are dealt into
   parts of bounded size, and each part sends the short hashes of its anchors, once each, to buckets.
2. Buckets tell each part which of its anchors also occur elsewhere. Most text ends here.
3. For the remaining anchors, parts send the bytes around them to buckets. Of equal stretches in a part, only
   the one of the smallest document is sent, as it settles the others. A phrase that many parts have in different
   surroundings would fill one bucket. So its 50-byte strings are dealt by where the anchor lies in them, eight
   neighbouring places at a time, and sent by the hash of the 43 bytes that such neighbours share.
4. Each bucket builds the suffix array of its stretches and returns what earlier documents hold.

Ids are integers. Null texts count as empty, rows without an id come after all others, and rows that share an
id do not count as earlier than each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_BYTES = 50
ANCHOR_BYTES = 20
PART_BYTES = 8 << 20
CHUNK = 1 << 20
# An anchor that parts report more often than this is too common for one bucket.
COMMON = 64
# Neighbouring strings around a common anchor that stay together.
TOGETHER = 8
NO_ID = np.iinfo(np.int64).max


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every place on, as unsigned integers in the order of their bytes."""
    return np.ndarray(max(0, len(data) - 7), ">u8", np.ascontiguousarray(data), strides=(1,)).astype("u8")


def anchor_runs(data: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring 50-byte strings with one anchor: its hash, the first and the last start, and its place.

    ``owner`` is the document of every byte; strings do not cross documents.
    """
    width, place_bits = MATCH_BYTES - ANCHOR_BYTES + 1, np.uint64((CHUNK << 1) - 1)
    for low in range(0, len(data) - MATCH_BYTES + 1, CHUNK):
        eight = eights(data[low : low + CHUNK + MATCH_BYTES - 1])
        count = len(eight) + 8 - ANCHOR_BYTES
        hashes = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
        hashes += eight[8 : 8 + count]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        hashes += eight[ANCHOR_BYTES - 8 : ANCHOR_BYTES - 8 + count]
        hashes *= np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(32)
        # The smallest hash within the width, the first of equals: places take the low bits.
        least = (hashes & ~place_bits) | np.arange(count, dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        starts = count - width + 1
        least = np.minimum(least[:starts], least[width - span : width - span + starts])
        place = (least & place_bits).astype(np.int64)
        own = owner[low : low + starts]
        whole = own == owner[low + MATCH_BYTES - 1 : low + MATCH_BYTES - 1 + starts]
        new = np.ones(starts + 1, bool)
        new[1:-1] = (place[1:] != place[:-1]) | (own[1:] != own[:-1]) | (whole[1:] != whole[:-1])
        first, last = np.flatnonzero(new[:-1] & whole), np.flatnonzero(new[1:] & whole)
        yield hashes[place[first]], first + low, last + low, place[first] + low


class Part:
    """The documents of one part in the order of their ids, as one array of bytes."""

    def __init__(self, table: pa.Table):
        table = table.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")])
        self.raw_ids = table.column("id").to_pylist()
        self.ids = np.array([NO_ID if one is None else one for one in self.raw_ids], np.int64)
        texts = [(text or "").encode() for text in table.column("text").to_pylist()]
        self.bytes = b"".join(texts)
        self.data = np.frombuffer(self.bytes, np.uint8)
        lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)), *anchor_runs(self.data, self.owner)]
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the rows that belong to it."""
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1)) if len(order) else [0]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        yield int(buckets[order[low]]), order[low:high]


def split_hash(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each anchor hash and the short hash that stands for it there."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32)


ANCHORS = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary())])
SHARED = ANCHORS.append(pa.field("common", pa.binary()))


def part_anchors(key: tuple, table: pa.Table, buckets: int) -> pa.Table:
    """The anchor hashes of a part by bucket: once each, or twice if several of its documents have it."""
    part = Part(table)
    hashes, first, *_ = part.runs()
    owner = part.ids[part.owner[first]]
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    same = hashes[1:] == hashes[:-1]
    keep = np.ones(len(hashes), bool)
    keep[1:] = ~same | (owner[1:] != owner[:-1])
    hashes = hashes[keep]
    keep = np.ones(len(hashes), bool)
    keep[2:] = hashes[2:] != hashes[:-2]
    bucket, short = split_hash(hashes[keep], buckets)
    rows = [{"bucket": one, "part": key[0].as_py(), "hashes": short[at].tobytes()} for one, at in by_bucket(bucket)]
    return pa.Table.from_pylist(rows, ANCHORS)


def shared_anchors(table: pa.Table, common: int) -> pa.Table:
    """For each part, the anchors of one bucket that more than one document has, and which of them are common."""
    lists = [np.frombuffer(one, np.uint32) for one in table.column("hashes").to_pylist()]
    hashes = np.concatenate(lists)
    order = np.argsort(hashes)
    first = np.flatnonzero(np.diff(hashes[order], prepend=-1))
    sizes = np.diff(first, append=len(hashes))
    reports = np.empty(len(hashes), np.int64)
    reports[order] = np.repeat(sizes, sizes)
    edges = np.cumsum([0, *map(len, lists)])
    found = [
        [np.unique(hashes[low:high][reports[low:high] > least]).tobytes() for low, high in itertools.pairwise(edges)]
        for least in (1, common)
    ]
    out = pa.Table.from_arrays([table.column("bucket"), table.column("part"), *(pa.array(one, pa.binary()) for one in found)], schema=SHARED)
    return out.filter(pa.array([bool(one) for one in found[0]]))


# A stretch of text around an anchor, and a span of a document; rows count within the part.
STRETCH = np.dtype([("id", "<i8"), ("anchor", "<u4"), ("row", "<i4"), ("start", "<i4"), ("length", "<i4")])
SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("stop", "<i4")])
STRETCHES = pa.schema([
    ("bucket", pa.int64()),
    ("part", pa.int64()),
    ("stretches", pa.binary()),
    ("bytes", pa.binary()),  # the stretches, end to end
    ("settled", pa.binary()),  # spans that an earlier document of the part has
])


def settle(ids: np.ndarray, edges: Iterator[tuple[int, int]], text: bytes) -> np.ndarray:
    """Which stretches of text a smaller document has as well, as a whole."""
    order = np.argsort(ids, kind="stable")
    edges, earliest = list(edges), {}
    settled = np.zeros(len(ids), bool)
    for n, one in zip(order.tolist(), ids[order].tolist(), strict=True):
        low, high = edges[n]
        settled[n] = earliest.setdefault(text[low:high], one) < one
    return settled


def spans_of(stretches: np.ndarray) -> np.ndarray:
    """Whole stretches as spans."""
    spans = np.empty(len(stretches), SPAN)
    spans["row"], spans["start"] = stretches["row"], stretches["start"]
    spans["stop"] = stretches["start"] + stretches["length"]
    return spans


def string_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes that start at the given places."""
    hashes = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return hashes
    eight = eights(data)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = (hashes ^ eight[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def split_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut by how far the anchor lies from the start of their strings: first and last start, hash of what they share."""
    cuts = []
    for least in range(0, MATCH_BYTES - ANCHOR_BYTES + 1, TOGETHER):
        shared = anchor - least  # the last start of such strings; each holds the bytes from here on
        low, high = np.maximum(first, shared - TOGETHER + 1), np.minimum(last, shared)
        here = low <= high
        cuts.append((low[here], high[here], string_hashes(data, shared[here], MATCH_BYTES - TOGETHER + 1)))
    return tuple(map(np.concatenate, zip(*cuts, strict=True)))


def stretches_of(part: Part, first: np.ndarray, stop: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of a part between given places, and which of them an earlier document settles."""
    stretches = np.empty(len(first), STRETCH)
    stretches["row"] = row = part.owner[first]
    stretches["id"], stretches["anchor"] = part.ids[row], short
    stretches["start"], stretches["length"] = first - part.starts[row], stop - first
    return stretches, settle(stretches["id"], zip(first.tolist(), stop.tolist(), strict=True), part.bytes)


def part_stretches(key: tuple, table: pa.Table, anchors: pa.Table, buckets: int) -> pa.Table:
    """The bytes around the shared anchors of a part, by bucket."""
    if not table.num_rows or not anchors.num_rows:
        return STRETCHES.empty_table()
    part = Part(table)
    hashes, first, last, anchor = part.runs()
    bucket, short = split_hash(hashes, buckets)
    places = short.astype(np.int64) + (bucket << 32)
    shared, common = (
        np.concatenate([
            np.frombuffer(hashes, np.uint32).astype(np.int64) + (one << 32)
            for one, hashes in zip(anchors.column("bucket").to_pylist(), anchors.column(name).to_pylist(), strict=True)
        ])
        for name in ("hashes", "common")
    )
    at = np.flatnonzero(np.isin(places, shared, kind="sort"))
    bucket, first, stop = bucket[at], first[at], last[at] + MATCH_BYTES
    stretches, settled = stretches_of(part, first, stop, short[at])

    cut = ~settled & np.isin(places[at], common, kind="sort")
    new_first, new_last, new_hashes = split_runs(part.data, first[cut], last[at][cut], anchor[at][cut])
    new_bucket, new_short = split_hash(new_hashes, buckets)
    new_stretches, new_settled = stretches_of(part, new_first, new_last + MATCH_BYTES, new_short)
    bucket, first, stop, stretches, settled = (
        np.concatenate([whole[~cut], new])
        for whole, new in (
            (bucket, new_bucket), (first, new_first), (stop, new_last + MATCH_BYTES), (stretches, new_stretches), (settled, new_settled)
        )
    )
    rows = []
    for one, at in by_bucket(bucket):
        sent = at[~settled[at]]
        rows.append({
            "bucket": one,
            "part": key[0].as_py(),
            "stretches": stretches[sent].tobytes(),
            "bytes": b"".join([part.bytes[low:high] for low, high in zip(first[sent], stop[sent], strict=True)]),
            "settled": spans_of(stretches[at[settled[at]]]).tobytes(),
        })
    return pa.Table.from_pylist(rows, STRETCHES)


def ranks(key: np.ndarray) -> np.ndarray:
    """Dense ranks of integers."""
    order = np.argsort(key)
    ordered = key[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[: len(order)])
    return out


def suffix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """Rank of the ``size`` bytes from each place on (8 or more), for all places that have so many."""
    rank, known = ranks(eights(data)), 8
    while known < size:
        step = min(known, size - known)  # equal starts leave the order to the bytes after them
        rank = ranks(rank[:-step] * len(rank) + rank[step:])
        known += step
    return rank


def nearest_smaller(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the nearest smaller value before each place, if any, belongs to the place's group.

    Groups are stretches of neighbours. Places that are not smaller are skipped with all that they have skipped.
    """
    before = np.arange(-1, len(values) - 1)
    left = np.arange(1, len(values))
    found = np.zeros(len(values), bool)
    while len(left):
        place = before[left]
        inside = (place >= 0) & (group[place] == group[left])
        left, place = left[inside], place[inside]
        smaller = values[place] < values[left]
        found[left[smaller]] = True
        left, place = left[~smaller], place[~smaller]
        before[left] = before[place]
    return found


def has_previous_factor(data: np.ndarray, document: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """For each place, whether its next 50 bytes also start at a place of a smaller document.

    ``whole`` marks the places whose next 50 bytes lie in one text; others neither have nor are matches.
    """
    rank = suffix_ranks(data, MATCH_BYTES)
    order = np.argsort(rank, kind="stable")
    # Suffixes of one rank share 50 bytes, so a smaller neighbour of that rank is a match of full length.
    document, rank = np.where(whole, document[: len(rank)], document.max(initial=0) + 1)[order], rank[order]
    found = np.zeros(len(rank), bool)
    found[order] = nearest_smaller(document, rank) | nearest_smaller(document[::-1], rank[::-1])[::-1]
    return found & whole


SPANS = pa.schema([("part", pa.int64()), ("spans", pa.binary())])


def matched_spans(stretches: np.ndarray, edges: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The spans of stretches that earlier documents have, and the stretch of each span."""
    data = np.frombuffer(b"".join([text[low:high] for low, high in edges]), np.uint8)
    length = stretches["length"].astype(np.int64)
    stretch = np.repeat(np.arange(len(stretches)), length)
    whole = stretch[: 1 - MATCH_BYTES] == stretch[MATCH_BYTES - 1 :]
    at = np.flatnonzero(has_previous_factor(data, ranks(stretches["id"])[stretch], whole))
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(stretch[at]) != 0)
    low, high = at[new[:-1]], at[new[1:]] + MATCH_BYTES
    which = stretch[low]
    shift = (stretches["start"] - (np.cumsum(length) - length))[which]
    spans = np.empty(len(low), SPAN)
    spans["row"], spans["start"], spans["stop"] = stretches["row"][which], low + shift, high + shift
    return spans, which


def earlier_spans(table: pa.Table) -> pa.Table:
    """What earlier documents hold of the stretches of one bucket, by part."""
    parts = table.column("part").to_pylist()
    lists = [np.frombuffer(one, STRETCH) for one in table.column("stretches").to_pylist()]
    stretches, text = np.concatenate(lists), b"".join(table.column("bytes").to_pylist())
    source = np.repeat(np.arange(len(parts)), list(map(len, lists)))
    stops = np.cumsum(stretches["length"], dtype=np.int64)
    edges = np.stack([stops - stretches["length"], stops], axis=1)
    settled = settle(stretches["id"], map(tuple, edges.tolist()), text)
    spans, owners = [spans_of(stretches[settled])], [source[settled]]
    # Equal strings have equal anchors: where an anchor is left with one stretch, there is nothing to match.
    left = np.flatnonzero(~settled)
    _, anchor, count = np.unique(stretches["anchor"][left], return_inverse=True, return_counts=True)
    left = left[count[anchor] > 1]
    if len(left):
        found, which = matched_spans(stretches[left], edges[left], text)
        spans.append(found)
        owners.append(source[left[which]])
    spans, owners = np.concatenate(spans), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    cuts = np.searchsorted(owners[order], np.arange(len(parts) + 1))
    rows = [
        {"part": part, "spans": done + spans[order[low:high]].tobytes()}
        for part, done, (low, high) in zip(parts, table.column("settled").to_pylist(), itertools.pairwise(cuts), strict=True)
    ]
    return pa.Table.from_pylist([row for row in rows if row["spans"]], SPANS)


def cut_part(table: pa.Table, found: pa.Table, schema: pa.Schema) -> pa.Table:
    """The documents of a part without the spans found."""
    part = Part(table)
    spans = np.frombuffer(b"".join(found.column("spans").to_pylist()), SPAN)
    change = np.zeros(len(part.data) + 1, np.int32)
    np.add.at(change, part.starts[spans["row"]] + spans["start"], 1)
    np.add.at(change, part.starts[spans["row"]] + spans["stop"], -1)
    removed = np.cumsum(change[:-1]) > 0
    rows = []
    for number, one in enumerate(part.raw_ids):
        low, high = part.starts[number], part.starts[number + 1]
        gone = removed[low:high]
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        spans = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
        rows.append({"id": one, "n_bytes": high - low, "removed": spans, "kept": part.data[low:high][~gone].tobytes()})
    return pa.Table.from_pylist(rows, schema)


CUT = pa.schema([
    ("id", pa.int64()),
    ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("kept", pa.binary()),
])


def remove_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES, common: int = COMMON
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the byte spans ``removed`` and the bytes ``kept``."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = total // part_bytes + 1
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).repartition("part")
    anchors = dealt.groupBy("part").applyInArrow(
        lambda key, table: part_anchors(key, table, parts), "bucket bigint, part bigint, hashes binary"
    )
    shared = anchors.groupBy("bucket").applyInArrow(
        lambda table: shared_anchors(table, common), "bucket bigint, part bigint, hashes binary, common binary"
    )
    stretches = dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        lambda key, table, found: part_stretches(key, table, found, parts),
        "bucket bigint, part bigint, stretches binary, bytes binary, settled binary",
    )
    spans = stretches.groupBy("bucket").applyInArrow(earlier_spans, "part bigint, spans binary")
    cut = dealt.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        lambda table, found: cut_part(table, found, CUT),
        "id bigint, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary",
    )
    return cut.withColumnRenamed("id", id_col)


def repeats_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: bytes, removed bytes, removed spans and a digest of the rest."""
    return remove_repeats(df, id_col, text_col).select(
        id_col,
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
