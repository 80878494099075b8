import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from caremart.llm import repeats
from tests.llm.tables import ODD_TEXTS, by_id, documents


def expected(texts):
    """Looks up every 50-byte string among those of all earlier documents."""
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        own = [raw[n : n + 50] for n in range(len(raw) - 49)]
        removed = bytearray(len(raw))
        for start, one in enumerate(own):
            if one in seen:
                removed[start : start + 50] = b"\1" * 50
        seen |= set(own)
        kept = bytes(byte for byte, gone in zip(raw, removed, strict=True) if not gone)
        spans = sum(1 for n, gone in enumerate(removed) if gone and not (n and removed[n - 1]))
        out.append((len(raw), sum(removed), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("part_bytes", "common"), [(3000, 64), (3000, 1), (8 << 20, 64)])
def test_equals_brute_force(spark, part_bytes, common):
    draw = random.Random(part_bytes)
    word = lambda: "".join(draw.choices("abé ", k=4))
    passages = ["".join(word() for _ in range(n)) for n in (11, 12, 13, 14, 20, 60, 100)]
    texts = []
    for _ in range(120):
        parts = [draw.choice(passages)[draw.randrange(5) :] if draw.random() < 0.5 else word() * draw.randrange(9) for _ in range(6)]
        texts.append("".join(parts))
    texts += [*ODD_TEXTS, "a" * 49, "b" * 50, "b" * 50, "a" * 50, "a" * 120, texts[3], "x y " * 30, "q" * 51]
    df = documents(spark, texts).repartition(5)
    report = repeats.remove_repeats(df, part_bytes=part_bytes, common=common)
    rows = by_id(report)
    found = [
        (row.n_bytes, sum(one.stop - one.start for one in row.removed), len(row.removed), hashlib.sha256(row.kept).hexdigest())
        for _, row in sorted(rows.items())
    ]
    assert found == expected(texts)


def test_strings_across_chunks(monkeypatch):
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    owner = np.repeat([0, 1], 2500)
    whole = {
        int(start): int(one)
        for hashes, first, last, _ in repeats.anchor_runs(data, owner)
        for one, low, high in zip(hashes, first, last, strict=True)
        for start in range(low, high + 1)
    }
    monkeypatch.setattr(repeats, "CHUNK", 512)
    cut = {
        int(start): int(one)
        for hashes, first, last, _ in repeats.anchor_runs(data, owner)
        for one, low, high in zip(hashes, first, last, strict=True)
        for start in range(low, high + 1)
    }
    assert whole == cut
    assert sorted(whole) == [*range(2451), *range(2500, 4951)]


def test_empty_table_and_missing_ids(spark):
    assert repeats.repeats_report(documents(spark, [])).count() == 0
    df = spark.createDataFrame([(None, "c" * 60), (4, "c" * 60), (None, "c" * 60)], "doc_id bigint, text string")
    removed = sorted((row.doc_id or 0, row.n_removed) for row in repeats.repeats_report(df).collect())
    assert removed == [(0, 60), (0, 60), (4, 0)]


def largest_bucket(texts, parts, common):
    """Bytes of the largest bucket when texts are dealt into as many parts as buckets."""
    tables = [pa.table({"id": range(n, len(texts), parts), "text": texts[n::parts]}) for n in range(parts)]
    key = lambda n: (pa.scalar(n),)
    by = lambda table, name: {one: table.filter(pc.field(name) == one) for one in table.column(name).unique().to_pylist()}
    anchors = by(pa.concat_tables(repeats.part_anchors(key(n), table, parts) for n, table in enumerate(tables)), "bucket")
    shared = by(pa.concat_tables(repeats.shared_anchors(table, common) for table in anchors.values()), "part")
    sizes = Counter()
    for n, table in enumerate(tables):
        for row in repeats.part_stretches(key(n), table, shared[n], parts).to_pylist():
            sizes[row["bucket"]] += len(row["bytes"])
    return max(sizes.values())


def test_a_phrase_of_all_documents_is_spread_over_the_buckets():
    draw = random.Random(3)
    letters = lambda size: "".join(draw.choices("abcdefghij", k=size))
    phrase = letters(32)
    texts = [letters(60) + phrase + letters(60) for _ in range(1600)]
    held, spread = ([largest_bucket(texts, parts, common) for parts in (32, 128)] for common in (10_000, 8))
    assert held[1] > 0.9 * held[0]  # more buckets do not help
    assert spread[1] < 0.5 * spread[0]


def test_nearest_smaller_values():
    draw = np.random.default_rng(2)
    group = np.sort(draw.integers(0, 40, 600))
    values = draw.integers(0, 5, 600)
    found = repeats.nearest_smaller(values, group)
    assert found.tolist() == [bool((values[:n][group[:n] == group[n]] < values[n]).any()) for n in range(600)]
