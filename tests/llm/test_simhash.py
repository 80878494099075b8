import itertools
import random
import re

import numpy as np
import xxhash

from caremart.llm import components, simhash
from tests.llm.tables import ODD_TEXTS, by_id, documents


def expected_print(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[n : n + 3]) for n in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def groups_by_hand(prints, radius=2):
    """Merges groups over all pairs until nothing changes; keys and results are ids."""
    group = {one: one for one in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_report_equals_brute_force(spark):
    draw = random.Random(4)
    base = [draw.choices([f"w{n}" for n in range(400)], k=120) for _ in range(12)]
    texts = []
    for _ in range(150):
        own = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            own[draw.randrange(len(own))] = "new"
        texts.append(" ".join(own))
    texts += [*ODD_TEXTS, texts[0], None, "One two", "one\ttwo"]
    rows = by_id(simhash.near_duplicate_report(documents(spark, texts, first_id=5)))
    prints = {n + 5: expected_print(text) for n, text in enumerate(texts)}
    assert {n: row.fingerprint for n, row in rows.items()} == {n: f"{one:016x}" for n, one in prints.items()}
    groups = groups_by_hand(prints)
    assert {n: row.component_id for n, row in rows.items()} == groups
    assert 20 < len(set(groups.values())) < len(texts) - 20
    kept = simhash.drop_near_duplicates(documents(spark, texts, first_id=5))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(groups.values()))


def test_links_connect_dense_and_chained_fingerprints(spark):
    draw = random.Random(9)
    prints = {draw.getrandbits(64) for _ in range(50)}
    for _ in range(2500):  # over two tiles of one bucket
        prints.add(0xFFFF_0000_FFFF_0000 | draw.getrandbits(12))
    for one in list(prints)[:40]:
        for _ in range(6):
            one ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(one)
    prints = sorted(prints)
    signed = np.array(prints, "u8").view("i8").tolist()
    links = simhash.near_duplicate_links(spark.createDataFrame(list(enumerate(signed)), "node bigint, fingerprint bigint"))
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    values, group = np.array(prints, "u8"), np.arange(len(prints))
    while True:
        least = np.array([group[np.bitwise_count(values ^ one) <= 2].min() for one in values])
        if (least == group).all():
            break
        group = least
    assert [found.get(n, n) for n in range(len(prints))] == group.tolist()


def test_components_of_paths_stars_and_loops(spark):
    path = [(n, n + 1) for n in range(100, 160)]
    links = [*path, (1, 1), (7, 5), (5, 7), (5, 6), *((900, n) for n in range(901, 950)), (949, 950)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {n: 100 for n in range(101, 161)} | {6: 5, 7: 5} | {n: 900 for n in range(901, 951)}
    assert {row.node: row.component for row in found} == expected


def test_empty_table(spark):
    assert simhash.near_duplicate_report(documents(spark, [])).count() == 0
