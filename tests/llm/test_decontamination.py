import hashlib
import random
import re

import pytest

from caremart.llm import decontamination
from tests.llm.tables import ODD_TEXTS, by_id, documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Tries every window of every item at every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(13, len(item))
        for start in range(len(item) - size + 1) if size else ():
            for place in range(len(own) - size + 1):
                if own[place : place + size] == item[start : start + size]:
                    hit |= set(range(place, place + size))
                    found.add(item_id)
    return len(own), len(hit), sorted(map(str, found - {None}))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_brute_force(spark, block_bytes):
    draw = random.Random(11)
    sentence = lambda n: " ".join(draw.choices(["aa", "Bb", "cc,", "dé", "e1"], k=n))
    items = [(n, sentence(draw.choice([1, 3, 6, 13, 14, 25]) if n else 20)) for n in range(8)]
    items += [(3, items[0][1]), (None, sentence(13)), (20, None), (21, ""), (22, "...")]
    texts = [" ".join([sentence(draw.randrange(9)), items[draw.randrange(8)][1].upper(), sentence(5)]) for _ in range(40)] + ODD_TEXTS[:8]
    texts += [sentence(3), items[0][1][:-3]]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = by_id(decontamination.find_contamination(documents(spark, texts), table, block_bytes=block_bytes))
    for number, text in enumerate(texts):
        n_words, n_hit, ids = expected(text, items)
        row = rows[number]
        assert (row.n_words, row.n_hit, row.item_ids) == (n_words, n_hit, ids), text


def test_report_and_filter(spark):
    item = " ".join(f"w{n}" for n in range(13))
    clean = " ".join(f"v{n}" for n in range(300))
    df = documents(spark, [item + " end", f"{clean} {item}", clean, None])
    items = spark.createDataFrame([(7, item), (10, item)], "item_id int, text string")
    rows = by_id(decontamination.contamination_report(df, items))
    assert [rows[n].contaminated for n in range(4)] == [True, False, False, False]
    assert rows[1].n_hit == 13
    assert rows[0].items_sha256 == hashlib.sha256(b"10,7").hexdigest()
    kept = decontamination.drop_contaminated(df, items)
    assert kept.columns == df.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3]


def test_no_items(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    rows = by_id(decontamination.contamination_report(documents(spark, ["a b", None]), items))
    assert (rows[0].n_words, rows[0].n_hit, rows[0].contaminated) == (2, 0, False)
    assert rows[1].n_words == 0


def test_no_documents(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert decontamination.contamination_report(documents(spark, []), items).count() == 0
