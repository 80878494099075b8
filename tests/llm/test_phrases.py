import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from caremart.llm import phrases
from tests.llm.tables import ODD_TEXTS


def all_counts(rows):
    """Counts of all sequences of one to three words by language, and the words of each language."""
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[n : n + size]) for n in range(len(own) - size + 1))
    return counts, words


def expected(rows, most):
    found = []
    counts, words = all_counts(rows)
    for lang, f in counts.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 10}
        scored = []
        for phrase, a in candidates.items():
            inside = [b for other, b in candidates.items() if len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, _, left, right = min(
                (10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, text.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def corpus():
    draw = random.Random(8)
    common = ["a", "A", "b", "c", "New", "york", "é", "日本", "b\x00", "\x1cx", " "]
    rows = []
    for _ in range(400):
        words = draw.choices(common, k=draw.randrange(60))
        text = "".join(word + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " new york city "]) for word in words)
        rows.append((len(rows), text, draw.choice(["en", "en", "en", "de", None, "und"])))
    rows += [(len(rows) + n, text, "odd") for n, text in enumerate(ODD_TEXTS)]
    return rows + rows[:30]


@pytest.mark.parametrize("most", [5, 2000])
def test_phrases_equal_brute_force(spark, most):
    rows = corpus()
    df = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id bigint, text string, lang string, n string")
    assert sorted(tuple(row) for row in phrases.phrases_report(df, most=most).collect()) == expected(rows, most)


def test_colliding_fingerprints_change_nothing(monkeypatch):
    rows = [row for row in corpus() if row[2] == "en"]
    table = pa.table({"lang": ["en"] * len(rows), "text": [row[1] for row in rows]})
    monkeypatch.setattr(phrases, "mix", lambda hashes: hashes % 50)
    part = phrases.Part(table, 3)
    found = Counter()
    for row in part.phrases(range(len(part.first))):
        found[tuple(row["phrase"].split(" "))] += row["n"]
    assert len(part.first) == 50
    assert found == all_counts(rows)[0]["en"]


def test_many_parts_give_the_same_counts(spark):
    df = spark.createDataFrame(corpus(), "doc_id bigint, text string, lang string")
    few, many = (sorted(map(tuple, phrases.count_phrases(df, part_chars=chars).collect())) for chars in (1 << 30, 2000))
    assert few == many


def test_empty_tables_give_no_phrases(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert phrases.phrases_report(df).count() == 0
    assert phrases.phrases_report(spark.createDataFrame([(None, None, None)], df.schema)).count() == 0
