import random
import re

from caremart.llm import quality_rules
from tests.llm.tables import ODD_TEXTS, by_id, documents


def expected(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(own[n : n + 3]) for n in range(len(own) - 2)]
    seen = {}
    for triple in triples:
        seen[triple] = seen.get(triple, 0) + 1
    repeated = {n + k for n, triple in enumerate(triples) if seen[triple] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(own) < 50 or 100 * len(repeated) > 50 * len(own),
    )


def test_measures_equal_brute_force(spark):
    draw = random.Random(2)
    parts = ["aa", "b", "é", "#", "|", " ", " ", "\n", "\t", " ", "日本", "\r\n", "x."]
    texts = ["".join(draw.choices(parts, k=draw.randrange(250))) for _ in range(300)] + ODD_TEXTS
    rows = by_id(quality_rules.quality_report(documents(spark, texts)))
    for number, text in enumerate(texts):
        assert tuple(rows[number])[1:7] == expected(text), text
        assert not (rows[number].kept and rows[number].base_failed)


def prose(lines):
    """Lines of distinct made-up sentences."""
    return "\n".join(" ".join(f"word{n}x{k}" for k in range(9)) + "." for n in range(lines))


def test_failing_lines_go_and_poor_documents_are_rejected(spark):
    menu = "Home | News | Sport | Contact | About"
    texts = [
        prose(10) + "\n" + menu + "\nAll rights reserved.",
        "\n".join(f"item{n} | part{n} | thing{n} | piece{n} | other{n}" for n in range(20)),
        prose(10),
        " ".join(f"w{n}&&&" for n in range(80)),
        None,
    ]
    df = documents(spark, texts)
    rows = by_id(quality_rules.clean_texts(df))
    assert set(rows) == {0, 2}
    assert rows[0].text == rows[2].text == prose(10)
    assert quality_rules.clean_texts(df).columns == df.columns


def test_empty_table(spark):
    assert quality_rules.quality_report(documents(spark, [])).count() == 0
    assert quality_rules.clean_texts(documents(spark, [])).count() == 0
