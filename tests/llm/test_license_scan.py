import random
import re

from caremart.llm import license_scan, license_templates
from tests.llm.tables import ODD_TEXTS, by_id, documents

FILLED = re.compile(r"<<var(?::\d+)?>>")


def test_every_template_accepts_its_own_wording():
    for label, templates in license_templates.TEMPLATES.items():
        for template in templates:
            full = FILLED.sub("any", template).replace("<<begin>>", "").replace("<<end>>", "")
            short = re.sub(r"<<begin>>.*?<<end>>", " ", FILLED.sub("", template), flags=re.DOTALL)
            for text in (full, short.upper()):
                assert label in license_scan.scan(f"Notice. {text} More words")["labels"], text


def test_mandatory_wording_must_match_exactly():
    grant = license_templates.MIT_GRANT.replace("<<begin>>", "").replace("<<end>>", "")
    assert "mit" in license_scan.scan(grant)["labels"]
    assert license_scan.scan(grant.replace("without restriction", "with restriction"))["labels"] == []
    assert license_scan.scan(grant.replace("deal in", "deal today in"))["labels"] == []


def test_names_places_and_score(spark):
    texts = ["Under the MIT-License, or CC BY 4.0; MIT license!", "gnu general public licenses", *ODD_TEXTS]
    rows = by_id(license_scan.license_report(documents(spark, texts)))
    first = rows[0]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (11, 3, 2, 9)
    assert (first.base_labels, first.labels) == ("cc-by,mit", "cc-by,mit")
    assert first.score == 6 / 11
    for number in range(1, len(texts)):
        row = rows[number]
        assert (row.n_base, row.first_word, row.last_word, row.labels, row.score) == (0, None, None, "", 0.0)
    assert license_scan.license_report(documents(spark, [])).count() == 0


def test_places_count_words_up_to_each_match():
    assert license_scan.places(b" a cc by b cc by cc by ", b" cc by ") == [1, 4, 6]
    assert license_scan.places(b" a a a ", b" a a ") == [0, 1]


def test_notices_name_one_licence_each():
    fill = lambda template: FILLED.sub("", template).replace("<<begin>>", "").replace("<<end>>", "")
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    for text, labels in {
        fill(license_templates.BSD_GRANT): ["bsd-2-clause"],
        fill(license_templates.BSD_GRANT + license_templates.BSD_NO_ENDORSEMENT): ["bsd-3-clause"],
        gpl + "General Public License version 2 as published by the Free Software Foundation.": ["gpl", "gpl-2.0"],
        gpl + "General Public License as published by the Free Software Foundation; version 2 of the License.": ["gpl", "gpl-2.0"],
        gpl + "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": ["lgpl-2.1"],
        gpl + "Affero General Public License as published by the Free Software Foundation, either version 3 of the License": ["agpl-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["lgpl-3.0"],
    }.items():
        assert license_scan.scan(text)["labels"] == labels, text


def test_base_places_equal_brute_force():
    draw = random.Random(6)
    parts = ["GNU", "general", "Public", "license", "apache", "cc", "by", "MIT", "License", "x", "é", "cc by cc"]
    for _ in range(500):
        text = "".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randrange(40)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text))
        places = [(n, label) for phrase, label in license_scan.PHRASES.items() for n in range(len(words))
                  if words[n : n + len(phrase.split())] == phrase.split()]
        found = license_scan.scan(text)
        assert (found["n_words"], found["n_base"], found["base_labels"]) == (len(words), len(places), sorted({label for _, label in places}))
        assert (found["first_word"], found["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
