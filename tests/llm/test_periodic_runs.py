import hashlib
import random

import numpy as np
import pytest

from caremart.llm import periodic_runs
from tests.llm.tables import ODD_TEXTS, by_id, documents


def expected(text, min_words=6, min_periods=4):
    """Runs by trying every period at every place, and the words that are left."""
    words = (text or "").encode().split()
    runs, left = [], [True] * len(words)
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            inside = any(a <= start and stop <= a + length for a, length, _ in runs)
            if stop - start >= max(min_words, min_periods * period) and not inside:
                runs.append((start, stop - start, period))
            start = stop - period + 1
    for start, length, period in runs:
        left[start + period : start + length] = [False] * (length - period)
    return sorted(runs, key=lambda run: (run[0], run[2])), b" ".join(w for w, keep in zip(words, left, strict=True) if keep).decode()


def repetitive(draw):
    """A text made of repeated pieces, some of them nested or cut short."""
    words = []
    for _ in range(draw.randrange(1, 6)):
        piece = draw.choices("abc", k=draw.randrange(1, 12))
        if draw.random() < 0.4:
            piece = piece * draw.randrange(2, 7) + draw.choices("abcd", k=draw.randrange(3))
        whole = piece * draw.randrange(1, 9)
        words += whole[: len(whole) - draw.randrange(len(piece))] + draw.choices("abcdef", k=draw.randrange(4))
    return " ".join(words)


def test_runs_equal_brute_force():
    draw = random.Random(5)
    texts = [repetitive(draw) for _ in range(1500)] + [None, "", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a"]
    for text, found in zip(texts, periodic_runs.collapse(texts, 6, 4), strict=True):
        assert ([tuple(run.values()) for run in found["runs"]], found["collapsed"]) == expected(text), text


def test_other_limits_equal_brute_force():
    draw = random.Random(6)
    texts = [repetitive(draw) for _ in range(300)]
    for text, found in zip(texts, periodic_runs.collapse(texts, 2, 3), strict=True):
        assert ([tuple(run.values()) for run in found["runs"]], found["collapsed"]) == expected(text, 2, 3), text


def test_convolution_finds_every_copy():
    draw = np.random.default_rng(1)
    rows = draw.integers(1, 3, (200, 12)).astype(np.uint64)
    found = set(zip(*map(np.ndarray.tolist, periodic_runs.copies(rows)), strict=True))
    assert found == {(n, d) for n, row in enumerate(rows) for d in range(4, 8) if (row[:4] == row[d : d + 4]).all()}


def test_long_texts_take_little_memory():
    spam = ("ha " * 30_000 + "lol ") * 5
    period = " ".join(f"w{n}" for n in range(50_000)) + " "
    same, far = periodic_runs.collapse([spam + "end", period * 4], 6, 4)
    assert {"start": 0, "length": 150_005, "period": 30_001} in same["runs"]
    assert same["collapsed"].endswith("lol end")
    assert far["runs"] == [{"start": 0, "length": 200_000, "period": 50_000}]


def test_report_with_odd_rows(spark):
    draw = random.Random(7)
    odd = [text and text[:2000] for text in ODD_TEXTS]  # trying every period of longer texts takes minutes
    texts = [repetitive(draw) for _ in range(60)] + odd + ["tie tie tie tie tie tie . " + "b a " * 6]
    rows = by_id(periodic_runs.runs_report(documents(spark, texts)))
    for number, text in enumerate(texts):
        runs, left = expected(text)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(rows[number])[1:] == (
            len(runs), *best, None if best[0] is None else 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest(),
        )


def test_other_columns_stay_and_empty_tables_pass(spark):
    df = documents(spark, ["x " * 9, None]).withColumnRenamed("n_words", "runs")
    assert [row.collapsed for row in periodic_runs.collapse_runs(df).collect()] == ["x", ""]
    assert periodic_runs.runs_report(documents(spark, ["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs.collapse_runs(df, min_periods=2)
