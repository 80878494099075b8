import random

import corpus_pipeline
from tests.llm.tables import ODD_TEXTS

# All texts are made up, and so is the credential.
KEY = "AKIA" + "Q7" * 8


def prose(seed, words=120):
    """Lines of made-up words that no other seed has."""
    draw = random.Random(seed)
    own = ["".join(draw.choices("abcdefghijklmnopqrst", k=6)) for _ in range(words)]
    return "\n".join(" ".join(own[n : n + 12]) + "." for n in range(0, words, 12))


def run(spark, folder, texts, items):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(n, text, "en" if n % 2 else None, "web", None if text is None else len(text)) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose("item", 36)
    texts = [
        prose(0), prose(1), prose(1),  # a copy
        prose(2, 60) + "\n" + item,  # contaminated
        prose(3) + f"\nThe password = {KEY} works for all of them.",
        "too short", *ODD_TEXTS,
    ]
    found = run(spark, tmp_path, texts, [item, None, ""])
    assert {row.doc_id for row in found} == {0, 1, 4}
    sequences = {}
    for row in found:
        sequences[row.sequence_id] = sequences.get(row.sequence_id, 0) + row.length
    assert max(sequences.values()) <= 2048

    masked = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, masked = masked, stage(spark, masked, str(tmp_path))
        assert masked.columns == before.columns, name
    kept = {row.doc_id: row for row in masked.collect()}
    assert kept[0].text == prose(0) and KEY not in kept[4].text
    assert all(row.n_chars == len(row.text) for row in kept.values())


def test_empty_tables_give_no_pieces(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
