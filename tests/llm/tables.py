"""Small document tables with the odd rows that every text operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n\n", "word", "é" * 3, "日本語 テキスト", "a\x00b \x1c c", "x y " * 20_000, "q" * 60_000, "\U0001f600   end"]


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """Documents with an extra column whose name result columns also use, and a null in it."""
    rows = [(first_id + n, text, None if n % 2 else "extra") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found
