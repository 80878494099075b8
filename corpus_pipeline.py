"""Turn raw documents into packed training sequences.

Stages, in order: clean lines and reject poor documents, keep one document of each near-duplicate group, drop
documents that hold evaluation items, mask credentials, and pack what is left. Each stage is written to the
shared scratch folder before the next one reads it, so a stage that is done is never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import decontamination, packing, quality_rules, secret_scan, simhash
from caremart.llm.queries import PACKING_VOCABULARY, read, tokenizer_file
from caremart.session import scratch_dir, stage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are poor or lose too much; ``n_chars`` follows the text."""
    return with_length(quality_rules.clean_texts(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated by items of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return with_length(secret_scan.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the sequences."""
    return packing.pack_documents(docs, tokenizer_file(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), scratch_dir(spark, name))
    return docs
