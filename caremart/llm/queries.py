"""Jobs over a folder of corpus tables: ``documents``, ``benchmark`` and ``pages``, one Parquet table each.

Tokenizer files are read from the folder ``tokenizer_dir``, by default the one that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import functools
import os
import secrets
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import caremart
from caremart.llm import (
    decontamination,
    html_text,
    license_scan,
    packing,
    phrases,
    pseudonyms,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
    source_mixing,
    token_counts,
)

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


@functools.cache
def package_archive() -> str:
    """This package as an archive that Python workers can import."""
    package = Path(caremart.__file__).parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='caremart-')}/caremart", "zip", package.parent, package.name)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it is installed for the application alone."""
    if not any(name.endswith("caremart.zip") for name in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(package_archive())


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(read(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, to plan how much of a source to train on."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)).drop("text")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in evaluation items."""
    return decontamination.contamination_report(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(read(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read(spark, data_dir, "documents"))


def find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return repeats.repeats_report(read(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and wording in every document."""
    return license_scan.license_report(read(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.packing_report(read(spark, data_dir, "documents"), tokenizer_file(PACKING_VOCABULARY, tokenizer_dir))


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with personal numbers and dates replaced.

    Without a key, a fresh one is used and forgotten: values stay linked within the result, and nobody
    can trace them back. Pass a key to keep them linked between runs.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, key or secrets.token_bytes(32))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.main_text_report(read(spark, data_dir, "pages"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.phrases_report(read(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mixing.mixing_report(read(spark, data_dir, "documents"))
