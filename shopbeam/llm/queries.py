"""The text operations applied to the whole tables in a folder.

Each function takes ``(spark, folder)``, where the folder holds one
``<table>.parquet`` per table, and returns one row per document or page.
Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeam.config import run_folder
from shopbeam.llm import (
    length_buckets,
    license_spans,
    line_dedup,
    quality_outliers,
    simhash,
    site_style,
    token_blocks,
    token_counts,
    url_rules,
    winnowing,
)
from shopbeam.llm.common import read_table

# Which sites and sections to crawl: host, start of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Closes every document in the stored token ids.
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return site_style.main_texts(read_table(spark, folder, "pages"))


def document_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every document's token ids in compressed blocks and reads them back."""
    path = run_folder(spark, "token-blocks")
    token_blocks.write_tokens(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_blocks.read_tokens(spark, path)


def batches(docs: DataFrame) -> DataFrame:
    """Every document's place in batches with little padding, by its number of tokens."""
    return length_buckets.packed(docs, tokens=token_counts.n_tokens(F.col("text"), _tokenizer("byte_bpe_50k.json")))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``batches`` of all documents."""
    return batches(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return line_dedup.deduplicated(read_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return winnowing.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged_urls(read_table(spark, folder, "pages"), rules)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_spans.license_spans(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is fit for training."""
    return quality_outliers.judged(read_table(spark, folder, "documents"))
