"""From raw documents to training batches, in five stages.

``STAGES`` lists them in order. Each takes ``(spark, docs, folder)``, works on
all that the stage before kept, and returns a table with the columns of
``documents``; the last returns the documents' places in training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeam.llm import line_dedup, quality_outliers, queries, simhash, winnowing
from shopbeam.llm.common import SPACED_WORD, read_table, staged, text_key, without


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return without(docs, quality_outliers.judged(docs).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that appeared before; documents of which nothing is left go."""
    rows = line_dedup.deduplicated(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(SPACED_WORD))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id, or any if all lack one."""
    groups = staged(simhash.components(docs, shingle=3, distance=3), "near-copies")
    # A struct with a null id would be the smallest.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = groups.groupBy("component").agg(F.min(place).alias("first"))
    others = groups.join(first, "component").where(place != F.col("first"))
    # Rows delivered more than once share id and text.
    kept = without(docs, others).withColumn("_text_key", text_key(F.col("text")))
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    return without(docs, winnowing.contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents to batches with little padding."""
    return queries.batches(docs)


STAGES = [
    ("quality rules", keep_sound),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
