"""Helpers the text operations share: staging, row keys and word splitting."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeam.config import run_folder

# Runs of characters other than ASCII punctuation, white space and controls.
# Stated by what it contains: the negated form runs eight times slower in Java.
PLAIN_WORD = r"([0-9A-Za-z\x{80}-\x{10FFFF}]+)"
# Runs of characters other than ASCII white space.
SPACED_WORD = r"([^\x20\x09-\x0D]+)"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    This cuts the lineage, so a lost executor costs no earlier step, and lets
    the planner choose joins by the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions, for small tables whose rows each mean much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def word_array(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` in ``text``; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(1))


def steps(count: Column, body) -> Column:
    """An array of ``body(i)`` for i from 0 to ``count`` - 1; empty when ``count`` < 1."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), body)).otherwise(F.array())


def text_key(text: Column) -> Column:
    """A hash that, with the row's id, tells rows apart even where ids repeat."""
    return F.xxhash64(text)


def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition: all ``columns`` equal, nulls included."""
    return functools.reduce(operator.and_, (left[c].eqNullSafe(right[c]) for c in columns))


def beside(rows: DataFrame) -> DataFrame:
    """``rows``, which grow with the documents, marked to meet them in a sort-merge join.

    Both sides are then dealt out by document at every size, and no executor
    ever holds a copy of all ``rows``.
    """
    return rows.hint("merge")


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``gone`` names by doc_id and text_key."""
    gone = staged(gone.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")), "removed-documents")
    on = docs["doc_id"].eqNullSafe(gone["_doc_id"]) & text_key(docs["text"]).eqNullSafe(gone["_text_key"])
    return docs.join(beside(gone), on, "left_anti")


def _paired(left: Column, right: Column, lag: int) -> Column:
    """Hashes of left[i] with right[i + lag], as far as both exist."""
    n = F.greatest(F.size(right) - lag, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, lag + 1, n), lambda a, b: F.xxhash64(a, b))


def with_window_hashes(df: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: a hash of every five consecutive entries of the array ``words``.

    Pairs of neighbours are hashed, then pairs of pairs, then the fifth word:
    three passes over the array instead of one lookup per word and window.
    """
    h, two, four = f"{out}_1", f"{out}_2", f"{out}_4"
    return (
        df.withColumn(h, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(two, _paired(F.col(h), F.col(h), 1))
        .withColumn(four, _paired(F.col(two), F.col(two), 2))
        .withColumn(out, _paired(F.col(four), F.col(h), 4))
        .drop(h, two, four)
    )
