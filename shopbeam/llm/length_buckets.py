"""Packing documents into batches with little padding.

Documents go to length buckets, and every batch pads its documents to its
bucket's length. The bucket lengths are optimal for the whole corpus: dynamic
programming over the histogram of all lengths minimises the total padding.
Inside a bucket, documents fill batches up to a budget of tokens.

Defined results for odd rows: a null or wordless text has no tokens and is
packed like any other; a document longer than the budget is a batch of its own;
repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopbeam.llm.common import SPACED_WORD, staged, text_key, word_array

# Documents that are ordered and batched together; a larger bucket is cut into parts.
PART = 20_000
# Lengths above 512 are rounded up by less than 1/256, which bounds the histogram.
FINE_BITS = 9


def rounded(n: Column) -> Column:
    """``n`` rounded up to its ``FINE_BITS`` leading bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(n)) - FINE_BITS, F.lit(0)))
    return (F.ceil(n / step) * step).cast("long")


def best_bounds(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """The at most ``buckets`` upper lengths that minimise padding, for (length, count) in ascending order.

    The least padding of the first i lengths in k buckets is a minimum over
    lines in the i-th length, one line per end of the bucket before, so each
    layer takes one pass along the lines' lower envelope.
    """
    lengths = [v for v, _ in histogram]
    docs, tokens = [0], [0]
    for v, c in histogram:
        docs.append(docs[-1] + c)
        tokens.append(tokens[-1] + v * c)
    n = len(lengths)
    cost = [0] + [float("inf")] * n
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut, hull, at = [float("inf")] * (n + 1), [0] * (n + 1), [], 0
        new[0] = 0
        for i in range(1, n + 1):
            if cost[i - 1] < float("inf"):
                line = (-docs[i - 1], cost[i - 1] + tokens[i - 1], i - 1)
                while len(hull) > 1 and _hidden(hull[-2], hull[-1], line):
                    hull.pop()
                hull.append(line)
                at = min(at, len(hull) - 1)
            v = lengths[i - 1]
            while at + 1 < len(hull) and hull[at + 1][0] * v + hull[at + 1][1] <= hull[at][0] * v + hull[at][1]:
                at += 1
            slope, rest, before = hull[at]
            new[i], cut[i] = slope * v + rest + v * docs[i] - tokens[i], before
        cost = new
        cuts.append(cut)
    bounds, i = [], n
    for cut in reversed(cuts):
        if i:
            bounds.append(lengths[i - 1])
            i = cut[i]
    return bounds[::-1]


def _hidden(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line b is nowhere below both a and c (slopes fall from a to c)."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def packed(docs: DataFrame, buckets: int = 16, budget: int = 16_384, tokens: Column | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, bucket_length, part, batch, and padding.

    A batch is named by bucket_length, part and batch together. ``tokens`` is
    the documents' length; by default their words count. Further columns of
    ``docs`` are left out.
    """
    tokens = F.size(word_array(F.col("text"), SPACED_WORD)) if tokens is None else tokens
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), tokens.cast("long").alias("n_tokens"))
    rows = staged(rows.withColumn("grid", rounded(F.col("n_tokens"))), "document-lengths")
    histogram = sorted((r["grid"], r["n"]) for r in rows.groupBy("grid").agg(F.count("*").alias("n")).collect())
    bounds = best_bounds(histogram, buckets)

    bucket, parts = F.lit(None).cast("long"), F.lit(1)
    low = -1
    for bound in bounds:
        size = sum(n for v, n in histogram if low < v <= bound)
        inside = (F.col("grid") > low) & (F.col("grid") <= bound)
        bucket = F.when(inside, F.lit(bound)).otherwise(bucket)
        parts = F.when(inside, F.lit(-(-size // PART))).otherwise(parts)
        low = bound
    rows = rows.withColumn("bucket_length", bucket.cast("long"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), parts).cast("int"))
    group = Window.partitionBy("bucket_length", "part").orderBy("n_tokens", "doc_id", "text_key")
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return rows.select(
        "doc_id",
        "n_tokens",
        "bucket_length",
        "part",
        F.floor((F.row_number().over(group) - 1) / room).cast("long").alias("batch"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
    )
