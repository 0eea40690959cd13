"""Benchmark decontamination by winnowed fingerprints.

A document is contaminated where it repeats ten consecutive words of a
benchmark item. Every ten-word window holds six five-word windows; the least
hash among those six is the window's fingerprint, so a document window equal
to an item window always has the item's fingerprint. Runs of document windows
with one fingerprint are kept as one row, restarted every sixth window, and
joined with the items' fingerprints. Around each hit the words themselves are
then compared, so hash collisions never count.

Items of fewer than ten words are one window of their own length; documents
are searched for them by hashes of that length, only for lengths that occur.

Defined results for odd rows:

* a null or wordless document has no words and no hits; a null or wordless
  item occurs nowhere;
* rows that repeat an item id count as one item, which occurs where any of its
  texts does; items without an id mark words as hit but are not listed;
* repeated document rows each get the same result; rows that share an id but
  not the text are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import (
    PLAIN_WORD,
    ascii_lower,
    beside,
    same,
    staged,
    steps,
    text_key,
    with_window_hashes,
    word_array,
)

SPAN = 10
# Five-word hashes in one ten-word window.
HASHES = SPAN - 5 + 1
KEY = ("doc_id", "text_key")


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Adds ``_least``: for every ten-word window of ``_words``, the least of its five-word hashes."""
    rows = with_window_hashes(rows, "_words", "_hashes")
    # Least of two neighbours, then of four, then of six: each pass is one comparison an entry.
    for out, of, lag in (("_two", "_hashes", 1), ("_four", "_two", 2)):
        rows = rows.withColumn(out, _least(F.col(of), F.col(of), lag))
    return rows.withColumn("_least", _least(F.col("_four"), F.col("_two"), 4)).drop("_two", "_four", "_hashes")


def _least(left: Column, right: Column, lag: int) -> Column:
    n = F.greatest(F.size(right) - lag, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, lag + 1, n), lambda a, b: F.least(a, b))


def _text_at(words: Column, start: Column, length: Column | int) -> Column:
    """The ``length`` words from ``start``, space-joined."""
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """One row per window of each item: item_id, window, length, least."""
    exact = ascii_lower(F.col("text"))
    items = benchmark.select(
        "item_id",
        word_array(exact, PLAIN_WORD).alias("_exact"),
        # Hashed in upper case of all letters, as documents are.
        word_array(F.upper("text"), PLAIN_WORD).alias("_words"),
    )
    items = _fingerprints(items.where(F.size("_words") > 0))
    n, w = F.size("_exact"), F.col("_exact")
    length = F.least(n, F.lit(SPAN))
    window = steps(
        n - length + 1,
        lambda i: F.struct(_text_at(w, i, length).alias("window"), F.get("_least", i).alias("least")),
    )
    return items.select("item_id", length.alias("length"), F.explode(window).alias("x")).select("item_id", "length", "x.*")


def _long_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places in documents whose fingerprint is that of an item: KEY, start, length of the run to compare."""
    # Upper case of all letters serves for hashing only: texts equal in A-Z stay equal. Lower case would not do,
    # as it writes a Greek sigma by what follows it.
    rows = docs.select(*KEY, word_array(F.upper("text"), PLAIN_WORD).alias("_words"))
    rows = _fingerprints(rows.where(F.size("_words") >= SPAN)).select(*KEY, "_least")
    m = F.col("_least")
    first = F.transform(m, lambda x, i: F.when((i % HASHES == 0) | (x != F.get(m, i - 1)), x))
    rows = rows.select(*KEY, F.posexplode(first).alias("start", "least")).where(F.col("least").isNotNull())
    wanted = staged(windows.where(F.col("length") == SPAN).select("least").distinct(), "benchmark-fingerprints")
    return rows.join(wanted, "least", "left_semi").select(*KEY, "start", F.lit(SPAN).alias("length"))


def _short_hits(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Places in documents whose next ``length`` words have the hash of a short item."""
    rows = docs.select(*KEY, word_array(F.upper("text"), PLAIN_WORD).alias("_words"))
    w = F.col("_words")

    def code(i: Column) -> Column:
        return F.xxhash64(*[w[i + k] for k in range(length)])

    rows = rows.select(*KEY, F.posexplode(steps(F.size(w) - length + 1, code)).alias("start", "code"))
    of_item = F.split(F.upper("window"), " ")
    wanted = windows.where(F.col("length") == length).select(F.xxhash64(*[of_item[k] for k in range(length)]).alias("code"))
    wanted = staged(wanted.distinct(), "benchmark-fingerprints")
    return rows.join(wanted, "code", "left_semi").select(*KEY, "start", F.lit(length).alias("length"))


def _confirmed(docs: DataFrame, hits: DataFrame, windows: DataFrame) -> DataFrame:
    """KEY, start, length and window of every document window that equals an item window."""
    places = hits.groupBy(*KEY, "length").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    rows = docs.join(beside(places.withColumnsRenamed({k: f"_{k}" for k in KEY})),
                     docs["doc_id"].eqNullSafe(F.col("_doc_id")) & docs["text_key"].eqNullSafe(F.col("_text_key")))
    rows = rows.select(*KEY, "length", "starts", word_array(ascii_lower(F.col("text")), PLAIN_WORD).alias("_words"))
    last = F.size("_words") - F.col("length")
    reach = F.when(F.col("length") == SPAN, HASHES - 1).otherwise(0)
    starts = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, F.least(s + reach, last)))))
    # A window is at most ten words long, so its words are looked up one by one.
    w = F.col("_words")
    text = F.concat_ws(" ", *[F.when(F.col("length") > k, F.get(w, F.col("start") + k)) for k in range(SPAN)])
    rows = rows.withColumn("start", F.explode(starts)).select(*KEY, "start", "length", text.alias("window"))
    return rows.join(windows.select("window", "length").distinct(), ["window", "length"], "left_semi").distinct()


def _covered(spans: Column) -> Column:
    """How many positions the sorted (start, length) ``spans`` cover together."""
    step = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
        ),
    )
    return step["n"].cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside item windows; ``items_sha256`` hashes
    the occurring item ids, sorted as strings and comma-joined. Only the
    columns doc_id and text (item_id and text) are read.
    """
    docs = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    windows = staged(_item_windows(benchmark), "benchmark-windows")
    hits = _long_hits(docs, windows)
    # At most nine numbers: the lengths of items shorter than a window.
    for row in windows.where(F.col("length") < SPAN).select("length").distinct().collect():
        hits = hits.unionByName(_short_hits(docs, windows, row["length"]))
    confirmed = staged(_confirmed(docs, staged(hits, "fingerprint-hits"), windows), "confirmed-windows")

    words = confirmed.groupBy(*KEY).agg(
        _covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit")
    )
    # Items with the same windows are many where benchmarks overlap: join each distinct window once.
    items = confirmed.select(*KEY, "window", "length").distinct()
    items = items.join(windows.select("window", "length", "item_id").distinct(), ["window", "length"])
    items = items.groupBy(*KEY).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    found = words.join(items, same(words, items, *KEY)).select(*[words[k].alias(f"_{k}") for k in KEY], "n_hit", "items")

    rows = docs.select(*KEY, F.size(word_array(F.col("text"), PLAIN_WORD)).cast("long").alias("n_words"))
    on = rows["doc_id"].eqNullSafe(F.col("_doc_id")) & rows["text_key"].eqNullSafe(F.col("_text_key"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(staged(found, "contaminated-documents"), on, "left").select(
        *KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array(listed)), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
