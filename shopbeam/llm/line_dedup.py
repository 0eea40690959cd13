"""Line deduplication across documents: exact copies, and lines one word apart.

A line is dropped when an earlier line (by doc_id, then place) is equal, or,
for lines of ten words or more, when one word inserted, deleted or replaced
turns one into the other. Near copies are found by a deletion-neighbourhood
join: every line is listed under each gap between words, named by hashes of all
that stands before and after the gap, once as it is and once with a word left out
there. Lines under one key are thus one word apart from each other, and all but
the earliest go, so no group is expanded into pairs. A shared first or second
half is necessary for a near copy; only lines that have one enter the join.

Defined results for odd rows:

* lines without a word are kept and match nothing; a null text stays null;
* repeated document rows count as one document and are treated alike;
* a document whose lines all appeared earlier keeps its row, with the remaining
  blank lines or an empty text;
* documents without an id come first in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import SPACED_WORD, beside, spread, staged, text_key, word_array

NEAR_WORDS = 10


def _place() -> Column:
    return F.struct("doc_id", "text_key", "line_no")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place, text and digest."""
    rows = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    rows = rows.where(F.col("line").rlike(SPACED_WORD))
    return rows.select(_place().alias("place"), "line", F.unhex(F.md5("line")).alias("digest"))


def _word_hashes(line: Column) -> Column:
    return F.transform(word_array(line, SPACED_WORD), lambda w: F.xxhash64(w))


def _half_keys(h: Column, n: Column) -> Column:
    """Keys of the line's halves, as a line of n words and as one with a word more than its match."""
    keys = []
    for m in (n, n - 1):
        half = F.floor(m / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), m, F.slice(h, 1, half)))
        keys.append(F.xxhash64(F.lit("second"), m, F.slice(h, n - (m - half) + 1, m - half)))
    return F.array_distinct(F.array(*keys))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Per distinct line: digest, earliest place, number of copies, and half keys of long lines."""
    rows = _lines(docs).withColumn("_hashes", _word_hashes(F.col("line")))
    n = F.size("_hashes")
    rows = rows.select("digest", "place", F.when(n >= NEAR_WORDS, _half_keys(F.col("_hashes"), n)).alias("halves"))
    return rows.groupBy("digest").agg(
        F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("halves").alias("halves")
    )


def _candidates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Digest, word hashes and ``rank`` of the lines that share a half with another line.

    Ranks are numbers in the order of the lines' earliest places: the sort deals
    ranges of places to partitions, whose number leads each rank.
    """
    halves = lines.where("halves is not null").select("digest", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    chosen = halves.join(shared, "half", "left_semi").groupBy("digest").agg(F.any_value("place").alias("place"))
    # A document's own lines only: one row per document, never more than its text holds.
    by_doc = chosen.groupBy(F.col("place.doc_id").alias("_doc_id"), F.col("place.text_key").alias("_text_key")).agg(
        F.collect_list(F.struct(F.col("place.line_no"), "digest")).alias("_wanted")
    )
    on = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & docs["text_key"].eqNullSafe(F.col("_text_key"))
    rows = docs.join(beside(by_doc), on).dropDuplicates(["doc_id", "text_key"])
    lines_of = F.split("text", "\n", -1)
    picked = F.transform("_wanted", lambda x: F.struct(x["line_no"].alias("line_no"), x["digest"].alias("digest"), F.get("_lines", x["line_no"]).alias("line")))
    rows = rows.select("doc_id", "text_key", "_wanted", lines_of.alias("_lines")).withColumn("_x", F.explode(picked))
    rows = rows.select("doc_id", "text_key", "_x.*")
    rows = rows.sort("doc_id", "text_key", "line_no").withColumn("rank", F.monotonically_increasing_id())
    return rows.select("digest", "rank", _word_hashes(F.col("line")).alias("hashes"))


def _running(h: Column) -> Column:
    """For each entry of ``h``, a hash of the sequence that ends with it.

    Entries are hashed with their place and joined by exclusive or, in passes
    that each double the stretch an entry covers.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(h))
    return F.aggregate(
        steps,
        F.transform(h, lambda x, i: F.xxhash64(x, i)),
        lambda a, step: F.transform(a, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(a, i - step), F.lit(0).cast("long")))),
    )


def _variants(lines: DataFrame) -> DataFrame:
    """``rank`` of every line under the keys of its deletion neighbourhood.

    A key is a pair of hashes, of the words ``before`` and ``after`` a gap. Equal
    keys mean the same words and the same gap.
    """
    rows = lines.select("rank", F.size("hashes").alias("n"), "hashes")
    rows = rows.select("rank", "n", _running(F.col("hashes")).alias("front"), _running(F.reverse("hashes")).alias("back"))

    def gap(before: Column, after: Column) -> Column:
        """The key of a gap with so many words on either side."""
        none = F.lit(0).cast("long")
        return F.struct(
            F.coalesce(F.get("front", before - 1), none).alias("before"), F.coalesce(F.get("back", after - 1), none).alias("after")
        )

    n = F.col("n")
    cut = F.transform(F.sequence(F.lit(0), n - 1), lambda i: gap(i, n - 1 - i))
    whole = F.transform(F.sequence(F.lit(0), n), lambda i: gap(i, n - i))
    return rows.select("rank", F.explode(F.concat(cut, whole)).alias("key")).select("rank", "key.*")


def _near_copies(lines: DataFrame) -> DataFrame:
    """Digests of candidate lines that have an earlier line one word apart."""
    variants = _variants(spread(lines, "rank"))
    key = ["before", "after"]
    firsts = variants.groupBy(*key).agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    later = variants.join(firsts.where("first < last").drop("last"), key).where("first < rank").select("rank").distinct()
    return lines.join(later, "rank", "left_semi").select("digest")


def _kept_flags(dropped: Column) -> Column:
    """False at each of the sorted positions ``dropped``, true before and between them."""
    return F.flatten(
        F.transform(
            dropped,
            lambda p, i: F.concat(
                F.array_repeat(F.lit(True), p - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1), F.array(F.lit(False))
            ),
        )
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``, their number.

    All columns are kept; a column that is already named lines_removed is replaced.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    lines = staged(_distinct_lines(keyed), "distinct-lines")
    near = staged(_near_copies(staged(_candidates(keyed, lines), "candidate-lines")), "near-lines")

    repeated = lines.where("copies > 1").select("digest", "place").join(near, "digest", "left_anti")
    drops = repeated.unionByName(near.withColumn("place", F.lit(None).cast(lines.schema["place"].dataType)))
    drops = drops.withColumnRenamed("place", "kept")
    gone = _lines(keyed).select("digest", "place").join(drops, "digest").where("kept is null or place <> kept")
    gone = gone.groupBy(F.col("place.doc_id").alias("_doc_id"), F.col("place.text_key").alias("_text_key")).agg(
        F.sort_array(F.collect_set("place.line_no")).alias("_gone")
    )
    gone = staged(gone, "repeated-lines")

    own = docs.drop("lines_removed")
    on = own["doc_id"].eqNullSafe(F.col("_doc_id")) & text_key(own["text"]).eqNullSafe(F.col("_text_key"))
    rows = own.join(beside(gone), on, "left")
    rows = rows.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(own["text"], "\n", -1)))
    rows = rows.withColumn("_keep", _kept_flags(F.col("_gone")))
    kept = F.filter("_lines", lambda x, i: F.coalesce(F.get("_keep", i), F.lit(True)))
    text = F.when(F.col("_gone").isNull(), own["text"]).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *[text.alias("text") if c == "text" else own[c] for c in own.columns],
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("lines_removed"),
    )
