"""Groups spelling variants of words: those one inserted, deleted or replaced character apart.

Words are walked through a trie that lies in a table of edges, all at once and
level by level. A walk is a row (word, position, node, edits): so much of the
word is read, up to this node, with so many edits. Nodes with a single way on
are left out, so an edge may carry several characters and even very long
words need few levels.

Two words differ where they part, so the edit falls where an edge leaves a
word's own path. Near the root nearly every word would pass every edge;
therefore the trie of the words only serves edits in their second half, and
one of the words spelt backwards those in the first. Until the edit a word
follows its own path, where it needs no join; the first join takes the edit
and the later ones go on without one. Walks that have read their whole word
and stand at the end of another have found a neighbour.

Words are runs of letters up to U+00FF, with A-Z in lower case. A null text has
none, and neither has an empty table. Repeated rows count as further
documents; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import staged

# Letters of words lie in A-Z, a-z and U+00C0 to U+00FF: one byte each in Latin-1. A-Z become a-z, all else a blank.
_AS_WORDS = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalpha() else i if i >= 0xC0 else 32 for i in range(256))
# A task hands on its counts when it holds so many words.
HELD_WORDS = 500_000


def letters(text: str) -> bytes:
    """The text in Latin-1, a byte per character, with A-Z in lower case and blanks for all but letters."""
    return text.encode("latin-1", "replace").translate(_AS_WORDS)


def _counter(min_length: int):
    """Counts words in Arrow batches of texts; a word may come out several times."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
            "n": pa.array(list(counts.values()), pa.int64()),
        })

    def count(batches):
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).drop_null().to_pylist():
                held.update([w for w in letters(text).split() if len(w) >= min_length])
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    return count


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for the words of all texts that are long and frequent enough."""
    parts = docs.select("text").mapInArrow(_counter(min_length), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _node(backwards: str, spelling: Column) -> Column:
    """A node is named by a hash of the way to it; neighbours are compared letter by letter in the end."""
    return F.xxhash64(F.col(backwards), spelling)


# Lengths of this and more share a bit.
_LONG = 62


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.least(number, F.lit(_LONG)).cast("int"))


def _way(character: Column) -> Column:
    """The bit, of 64, for a character that follows a node; some share one."""
    return F.pmod(F.xxhash64(character), F.lit(64)).cast("int")


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes on each word's path, and the edges: node, first, label, child, left, ways.

    ``left`` has a bit for every number of characters that words still have
    after the edge, ``ways`` one for the characters that follow it. So walks
    that can't end or go on there are not begun.

    Only the part of the trie that neighbours of some word can share is
    built: from just before the middle of each word.
    """
    both = words.select(F.lit(False).alias("backwards"), F.col("word").alias("spelling")).unionByName(
        words.select(F.lit(True).alias("backwards"), F.reverse("word").alias("spelling"))
    )
    length = F.length("spelling")
    places = both.select(
        "*", F.explode(F.sequence(F.greatest(_half(length) - 1, F.lit(0)), length)).alias("position")
    ).select("*", _node("backwards", F.expr("left(spelling, position)")).alias("node"))
    # Characters are compared by their hashes: numbers are aggregated without sorting.
    following = F.xxhash64(_next())
    nodes = (
        places.groupBy("node")
        .agg(
            F.min(following).alias("least"),
            F.max(following).alias("most"),
            F.bit_or(_bit(length - F.col("position"))).alias("left"),
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _way(_next()))).alias("ways"),
        )
        # Bit 0: a word ends here.
        .where("left & 1 = 1 or least <> most")
        .select("node", "left", "ways")
    )
    on_path = F.struct("position", "node", "left", "ways")
    paths = (
        places.join(nodes, "node")
        .groupBy("backwards", "spelling")
        .agg(F.array_sort(F.collect_list(on_path)).alias("path"))
    )
    paths = staged(paths, "trie-paths")
    steps = paths.select("spelling", F.explode(F.arrays_zip(
        F.expr("slice(path, 1, size(path) - 1)").alias("a"), F.expr("slice(path, 2, size(path) - 1)").alias("b")
    )).alias("step")).select(
        F.col("step.a.node").alias("node"),
        F.expr("substring(spelling, step.a.position + 1, step.b.position - step.a.position)").alias("label"),
        F.col("step.b.node").alias("child"),
        F.col("step.b.left").alias("left"),
        F.col("step.b.ways").alias("ways"),
    )
    edges = steps.distinct().select("node", F.expr("left(label, 1)").alias("first"), "label", "child", "left", "ways")
    return paths, staged(edges, "trie-edges")


def _next() -> Column:
    return F.expr("substring(spelling, position + 1, 1)")


def _edited(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Walks that have just used their edit, on an edge that leaves the word's own path.

    Each pair is found from one side only: a character is inserted, never
    deleted, and replaced by greater ones alone.
    """
    own = paths.select("backwards", "spelling", F.explode("path").alias("at")).select(
        "backwards", "spelling", "at.position", "at.node", F.length("spelling").alias("length")
    ).where(F.col("position") >= _half(F.col("length")))
    tail = F.expr("substring(label, 2)")
    here, after = F.expr("substring(spelling, position + 1)"), F.expr("substring(spelling, position + 2)")
    size = F.length("label")

    def walk(position: Column, read: Column) -> Column:
        """The new position, if the label was read and some word goes on from here as this one, for as long."""
        open_end = F.col("left").bitwiseAND(_bit(F.greatest(F.col("length") - position, F.lit(0)))) != 0
        goes_on = F.call_function("getbit", F.col("ways"), _way(F.substring("spelling", position + 1, F.lit(1)))) == 1
        return F.when((position <= F.col("length")) & open_end & read & goes_on, position)

    replaced = F.when(F.col("first") > F.col("next"), walk(F.col("position") + size, after.startswith(tail)))
    inserted = walk(F.col("position") + size - 1, here.startswith(tail))
    met = own.withColumn("next", _next()).join(edges, "node").where(
        (F.col("first") != F.col("next")) & (replaced.isNotNull() | inserted.isNotNull())
    )
    walks = met.select(
        "backwards", "spelling", F.explode(F.array_compact(F.array(replaced, inserted))).alias("position"),
        F.col("child").alias("node"),
    )
    return walks.withColumn("edits", F.lit(1))


def _further(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """The walks one edge on, now without an edit."""
    rest = F.expr("substring(spelling, position + 1)")
    return (
        walks.where(F.col("position") < F.length("spelling"))
        .withColumn("first", _next())
        .join(edges.drop("left", "ways"), ["node", "first"])
        .where(rest.startswith(F.col("label")))
        .select("backwards", "spelling", (F.col("position") + F.length("label")).alias("position"), F.col("child").alias("node"), "edits")
    )


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of the words in column ``word`` that are one edit apart."""
    paths, edges = _trie(words)
    walks = staged(_edited(paths, edges), "trie-walks")
    read = [walks]
    while walks.where(F.col("position") < F.length("spelling")).take(1):
        walks = staged(_further(walks, edges), "trie-walks")
        read.append(walks)
    ends = paths.select("spelling", F.element_at("path", -1)["node"].alias("node")).withColumnRenamed("spelling", "other")
    pairs = None
    for level in read:
        done = level.where(F.col("position") == F.length("spelling")).select("backwards", "spelling", "node")
        pairs = done if pairs is None else pairs.unionByName(done)

    def forwards(column: str) -> Column:
        return F.when(F.col("backwards"), F.reverse(column)).otherwise(F.col(column))

    found = (
        pairs.join(ends, "node")
        # Also tells apart words whose nodes share a hash.
        .where(F.levenshtein("spelling", "other", 1) == 1)
        .select(forwards("spelling").alias("word"), forwards("other").alias("near"))
        .distinct()
    )
    return found.select(F.explode(F.array(
        F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    )).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word in ``forms`` (word, form)."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "form-roots")
    while True:
        # Every round looks up what the word reached so far has reached itself, which doubles the way.
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(onward, "root", "left_semi").take(1):
            return reached
        reached = staged(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "form-roots"
        )


def spelling_groups(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every frequent word with its number of neighbours and the form it probably misspells.

    That is the neighbour found most often (the smallest of equals), if it
    is at least ``times`` as frequent as the word. ``root`` follows forms
    to the last one. Returns word, form, root, n, n_near and form_n.
    """
    words = staged(word_counts(docs, min_length, min_count), "word-counts")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    found = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    fits = -F.col("best.rank") >= times * F.col("n")
    grouped = staged(words.join(found, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.rank")).alias("form_n"),
    ), "word-forms")
    roots = _roots(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
