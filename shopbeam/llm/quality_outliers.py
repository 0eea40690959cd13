"""Quality rules: fixed limits, then robust multivariate outliers.

Each document gets a vector of transformed text statistics. For every
language and source, a minimum-covariance-determinant estimate finds the
centre and spread of the tightest ``support`` share of its documents by
repeated concentration: fit, keep the nearest rows, fit again. Documents
whose Mahalanobis distance from their group's estimate is beyond the limit
are rejected. Everything is DataFrame expressions; a group is only ever
summed, so a source that holds a third of all rows costs no more than others.

Defined results for odd rows:

* a null or empty text has no words and fails the fixed limits;
* null languages or sources form groups of their own;
* a group of fewer than ``min_group`` sound documents borrows the estimate of
  all documents; where even those are too few, the distance rejects nothing;
* repeated rows are judged alike, each in its own row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import SPACED_WORD, staged, text_key, with_window_hashes, word_array

WINDOW = 5
KEPT = ("doc_id", "lang", "source")
STATS = ("x_length", "x_word_length", "x_symbols", "x_repeats", "x_lines")
# Spread that every statistic has at least (as variance): it keeps a statistic that is
# constant over most of a group, such as symbols per word, from rejecting small departures.
FLOOR = (0.25, 0.01, 0.01, 0.02, 0.04)
# Squared distance limit: the chi-square quantile at 1 - 1.5e-8 for five statistics.
LIMIT = 45.0
# Covariance of the nearest three quarters of a five-dimensional normal sample, scaled up.
CONSISTENCY = 1.41
SUPPORT = 0.75


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from the array ``_words``.

    Windows are compared by hash. Only texts with a repeated window, which
    are few, go on to find its places: each hash's high bits and its position
    are packed into one number, so one sort brings equal windows together.
    """
    df = with_window_hashes(df, "_words", "_windows")
    df = df.withColumn("_repeats", F.size("_windows") > F.size(F.array_distinct("_windows")))
    df = df.withColumn("_bits", F.length(F.bin(F.size("_windows"))))
    codes, bits = F.col("_codes"), F.col("_bits")

    def high(x: Column) -> Column:
        return F.call_function("shiftright", x, bits)

    def again(x: Column, i: Column) -> Column:
        before, after = high(F.get(codes, i - 1)), high(F.get(codes, i + 1))
        return (high(x) == F.coalesce(before, F.bitwise_not(high(x)))) | (high(x) == F.coalesce(after, F.bitwise_not(high(x))))

    packed = F.transform("_windows", lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
    df = df.withColumn("_codes", F.when(F.col("_repeats"), F.sort_array(packed)))
    places = F.transform(F.filter(codes, again), lambda x: x - F.call_function("shiftleft", high(x), bits))
    df = df.withColumn("_at", F.when(F.col("_repeats"), F.sort_array(places)))
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.get("_at", i + 1) - p, F.lit(WINDOW).cast("long"))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, lang and source, with n_words, word_chars, n_symbols, n_lines,
    n_dup_lines and n_repeat_words: the words inside five-word windows that occur at
    least twice in the text."""
    t = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(SPACED_WORD))
    out = docs.select(
        *KEPT,
        text_key(F.col("text")).alias("text_key"),
        F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        word_array(F.col("text"), SPACED_WORD).alias("_words"),
        lines.alias("_lines"),
    )
    return _with_repeat_words(out).select(
        *KEPT,
        "text_key",
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def fixed_limits(df: DataFrame) -> DataFrame:
    """Adds ``base_failed``: under ten words, or over a fifth of them repeated in five-word windows."""
    n = F.col("n_words")
    return df.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))


def statistic_vector(df: DataFrame) -> DataFrame:
    """Adds the transformed statistics, which are near normal within sound documents."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return df.withColumns(
        {
            "x_length": F.log(n),
            "x_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
            "x_symbols": F.sqrt(F.col("n_symbols") / n),
            "x_repeats": F.sqrt(F.col("n_repeat_words") / n),
            "x_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        }
    )


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: its size, means, and the lower triangle of its floored covariance."""
    pairs = [(i, j) for i in range(len(STATS)) for j in range(i + 1)]
    sums = [F.avg(s).alias(f"m{i}") for i, s in enumerate(STATS)]
    sums += [F.covar_pop(STATS[i], STATS[j]).alias(f"c{i}{j}") for i, j in pairs]
    out = rows.groupBy(*keys).agg(F.count("*").alias("n_fit"), *sums)
    return out.withColumns(
        {f"c{i}{j}": F.col(f"c{i}{j}") * CONSISTENCY + (FLOOR[i] if i == j else 0.0) for i, j in pairs}
    )


def _with_cholesky(fit: DataFrame) -> DataFrame:
    """Adds the Cholesky factor l00..l44 of each group's covariance."""
    for i in range(len(STATS)):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return fit.drop(*[f"c{i}{j}" for i in range(len(STATS)) for j in range(i + 1)])


def _distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance``: the squared Mahalanobis distance by forward substitution."""
    z = []
    for i, s in enumerate(STATS):
        z.append(f"_z{i}")
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"_z{k}"), range(i), F.col(s) - F.col(f"m{i}"))
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", reduce(lambda a, b: a + b, [F.col(x) * F.col(x) for x in z])).drop(*z)


def _measured(rows: DataFrame, fit: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their distance from their group's estimate."""
    names = {k: f"_g_{k}" for k in keys}
    fit = _with_cholesky(fit).withColumnsRenamed(names)
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(g)) for k, g in names.items()], F.lit(True))
    return _distance(rows.join(fit, on, "left")).drop(*names.values())


def robust_estimates(rows: DataFrame, keys: list[str], rounds: int = 3) -> DataFrame:
    """Minimum-covariance-determinant estimates per group of ``keys``.

    Starts from each group's medians and overall spread, then ``rounds``
    times keeps the ``SUPPORT`` share nearest to the estimate and refits.
    """
    start = _moments(rows, keys)
    middle = rows.groupBy(*keys).agg(*[F.percentile_approx(s, 0.5).alias(f"p{i}") for i, s in enumerate(STATS)])
    cond = reduce(lambda a, k: a & start[k].eqNullSafe(middle[k]), keys, F.lit(True))
    fit = start.join(middle, cond).select(
        *[start[k] for k in keys],
        "n_fit",
        *[F.col(f"p{i}").alias(f"m{i}") for i in range(len(STATS))],
        *[f"c{i}{j}" for i in range(len(STATS)) for j in range(i + 1)],
    )
    fit = staged(fit, "quality-estimates")
    for _ in range(rounds):
        near = _measured(rows, fit, keys).select(*keys, *STATS, "distance")
        cut = near.groupBy(*keys).agg(F.percentile_approx("distance", SUPPORT).alias("_cut"))
        cut = staged(cut.withColumnsRenamed({k: f"_c_{k}" for k in keys}), "quality-cuts")
        on = reduce(lambda a, k: a & F.col(k).eqNullSafe(F.col(f"_c_{k}")), keys, F.lit(True))
        fit = staged(_moments(near.join(cut, on).where("distance <= _cut"), keys), "quality-estimates")
    return fit


def judged(docs: DataFrame, min_group: int = 200, limit: float = LIMIT) -> DataFrame:
    """One row per document: doc_id, text_key, lang, source, the statistics, ``base_failed``,
    ``distance`` and ``kept``. Further columns of ``docs`` are left out."""
    keys = ("lang", "source")
    stats = staged(statistic_vector(fixed_limits(text_statistics(docs))), "quality-statistics")
    sound = stats.where(~F.col("base_failed"))
    own = robust_estimates(sound, list(keys)).where(F.col("n_fit") >= min_group * SUPPORT)
    every = robust_estimates(sound.withColumn("_all", F.lit(1)), ["_all"]).where(F.col("n_fit") >= min_group * SUPPORT)
    by_group = _measured(stats, own, list(keys)).select(*stats.columns, F.col("distance").alias("_own"))
    both = _measured(by_group.withColumn("_all", F.lit(1)), every, ["_all"])
    distance = F.coalesce("_own", "distance")
    return both.select(
        *stats.columns,
        distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"),
    )
