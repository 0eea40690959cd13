"""URL filters: allow and block rules looked up by hashed URL expressions.

Every URL is expanded into expressions, one for each suffix of its host and
each beginning of its path that some rule could have. Expressions and rules
meet in an equi-join on a short hash prefix; the full digest then confirms the
match, and the longest matching rule decides. Distinct addresses are looked
up once, however many pages share them.

A rule is a host and a path. It fits its host and all subdomains, where the
URL's path starts with the rule's path.

Defined results for odd rows:

* a URL that is null or has no ``://`` has an empty host and path, fits no rule
  and gets the default verdict;
* of rules of equal length, the one with the longer host wins, then "block";
* rules with a null host or path are ignored, repeated rules count once;
* every page row gets its own verdict row, repeated ids included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import ascii_lower, staged

# Hex digits of the digest that the join compares first.
PREFIX = 8
AUTHORITY = r"^(?s).*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``: host in lower case (A-Z), path up to a query or fragment."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumn("host", ascii_lower(F.regexp_extract(url, AUTHORITY, 1))).withColumn(
        "path", F.regexp_extract(url, AUTHORITY, 2)
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _keyed_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null").distinct()
    digest = _digest(F.col("host"), F.col("path"))
    rank = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        F.col("verdict"),
        F.concat("host", "path").alias("rule"),
    )
    # Per address the first in precedence; "block" sorts after "allow".
    return rules.groupBy(digest.alias("rule_digest")).agg(F.max(rank).alias("rank"), F.max(F.length("path")).alias("path_length"))


def _suffixes(host: Column) -> Column:
    """The host and every parent domain."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, url, host, path, the deciding ``rule`` or null, and ``verdict``.

    ``rules`` has the columns host, path and verdict ("allow" or "block").
    Further columns of ``pages`` are left out.
    """
    pages = with_address(pages.select("page_id", "url"))
    keyed = staged(_keyed_rules(rules), "url-rules").withColumn("prefix", F.left("rule_digest", F.lit(PREFIX)))
    # Bounded by the longest path a rule has, not by the number of rules.
    lengths = sorted(r[0] for r in keyed.select("path_length").distinct().collect())
    addresses = pages.select("host", "path").where("host <> ''").distinct()
    begins = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = (
        addresses.withColumn("_suffix", F.explode(_suffixes(F.col("host"))))
        .withColumn("_length", F.explode(begins))
        .select("host", "path", _digest(F.col("_suffix"), F.expr("left(path, _length)")).alias("digest"))
        .withColumn("prefix", F.left("digest", F.lit(PREFIX)))
    )
    found = (
        expanded.join(keyed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("rank").alias("rank"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("rank.rule").alias("rule"),
        F.coalesce("rank.verdict", F.lit(default)).alias("verdict"),
    )
