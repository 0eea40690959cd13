"""Deterministic top-k, over a whole DataFrame or within groups.

Ties are always broken by the caller's trailing key, so results do not depend
on partitioning. ``top_n`` plans as ``TakeOrderedAndProject`` (each task keeps
its own n best rows, only those reach the final task). ``top_n_per_group``
filters ``row_number() <= n``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a large group sends at most n rows
per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, with a 1-based rank column if named."""
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    # The window runs over at most n rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
