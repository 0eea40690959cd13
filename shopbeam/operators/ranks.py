"""Exact ranks over whole tables and very large groups.

``row_number()`` brings every group into one task, and without a group the
whole table. Here the rows are dealt out by ranges of their order, so a rank
is the row's place in its own range plus the rows of all earlier ranges. Only
the row counts of the ranges meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopbeam.sinks.staging import staged

# monotonically_increasing_id() keeps a row's place in its partition in the low 33 bits.
_PLACE_BITS = 33


def with_rank(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), rank: str = "rank",
              total: str = "total") -> DataFrame:
    """``df`` with each row's place, from 1, in its group by ``order``, and the group's size.

    Null group keys form one group. ``order`` must leave no ties that matter:
    rows it doesn't tell apart are ranked in any order.
    """
    along = [F.col(g).asc_nulls_first() for g in group] + list(order)
    rows = staged(
        df.repartitionByRange(*along).sortWithinPartitions(*along).withColumn("_at", F.monotonically_increasing_id()),
        "ranked-rows",
    ).withColumn("_range", F.shiftright("_at", _PLACE_BITS))
    ranges = rows.groupBy(*group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("_range").alias("_in"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*group)).alias(total),
    )
    on = F.col("_range") == F.col("_in")
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return rows.join(starts, on).select(*df.columns, (F.col("_at") + F.col("_shift") + 1).alias(rank), total)
