"""The next row of each row within ordered groups, safe for very large groups.

A plain ``lead()`` over ``Window.partitionBy(group)`` sends every row of a
group to one task. The shop's action log has sessions holding a tenth of all
rows, so this operator splits each group into chunks that follow the order
(for sessions: minutes of action time) and stitches the chunks together:

1. ``lead()`` within ``(group, chunk)`` gives the next row for every row but
   the last of its chunk. These windows are small however large the group.
2. The first and last rows of every chunk (at most two per chunk) are
   ordered by ``(chunk, position)`` within the group; there, the row after a
   chunk's last row is the first row of the group's next non-empty chunk.

Both steps are built-in window functions, so the work stays in the JVM and
spills to disk when needed. The second window holds at most two rows per
chunk of a group, which is bounded by the group's time span, not its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK, _POS, _LAST = "_seq_chunk", "_seq_pos", "_seq_last"


def with_next(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each ``c`` in ``carry``: the value on the next row of the group.

    ``order`` must be ascending and ``chunk`` non-decreasing along it (for
    example the minute of a time that leads the order). The last row of a
    group gets nulls. Rows with null group keys form one group.
    """
    cols = df.columns
    x = df.withColumn(_CHUNK, chunk)
    w_chunk = Window.partitionBy(*group, _CHUNK).orderBy(*order)
    x = x.select(
        *cols,
        _CHUNK,
        *[F.lead(c).over(w_chunk).alias(prefix + c) for c in carry],
        F.row_number().over(w_chunk).alias(_POS),
        F.lead(F.lit(1)).over(w_chunk).isNull().alias(_LAST),
    )
    # Both branches read the same columns of ``x``, so Spark plans one scan
    # and one shuffle for them and reuses it (a ReusedExchange in the plan).
    inside = x.where(~F.col(_LAST) & (F.col(_POS) > 0))
    edges = x.where((F.col(_POS) == 1) | F.col(_LAST))
    w_group = Window.partitionBy(*group).orderBy(F.col(_CHUNK).asc_nulls_first(), F.col(_POS))
    stitched = edges.select(
        *cols,
        _CHUNK,
        # The in-chunk value is null on a chunk's last row; naming it keeps
        # the column, so both branches keep the same shape.
        *[F.coalesce(F.lead(c).over(w_group), F.col(prefix + c)).alias(prefix + c) for c in carry],
        _POS,
        _LAST,
    ).where(F.col(_LAST))
    return inside.unionByName(stitched).drop(_CHUNK, _POS, _LAST)
