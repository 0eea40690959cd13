"""Starting streaming queries with checkpoints and a chosen trigger.

In production the click streams run every 5 seconds (``trigger="5 seconds"``).
Replays and tests use ``trigger=None``: process everything available now,
in as many micro-batches as the source offers, then stop. Every query keeps
its offsets and state in its own checkpoint folder, so a stopped query
resumes where it was, with the same totals and nothing counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "5 seconds"


def start(
    df: DataFrame,
    checkpoint: str,
    mode: str = "update",
    batch: Callable[[DataFrame, int], None] | None = None,
    trigger: str | None = None,
    name: str | None = None,
    sink_format: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start ``df`` as a stream into ``batch`` (called per micro-batch) or a file sink at ``path``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    if batch is not None:
        return w.foreachBatch(batch).start()
    return w.format(sink_format or "parquet").start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger=None`` to drain its source; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
