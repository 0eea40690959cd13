"""The category ranking kept up to date while new actions stream into the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopbeam.functions.actions import item_ids, kind, kind_counts
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START, action_time, in_range
from shopbeam.operators.topk import top_n
from shopbeam.plans.categories import rank_order
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import start


def start_category_top10(actions: DataFrame, run: StreamRun, start_bound=DEFAULT_START,
                         end_bound=DEFAULT_END, n: int = 10, trigger: str | None = None) -> StreamingQuery:
    """Running category counts; after every micro-batch the complete top ``n`` is rebuilt and stored.

    Counts only grow, so no category enters the ranking unless its own count
    changed. The new ranking therefore follows from the last one and the
    micro-batch's new totals.
    """
    rankings = run.store("category_rankings", ["category_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        before = rankings.batch(batch.sparkSession, batch_id - 1, batch.schema)
        measures = [F.max(c).alias(c) for c in batch.columns if c != "category_id"]
        totals = batch.unionByName(before).groupBy("category_id").agg(*measures)
        rankings.write_batch(top_n(totals, rank_order(), n), batch_id)

    events = actions.where(in_range(action_time(), start_bound, end_bound)).select(
        kind().alias("kind"), F.explode(item_ids("category")).alias("category_id")
    )
    counts = events.groupBy("category_id").agg(*kind_counts())
    return start(counts, run.checkpoint("category_top10"), "update", write, trigger)


def category_top10(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The ranking stored after the latest micro-batch."""
    return run.store("category_rankings", ["category_id"]).last_batch(spark).select(
        "category_id", "click_count", "order_count", "pay_count"
    )
