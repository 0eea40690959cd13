"""The self-updating click-fraud blacklist on the live click stream.

State is kept per user in Spark's state store by ``applyInPandasWithState``:
whether the user is banned (and after which arrival batch), and a counter
per ad. Arrival batches are 5-second slots of broker time; a Spark
micro-batch may carry several, so the state function walks a user's slots
in order: clicks of a slot after the user's ban are dropped, every other
click adds to its counter, and once a counter reaches the threshold the
user is banned from the next slot on. The result is the same however the
stream is cut into micro-batches, provided records arrive in broker-time
order.

Operators may ban users by hand while the stream runs. Their edits are a
second stream into the same state: a ban holds from the slot after the one
it was made in, also for users who have been counted before. Clicks that
were counted before the edit arrived stay counted.

Seed users are dropped by a stream-static anti join, so they never reach the
state. Clicks are counted per (user, ad, slot) in the tasks that read them, so
a bot user sends a few rows per task through the shuffle, not every click.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopbeam.functions.clicktime import micro_batch
from shopbeam.sinks.kvstore import ParquetKeyValueStore
from shopbeam.streaming.clicks import StreamRun, decoded, partial_counts
from shopbeam.streaming.runner import start

OUTPUT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("banned", T.BooleanType()),
    T.StructField("ban_batch", T.LongType()),
])

STATE = T.StructType([
    T.StructField("banned", T.BooleanType()),
    T.StructField("ban_batch", T.LongType()),
    T.StructField("counters", T.StringType()),
])

COUNTED = "user_id string, ad_id string, batch_no long, clicks long"


def _update(threshold: int):
    """Adds a user's counts to their state; a row without an ad is a ban made by hand in its slot."""
    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user_id,) = key
        slots: dict[int, dict[str, int]] = {}
        edits = []
        for chunk in chunks:
            by_hand = chunk["ad_id"].isna()
            edits += chunk.loc[by_hand, "batch_no"].tolist()
            for row in chunk[~by_hand].groupby(["batch_no", "ad_id"])["clicks"].sum().items():
                (batch_no, ad_id), n = row
                slot = slots.setdefault(batch_no, {})
                slot[ad_id] = slot.get(ad_id, 0) + int(n)
        banned, ban_batch, counters = False, None, {}
        if state.exists:
            banned, ban_batch, counters = state.get
            counters = json.loads(counters)
        was_banned, changed = banned, set()
        if edits:
            banned, ban_batch = True, int(min(edits + [ban_batch] * banned))
        for batch_no in sorted(slots):
            # The slot in which the ban falls counts in full, even where it is cut in two.
            if banned and batch_no > ban_batch:
                break
            for ad_id, n in slots[batch_no].items():
                counters[ad_id] = counters.get(ad_id, 0) + n
                changed.add(ad_id)
            if max(counters.values()) >= threshold and not (banned and ban_batch <= batch_no):
                banned, ban_batch = True, int(batch_no)
        state.update((banned, ban_batch, json.dumps(counters)))
        # A newly banned user flags all their counters, or only the user if there are none.
        report = sorted(set(counters) if banned and not was_banned else changed) or [None] * banned
        if report:
            yield pd.DataFrame({
                "user_id": user_id,
                "ad_id": report,
                "click_count": [counters.get(a) for a in report],
                "banned": banned,
                "ban_batch": ban_batch,
            })

    return update


def start_blacklist(raw: DataFrame, seed: DataFrame, run: StreamRun, threshold: int = 100,
                    trigger: str | None = None, edits: DataFrame | None = None) -> StreamingQuery:
    """Start the blacklist stream; counters and banned users are upserted after every micro-batch.

    ``edits`` is a stream of bans made by hand (edited_at, user_id).
    """
    counters = run.store("blacklist_counters", ["user_id", "ad_id"])
    banned = run.store("blacklist_banned", ["user_id"])
    seed_users = seed.select("user_id").distinct()
    # The seed list is published as banned before the first micro-batch.
    banned.write_batch(seed_users.withColumn("ban_batch", F.lit(None).cast("bigint")), -1)
    changes = (
        decoded(raw)
        .join(seed_users, "user_id", "left_anti")
        .select("user_id", "ad_id", "batch_no")
        .mapInArrow(partial_counts(["user_id", "ad_id", "batch_no"]), COUNTED)
    )
    if edits is not None:
        by_hand = edits.select(
            # Ids typed by hand may carry blanks.
            F.trim("user_id").alias("user_id"), F.lit(None).cast("string").alias("ad_id"),
            micro_batch("edited_at").alias("batch_no"), F.lit(0).cast("bigint").alias("clicks"),
        )
        changes = changes.unionByName(by_hand.join(seed_users, "user_id", "left_anti"))
    updates = changes.groupBy("user_id").applyInPandasWithState(
        _update(threshold), OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counted = batch.where("ad_id is not null")
        counters.write_batch(counted.select("user_id", "ad_id", "click_count", "banned"), batch_id)
        banned.write_batch(
            batch.where("banned").select("user_id", "ban_batch").distinct(), batch_id
        )
        batch.unpersist()

    return start(updates, run.checkpoint("blacklist"), "update", write, trigger)


def banned_users(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All banned users and the slot after which their ban holds; none for seed users."""
    return run.store("blacklist_banned", ["user_id"]).latest(spark)


def blacklist_counters(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Final (user, ad) counters with whether the user ends banned."""
    latest = run.store("blacklist_counters", ["user_id", "ad_id"]).latest(spark)
    ever_banned = ParquetKeyValueStore(f"{run.folder}/stores/blacklist_banned", ["user_id"]).latest(spark)
    return (
        latest.drop("banned")
        .join(ever_banned.select("user_id", F.lit(True).alias("b")), "user_id", "left")
        .select("user_id", "ad_id", "click_count", F.coalesce("b", F.lit(False)).alias("banned"))
    )
