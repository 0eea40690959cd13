"""Visits of users on the live action stream, split wherever a user pauses.

Each task first joins the actions of an Arrow batch into pieces of visits, so
even a very busy user sends few rows through the shuffle. State holds the
visits that may still grow, for a group of users at a time, as a call for each
user would take longer than joining their visits. A late action can join two
of them; the later one is then withdrawn. A visit leaves the state once the
watermark says that every action still to come lies a pause or more after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopbeam.functions.timerange import action_time
from shopbeam.streaming.attribution import ORDER_WATERMARK, filed_in_time
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import start

PAUSE_SECONDS = 30 * 60
MICROS = 1_000_000
PIECE = "user_id long, first long, last long, actions long"
# Times are microseconds of wall-clock time since 1970; a visit without actions is withdrawn.
VISIT = "user_id long, visit_start long, visit_end long, action_count long"
OPEN = "user_id array<long>, first array<long>, last array<long>, actions array<long>"
FIELDS = ["user_id", "first", "last", "actions"]
VISIT_FIELDS = ["user_id", "visit_start", "visit_end", "action_count"]
# Users are dealt into so many groups, whose visits are joined and kept together. A running stream can't change it.
USER_GROUPS = 2048


def joined(pieces: np.ndarray, pause: int) -> np.ndarray:
    """Visits made of pieces that lie less than ``pause`` apart; rows are user_id, first, last, actions."""
    if not len(pieces):
        return pieces
    pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
    user, first, last, actions = pieces.T
    new_user = np.append(True, user[1:] != user[:-1])
    # The latest end so far of each user, found by its place among all ends.
    by_end = np.argsort(last)
    place = np.empty_like(by_end)
    place[by_end] = np.arange(len(last))
    reached = last[by_end[np.maximum.accumulate(np.cumsum(new_user) * len(last) + place) % len(last)]]
    new_user[1:] |= first[1:] - reached[:-1] >= pause
    begins = np.flatnonzero(new_user)
    return np.column_stack(
        [user[begins], first[begins], np.maximum.reduceat(last, begins), np.add.reduceat(actions, begins)]
    )


def _changes(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Visits that are new or changed, and those that are gone, without actions."""
    both, old = np.concatenate([before, now]), np.arange(len(before) + len(now)) < len(before)
    order = np.lexsort((~old, both[:, 1], both[:, 0]))
    both, old = both[order], old[order]
    equal = both[1:] == both[:-1]
    replaced = np.append(equal[:, :2].all(axis=1), False)
    unchanged = np.append(False, equal.all(axis=1))
    gone = old & ~replaced
    both[gone, 3] = 0
    return both[gone | (~old & ~unchanged)]


def _pieces(pause: int):
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            user, first = batch["user_id"].to_numpy(), batch["first"].to_numpy()
            yield pd.DataFrame(joined(np.column_stack([user, first, first, np.ones_like(first)]), pause), columns=FIELDS)

    return pieces


def _update(pause: int):
    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.array(state.get if state.exists else [[]] * 4, "int64").T
        now = before
        for chunk in chunks:
            now = joined(np.concatenate([now, chunk[FIELDS].to_numpy("int64")]), pause)
        changes = _changes(before, now) if len(before) + len(now) else now
        # Actions still to come are later than the watermark.
        watermark = state.getCurrentWatermarkMs() * 1000
        still_open = now[now[:, 2] + pause > watermark]
        if len(still_open):
            state.update(tuple(still_open.T.tolist()))
            state.setTimeoutTimestamp(int(still_open[:, 2].min() + pause) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(changes):
            yield pd.DataFrame(changes, columns=VISIT_FIELDS)

    return update


def start_visits(actions: DataFrame, run: StreamRun, pause_seconds: int = PAUSE_SECONDS,
                 trigger: str | None = None) -> StreamingQuery:
    """Upserts the visits that a micro-batch begins, extends, joins or withdraws."""
    store = run.store("visits", ["user_id", "visit_start"])
    pause = pause_seconds * MICROS
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', t)")
    pieces = (
        actions.where(filed_in_time() & F.col("user_id").isNotNull())
        .select("user_id", action_time().alias("t"))
        .select("user_id", micros.alias("first"))
        .mapInPandas(_pieces(pause), PIECE)
        .withColumn("seen", F.timestamp_micros("last"))
        .withColumn("users", F.pmod(F.hash("user_id"), F.lit(USER_GROUPS)))
        .withWatermark("seen", ORDER_WATERMARK)
    )
    visits = pieces.groupBy("users").applyInPandasWithState(
        _update(pause), VISIT, OPEN, "update", GroupStateTimeout.EventTimeTimeout
    )
    return start(visits, run.checkpoint("visits"), "update", store.write_batch, trigger)


def visits(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All visits with their first and last time and number of actions."""
    def wall(column: str) -> F.Column:
        return F.expr(f"timestampadd(MICROSECOND, {column}, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias(column)

    latest = run.store("visits", ["user_id", "visit_start"]).latest(spark)
    return latest.where("action_count > 0").select(
        "user_id", wall("visit_start"), wall("visit_end"), "action_count"
    )
