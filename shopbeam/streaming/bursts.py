"""Users who click one ad in a burst, flagged while it lasts.

Every (user, ad) has a score. A click adds 1, and the score halves every hour.
A burst starts when it reaches the threshold and ends when it has faded to
half of that. The end follows from the last click, so a burst is published
with the end it has if no click follows; further clicks move it. A timer in
event time lifts the flag when the end has come, without waiting for a click.

State is kept per user. Scores below ``FORGOTTEN`` are dropped: what is left of
them is less than the rounding error of the scores that count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopbeam.sources.clicks import split_clicks
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import start

THRESHOLD = 10
HALF_LIFE_SECONDS = 3600
FORGOTTEN = 2.0**-50
MICROS = 1_000_000
BURST = "user_id string, ad_id string, started long, ended double, click_count long, flagged boolean"


class Score:
    """The score of one user on one ad, and their burst if there is one. Times are in microseconds."""

    def __init__(self, threshold: float, half_life: float, score=0.0, at=0, started=None, clicks=0):
        self.threshold, self.half_life = threshold, half_life * MICROS
        self.score, self.at, self.started, self.clicks = score, at, started, clicks

    def faded_to(self, level: float) -> float:
        """When the score will have faded to ``level`` if no click follows."""
        return self.at + self.half_life * math.log2(self.score / level)

    def end(self) -> float:
        return self.faded_to(self.threshold / 2)

    def burst(self, flagged: bool) -> tuple:
        return self.started, self.end(), self.clicks, flagged

    def click(self, at: int, clicks: int) -> tuple | None:
        """Adds the clicks of one instant; returns the burst that had ended before them, if any."""
        over = None
        if self.started is not None and at >= self.end():
            over, self.started = self.burst(False), None
        self.score = self.score * 2 ** ((self.at - at) / self.half_life) + clicks
        self.at = at
        if self.started is not None:
            self.clicks += clicks
        elif self.score >= self.threshold:
            self.started, self.clicks = at, clicks
        return over


def _update(threshold: float, half_life: float):
    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user_id,) = key
        held = json.loads(state.get[0]) if state.exists else {}
        scores = {ad: Score(threshold, half_life, *values) for ad, values in held.items()}
        instants: dict[tuple[int, str], int] = {}
        for chunk in chunks:
            for (at, ad), n in chunk.groupby(["at", "ad_id"]).size().items():
                instants[int(at), ad] = instants.get((int(at), ad), 0) + int(n)
        rows, touched = [], set()
        for (at, ad), n in sorted(instants.items()):
            score = scores.setdefault(ad, Score(threshold, half_life))
            over = score.click(at, n)
            rows += [(ad, *over)] if over else []
            touched.add(ad)
        now = state.getCurrentWatermarkMs() * 1000
        timers = []
        for ad, score in list(scores.items()):
            if score.started is not None:
                over = score.end() <= now
                if over or ad in touched:
                    rows.append((ad, *score.burst(not over)))
                if over:
                    score.started = None
            forgotten = score.faded_to(FORGOTTEN)
            if forgotten <= now:
                del scores[ad]
            else:
                timers.append(forgotten if score.started is None else score.end())
        if scores:
            state.update((json.dumps({a: (s.score, s.at, s.started, s.clicks) for a, s in scores.items()}),))
            state.setTimeoutTimestamp(max(int(min(timers) // 1000), now // 1000) + 1)
        elif state.exists:
            state.remove()
        if rows:
            columns = [c.split()[0] for c in BURST.split(", ")]
            yield pd.DataFrame([(user_id, *row) for row in rows], columns=columns)

    return update


def start_bursts(raw: DataFrame, run: StreamRun, threshold: float = THRESHOLD,
                 half_life_seconds: float = HALF_LIFE_SECONDS, trigger: str | None = None) -> StreamingQuery:
    """Upserts every burst that begins, goes on or ends."""
    store = run.store("bursts", ["user_id", "ad_id", "started"])
    # Records arrive in the order of broker_time. The second keeps those of the latest instant in time.
    clicks = split_clicks(raw).withWatermark("broker_time", "1 second").select(
        "user_id", "ad_id", F.unix_micros("broker_time").alias("at"), "broker_time"
    )
    bursts = clicks.groupBy("user_id").applyInPandasWithState(
        _update(threshold, half_life_seconds), BURST, "scores string", "update", GroupStateTimeout.EventTimeTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch may report a burst twice; its last state ends last and is no longer flagged once over.
        state = F.struct("click_count", "ended", (~F.col("flagged")).alias("over"))
        last = batch.groupBy("user_id", "ad_id", "started").agg(F.max(state).alias("s"))
        store.write_batch(last.select("user_id", "ad_id", "started", "s.*"), batch_id)

    return start(bursts, run.checkpoint("bursts"), "update", write, trigger)


def bursts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All bursts with their start, duration and clicks; one still on has the end it has if no click follows."""
    return run.store("bursts", ["user_id", "ad_id", "started"]).latest(spark).select(
        "user_id", "ad_id", F.timestamp_micros("started").alias("started_at"),
        ((F.col("ended") - F.col("started")) / MICROS).alias("duration_seconds"), "click_count",
    )


def flagged_pairs(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The users and ads with a burst at present."""
    return run.store("bursts", ["user_id", "ad_id", "started"]).latest(spark).where("not over").select("user_id", "ad_id")
