"""Run conditions and the inclusive time range on the action log.

A run of the batch jobs is described by a condition object such as
``{"startDate": "2026-03-03", "endDate": "2026-03-08", "targetPageFlow": "1,2,3"}``.
Each bound is optional: absent or blank means no bound. A bare date means
midnight. An action counts when ``start <= t <= end``, where ``t`` is its
``action_time`` read as a wall-clock timestamp; rows whose time does not
parse never count once a bound is set. The ``date`` column plays no part,
since late rows are filed under a later day.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the shop's reporting runs: the reporting week's range and the
# checkout page path.
DEFAULT_START = "2026-03-03"
DEFAULT_END = "2026-03-08"
DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)

_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d")


def parse_bound(value) -> str | None:
    """Normalize a bound to ``yyyy-MM-dd HH:mm:ss`` text, or None when unset."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    text = str(value).strip()
    if not text:
        return None
    for fmt in _FORMATS:
        try:
            return dt.datetime.strptime(text, fmt).strftime("%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def parse_path(value) -> tuple[int, ...]:
    """A page path from ``"1,2,3"`` text or a sequence of page ids."""
    if value is None:
        return DEFAULT_PATH
    if isinstance(value, str):
        return tuple(int(p) for p in value.split(",") if p.strip())
    return tuple(int(p) for p in value)


@dataclass(frozen=True)
class Condition:
    """Parameters of one batch run: time bounds and the target page path."""

    start: str | None = DEFAULT_START
    end: str | None = DEFAULT_END
    path: tuple[int, ...] = field(default=DEFAULT_PATH)

    def __post_init__(self):
        object.__setattr__(self, "start", parse_bound(self.start))
        object.__setattr__(self, "end", parse_bound(self.end))
        object.__setattr__(self, "path", parse_path(self.path))

    @classmethod
    def from_json(cls, text: str) -> "Condition":
        """Read ``startDate``, ``endDate`` and ``targetPageFlow`` from a condition object.

        A key that is missing keeps its default; a key present with null or
        blank text means no bound.
        """
        obj = json.loads(text)
        return cls(
            start=obj.get("startDate", DEFAULT_START),
            end=obj.get("endDate", DEFAULT_END),
            path=obj.get("targetPageFlow", DEFAULT_PATH),
        )


def action_time() -> Column:
    """``action_time`` read as a wall-clock timestamp; null when it does not parse."""
    return F.col("action_time").try_cast("timestamp_ntz")


def in_range(t: Column, start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """Inclusive range predicate on a wall-clock timestamp column."""
    lo, hi = parse_bound(start), parse_bound(end)
    pred = F.lit(True)
    if lo is not None:
        pred = pred & (t >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        pred = pred & (t <= F.lit(hi).cast("timestamp_ntz"))
    return pred
