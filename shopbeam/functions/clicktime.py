"""Time expressions over decoded clicks.

Click times arrive as epoch milliseconds. Days, hours and buckets are
computed from those integers, so they are exact and do not depend on the
session time zone; a day in another zone goes through ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def day_in_zone(epoch_ms: str = "epoch_ms", event_time: str = "event_time", zone: str = "UTC") -> Column:
    """The calendar day of a click in ``zone``."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.date_from_unix_date((F.col(epoch_ms) / F.lit(MS_PER_DAY)).cast("long").cast("int"))
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col(event_time).cast("timestamp_ntz"))
    return F.to_date(wall)


def floor_ms(epoch_ms: str, step_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``step_ms`` since the epoch."""
    return F.expr(f"({epoch_ms} div {int(step_ms)}) * {int(step_ms)}")


def floor_ms_col(epoch_ms: Column, step_ms: int) -> Column:
    """Like ``floor_ms`` for a column expression of epoch milliseconds."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(int(step_ms)))


def bucket_start(epoch_ms: str = "epoch_ms", bucket_ms: int = 10_000) -> Column:
    """Start of the epoch-aligned bucket holding the click, as a UTC instant."""
    return F.timestamp_millis(floor_ms(epoch_ms, bucket_ms))


def hour_start(epoch_ms: str = "epoch_ms") -> Column:
    """The click time truncated to the UTC hour."""
    return bucket_start(epoch_ms, MS_PER_HOUR)


def micro_batch(broker_time: str = "broker_time", seconds: int = 5) -> Column:
    """The micro-batch of a record: ``floor(unix seconds of broker_time / seconds)``."""
    return F.floor(F.unix_micros(F.col(broker_time)) / F.lit(seconds * 1_000_000)).cast("bigint")
