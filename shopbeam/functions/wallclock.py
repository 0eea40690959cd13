"""Parts of wall-clock times, free of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_start(t: Column, unit: str) -> Column:
    """The start of the hour or minute of ``t``, a timestamp_ntz of whole seconds, in the same type.

    ``date_trunc`` would turn it into an instant of the session's zone, where
    hours are missing or repeated when daylight saving begins or ends.
    """
    minutes = {"hour": F.minute(t), "minute": F.lit(0)}[unit]
    return t - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.second(t))


def wall_clock_ms(t: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of ``t``, a timestamp_ntz that clocks in ``zone`` showed, whatever the session's zone."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), t)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)
