"""Decoding of raw ad-click messages.

A message line reads ``<epoch ms> <area> <city> <user_id> <ad_id>``, fields
separated by single spaces. A line is a valid click when it is not null,
splits into at least five fields, the first is all ASCII digits and the next
four are non-empty. Extra fields are ignored. Anything else is rejected with
the first reason that applies: ``null``, ``short``, ``bad_time`` or
``empty_field``.

Everything here is a column expression, so it runs inside whole-stage
codegen and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK_FIELDS = ("area", "city", "user_id", "ad_id")

# "$" would also match before a closing newline.
DIGITS = r"^[0-9]+\z"

# The last epoch millisecond that a timestamp can hold.
LAST_MS = (2**63 - 1) // 1000


def _fields(line: Column) -> Column:
    # split() takes a pattern; a single blank is matched literally and the
    # limit of -1 keeps empty and trailing tokens.
    return F.split(line, " ", -1)


def reject_reason(line: Column) -> Column:
    """The reason a message line is not a valid click, or null if it is valid."""
    fields = _fields(line)
    empty_field = F.lit(False)
    for i in range(1, 5):
        empty_field = empty_field | (F.get(fields, i) == "")
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(F.size(fields) < 5, F.lit("short"))
        .when(~F.regexp_like(F.get(fields, 0), F.lit(DIGITS)), F.lit("bad_time"))
        .when(empty_field, F.lit("empty_field"))
    )


def split_clicks(ads_log: DataFrame, keep_line: bool = False) -> DataFrame:
    """The valid messages with their fields: record_id, broker_time, epoch_ms, event_time,
    area, city, user_id, ad_id.

    Validity is tested once, as a filter. A time too large for a timestamp
    leaves epoch_ms and event_time null. With ``keep_line`` the fields are also
    returned as one text, click_line, in which resent copies are equal.
    """
    fields = _fields(F.col("line"))
    clicks = ads_log.where(reject_reason(F.col("line")).isNull())
    number = F.get(fields, 0).try_cast("bigint")
    epoch_ms = F.when(number <= LAST_MS, number)
    return clicks.select(
        "record_id",
        "broker_time",
        epoch_ms.alias("epoch_ms"),
        F.timestamp_millis(epoch_ms).alias("event_time"),
        *[F.get(fields, i + 1).alias(name) for i, name in enumerate(CLICK_FIELDS)],
        *[_click_line(fields).alias("click_line")] * keep_line,
    )


def _click_line(fields: Column) -> Column:
    return F.array_join(F.slice(fields, 1, 5), " ")


def decode_clicks(ads_log: DataFrame, keep_epoch_ms: bool = False) -> DataFrame:
    """The valid clicks: record_id, broker_time, event_time, area, city, user_id, ad_id.

    Resent copies stay, as separate records. With ``keep_epoch_ms`` the click
    time is also returned as epoch milliseconds, for exact bucket arithmetic.
    """
    cols = ["record_id", "broker_time", "event_time", *CLICK_FIELDS]
    if keep_epoch_ms:
        cols.append("epoch_ms")
    return split_clicks(ads_log).select(*cols)


def reject_clicks(ads_log: DataFrame) -> DataFrame:
    """The messages that are not valid clicks: record_id, line, reason."""
    rows = ads_log.select("record_id", "line", reject_reason(F.col("line")).alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def click_lines(ads_log: DataFrame) -> DataFrame:
    """Valid clicks re-rendered as messages: record_id, value.

    The value is the first five fields of the line joined by single spaces, so
    extra fields and trailing blanks are dropped and decoding it gives the
    same click as decoding the original line.
    """
    fields = _fields(F.col("line"))
    return (
        ads_log.where(reject_reason(F.col("line")).isNull())
        .select("record_id", _click_line(fields).alias("value"))
    )
