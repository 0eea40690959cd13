"""Typing the raw action log for loading into a managed table.

``date`` becomes a date and ``action_time`` a wall-clock timestamp; rows
where either does not parse are set apart for quarantine. Click ids of -1
become null, and each comma-separated id list becomes an array of its
non-empty tokens, in order (null stays null, empty text gives an empty
array). Everything is one projection, so loading is a single scan and write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.functions.actions import id_tokens
from shopbeam.functions.timerange import action_time

LISTS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def _no_sentinel(col: str) -> F.Column:
    return F.when(F.col(col) != -1, F.col(col)).alias(col)


def typed_actions(actions: DataFrame) -> DataFrame:
    """The action log with typed columns plus ``parsed``: whether date and action_time parsed."""
    date = F.col("date").try_cast("date")
    t = action_time()
    return actions.select(
        "action_id",
        date.alias("date"),
        "user_id",
        "session_id",
        "page_id",
        t.alias("action_time"),
        "search_keyword",
        _no_sentinel("click_category_id"),
        _no_sentinel("click_product_id"),
        *[id_tokens(c).alias(c) for c in LISTS],
        "city_id",
        (date.isNotNull() & t.isNotNull()).alias("parsed"),
    )


def loadable_actions(actions: DataFrame) -> DataFrame:
    """Typed rows whose date and action_time parse."""
    return typed_actions(actions).where("parsed").drop("parsed")


def quarantined_actions(actions: DataFrame) -> DataFrame:
    """Raw rows whose date or action_time does not parse."""
    t = action_time()
    return actions.where(F.col("date").try_cast("date").isNull() | t.isNull())
