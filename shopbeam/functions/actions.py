"""Column expressions over page actions: their kind and the items they touch.

An action is one of four kinds, tested in order: a click when
``click_category_id`` is neither -1 nor null, else an order when
``order_category_ids`` is not null, else a payment when ``pay_category_ids``
is not null, else none (a search or a plain page view). The kind decides
which id columns an action contributes: a click its clicked id, an order or
a payment every token of its comma-separated id list. Empty tokens are
dropped; other tokens count per occurrence, as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY, NONE = "click", "order", "pay", "none"


def is_click() -> Column:
    c = F.col("click_category_id")
    return c.isNotNull() & (c != -1)


def kind() -> Column:
    """The action's kind: 'click', 'order', 'pay' or 'none'."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
        .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY))
        .otherwise(F.lit(NONE))
    )


def id_tokens(col: str | Column) -> Column:
    """Non-empty comma-separated tokens of an id list, in order; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(c, ",", -1), "")


def item_ids(item: str = "category") -> Column:
    """The ids an action contributes, as text, under its kind.

    ``item`` is ``"category"`` or ``"product"``. A click gives its clicked id
    (none if that id is -1 or null), an order or a payment the tokens of its
    list; other actions give an empty array.
    """
    clicked = F.col(f"click_{item}_id")
    click_ids = F.when(clicked.isNotNull() & (clicked != -1), F.array(clicked.cast("string")))
    empty = F.array().cast("array<string>")
    return (
        F.when(is_click(), F.coalesce(click_ids, empty))
        .when(F.col("order_category_ids").isNotNull(),
              F.coalesce(id_tokens(f"order_{item}_ids"), empty))
        .when(F.col("pay_category_ids").isNotNull(),
              F.coalesce(id_tokens(f"pay_{item}_ids"), empty))
        .otherwise(empty)
    )


def kind_counts(kind_col: str = "kind") -> list[Column]:
    """click_count, order_count and pay_count over rows tagged with a kind."""
    k = F.col(kind_col)
    return [
        F.count_if(k == CLICK).alias("click_count"),
        F.count_if(k == ORDER).alias("order_count"),
        F.count_if(k == PAY).alias("pay_count"),
    ]
