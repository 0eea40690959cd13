"""Readers for the shop's tables and decoders for raw ad-click messages."""

from shopbeam.sources.clicks import decode_clicks, reject_clicks, split_clicks
from shopbeam.sources.tables import (
    SCHEMAS,
    read_actions,
    read_ads_log,
    read_blacklist_seed,
    read_cities,
    read_products,
    read_table,
    read_users,
)

__all__ = [
    "SCHEMAS",
    "decode_clicks",
    "reject_clicks",
    "split_clicks",
    "read_actions",
    "read_ads_log",
    "read_blacklist_seed",
    "read_cities",
    "read_products",
    "read_table",
    "read_users",
]
