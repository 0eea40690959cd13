"""shopbeam: clickstream and ad-click analytics for an online shop, on Spark.

Batch jobs rank product categories, products and sessions, and measure page to
page conversion over the page-action log. Streaming jobs keep running click
totals per day, area, city and ad, rank each area's top ads, track short-term
click trends and maintain a self-updating click-fraud blacklist.

Every job is a function from DataFrames to a DataFrame; reading and writing
stay at the edges (``shopbeam.sources``, ``shopbeam.sinks``).
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "sinks", "streaming"]
