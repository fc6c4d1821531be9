"""The raw feed: one Parquet table per source, with ``batch_no`` and ``line_no``.

Each feed table carries the monthly drop it came in (``batch_no``) and its
position in the feed (``line_no``, unique; smaller means earlier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feed table names, in load order, with the stored table each one becomes.
FEED_TO_STORED = {
    "shopper": "customer",
    "merchant": "supplier",
    "category": "category",
    "product": "product",
    "advert": "advertisement",
    "purchase": "orders",
    "order_line": "order_details",
    "delivery": "delivery",
    "payment": "transactions",
}
FEED_TABLES = tuple(FEED_TO_STORED)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One feed table as it arrived, read from ``<feed_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")
