"""Picking the current version of rows that arrive more than once.

Extracts deliver a row again when it changes (a later landing timestamp) and
sometimes deliver an exact copy. The current version of a key is its row with
the latest timestamp; copies share key and timestamp, so any one of them will
do. The window is a ``row_number() = 1`` filter, which Spark evaluates with a
per-partition group limit before the shuffle, so repeated versions are
dropped map-side and only one row per key and partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Per order id, the header row with the latest ``ingested_at``."""
    return latest_version(order_headers, "order_id", "ingested_at")


def current_lines(order_items: DataFrame) -> DataFrame:
    """Per order item id, the line row with the latest ``ingested_at``."""
    return latest_version(order_items, "order_item_id", "ingested_at")


def current_customers(customers: DataFrame) -> DataFrame:
    """Per customer id, the row with the latest ``updated_at``."""
    return latest_version(customers, "customer_id", "updated_at")
