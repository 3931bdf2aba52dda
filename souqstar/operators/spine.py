"""Date bounds and gap-free date spines.

The spine is generated from the one-row bounds with ``sequence`` and
``explode`` in a single step, so its size depends only on the span of days
(about 1,100 for three years), never on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, col: str = "order_date") -> DataFrame:
    """One row: ``start_date`` = min and ``end_date`` = max of ``col``
    (both NULL for an empty input)."""
    return df.agg(F.min(col).alias("start_date"), F.max(col).alias("end_date"))


def date_spine(bounds: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, as column ``date``.
    NULL bounds give no rows."""
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day"))).alias("date")
    )
