"""Exact money arithmetic on decimal columns; money never becomes a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Narrow to the stored money type, decimal(18,2)."""
    return _c(col).cast("decimal(18,2)")


def line_revenue(quantity="quantity", unit_price="unit_price_egp") -> Column:
    """Quantity times unit price as an exact decimal; the discount is not applied."""
    return _c(quantity) * _c(unit_price)


def line_cost(quantity="quantity", unit_cost="unit_cost_egp") -> Column:
    """Quantity times the product's current unit cost."""
    return _c(quantity) * _c(unit_cost)


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` as a decimal rounded half up to ``scale``
    places; NULL when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(38,18)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(38,0)")
    return F.round(num / den, scale)


def rounded_ratio(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """:func:`ratio` cast to ``decimal(precision, scale)``."""
    return ratio(numerator, denominator, scale).cast(f"decimal({precision},{scale})")
