"""A small hand-made marketplace with exactly known results.

Five orders, five lines and four return claims; among them a leap day, a
cancelled order, an order without lines, a line with two claims, a claim
without refund or date, and an order shipped to a non-default address.
All names, ids, phones and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from souqstar.schema import SOURCE_TABLES

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


ROWS = {
    "customers": [
        ("C1", "Mona", "Adel", "F", "01000000001", "c1@example.com", d("2023-05-01"), True, 1990, "Consumer", T0),
        ("C2", "عمر", "سامي", "M", "01000000002", "c2@example.com", d("2023-06-15"), False, 1985, "Business", T0),
        ("C3", "Nour", "Hany", "F", "01000000003", "c3@example.com", d("2024-01-10"), False, 2000, "Consumer", T0),
    ],
    "addresses": [
        ("A1", "C1", "Cairo", "Cairo", "Zone 1, East", "01234", True),
        ("A2", "C1", "South Sinai", "Dahab", "Assalah", "46617", False),
        ("A3", "C2", "Giza", "Giza", "Dokki", "12611", True),
        ("A4", "C3", "Giza", "Giza", "Dokki", "12611", True),
    ],
    "sellers": [
        ("S1", "Nile Trading, Ltd", "Marketplace", d("2022-01-01"), D("4.50")),
        ("S2", '"Lotus" Goods', "Retail", d("2022-03-01"), D("3.75")),
    ],
    "categories": [("K1", "Electronics"), ("K2", "Home")],
    "subcategories": [("B1", "K1", "Screens"), ("B2", "K2", "Kitchen"), ("B3", "K2", "Garden")],
    "products": [
        ("P1", "SKU-1", '24" Monitor', "Acme", "B1", "S1", D("60.00"), D("100.00"), True, 24),
        ("P2", "SKU-2", "Kettle", "Brio", "B2", "S2", D("30.00"), D("50.00"), False, 12),
        ("P3", "SKU-3", "Pan", "Brio", "B2", "S2", D("5.00"), D("9.99"), False, 0),
    ],
    "order_headers": [
        ("O1", d("2024-02-27"), "C1", "A1", "Web", "Card", "Delivered", True, T0),
        ("O2", d("2024-02-29"), "C1", "A2", "App", "Cash", "Delivered", True, T0),
        ("O3", d("2024-03-01"), "C2", "A3", "App", "Card", "Shipped", False, T0),
        ("O4", d("2024-03-02"), "C2", "A3", "Web", "Card", "Cancelled", False, T0),
        ("O5", d("2024-03-01"), "C2", "A3", "Web", "Cash", "Delivered", True, T0),
    ],
    "order_items": [
        ("I1", "O1", "P1", 2, D("90.00"), D("10.00"), "Fulfilled", T0),
        ("I2", "O1", "P2", 1, D("50.00"), D("0.00"), "Cancelled", T0),
        ("I3", "O2", "P2", 3, D("25.00"), D("50.00"), "Fulfilled", T0),
        ("I4", "O3", "P1", 1, D("99.00"), D("1.00"), "Fulfilled", T0),
        ("I5", "O4", "P1", 5, D("100.00"), D("0.00"), "Cancelled", T0),
    ],
    "order_totals": [
        ("O1", D("230.00"), D("20.00"), D("0.14"), D("32.20"), D("282.20")),
        ("O2", D("75.00"), D("0.00"), D("0.14"), D("10.50"), D("85.50")),
    ],
    "payments": [
        ("Y1", "O1", "Card", d("2024-02-27"), "Paid", None, T0),
        ("Y2", "O3", "Card", None, "Failed", "Declined", T0),
    ],
    "shipments": [
        ("H1", "O1", "Swift", d("2024-02-28"), d("2024-03-01"), "Delivered", T0),
        ("H2", "O3", "Swift", d("2024-03-02"), None, "InTransit", T0),
    ],
    "item_returns": [
        ("R1", "I1", d("2024-03-05"), "Damaged", D("90.00"), "Refunded", T0),
        ("R2", "I1", d("2024-03-06"), "Damaged", D("90.00"), "Refunded", T0),
        ("R3", "I3", None, "Changed mind", None, "Rejected", T0),
        ("R4", "I4", d("2024-03-07"), "Late", D("99.00"), "Refunded", T0),
    ],
}


def write_tables(spark: SparkSession, root: str, rows: dict | None = None) -> str:
    """Write each table as ``<root>/<name>.parquet`` with its declared schema."""
    rows = rows or ROWS
    for name, spec in SOURCE_TABLES.items():
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in spec.struct()])
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def with_changes(**tables) -> dict:
    """A copy of the fixture with some tables replaced."""
    out = {k: list(v) for k, v in ROWS.items()}
    out.update(tables)
    return out
