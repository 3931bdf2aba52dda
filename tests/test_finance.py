"""Charges by line, sales at each closing, standard spellings and the nightly run, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixture import ROWS, T0, d, with_changes, write_tables
from pyspark.sql import functions as F

from souqstar.plans import conform, finance
from souqstar.plans.warehouse import StarCheckError, read_star
from souqstar.schema import SOURCE_TABLE_NAMES
from souqstar.sources.tables import SourceTables, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_left_over_hundredths_go_to_the_largest_losses(spark, tmp_path):
    headers = [(o, d("2024-02-27"), "C1", "A1", "Web", "Card", "Delivered", True, T0) for o in ("O1", "O2", "O3")]
    line = lambda item, order, price: (item, order, "P1", 1, D(price), D("0.00"), "Fulfilled", T0)
    items = [line("I1", "O1", "1.00"), line("I2", "O1", "1.00"), line("I3", "O1", "1.00")]
    items += [line("I4", "O2", "0.00"), line("I5", "O2", "0.00"), line("I6", "O3", "5.00")]
    totals = [("O1", D("3.00"), D("0.02"), D("0.14"), D("1.00"), D("4.02")), ("O2", D("0.00"), D("0.05"), D("0.14"), D("0.00"), D("0.05"))]
    t = SourceTables(spark, write_tables(spark, str(tmp_path), with_changes(order_headers=headers, order_items=items, order_totals=totals)))
    charges = finance.order_charges(t.order_headers, t.order_items, t.order_totals)
    got = {row.order_item_id: (row.shipping_egp, row.vat_egp) for row in charges.collect()}
    assert [got[i] for i in ("I1", "I2", "I3")] == [(D("0.01"), D("0.34")), (D("0.01"), D("0.33")), (D("0.00"), D("0.33"))]
    assert [got[i] for i in ("I4", "I5", "I6")] == [(D("0.03"), D("0.00")), (D("0.02"), D("0.00")), (None, None)]
    root = str(tmp_path / "star")
    stored = _rows(finance.publish_order_charges(charges, t.order_totals, root))
    with pytest.raises(StarCheckError):
        finance.publish_order_charges(charges.where("order_item_id != 'I2'"), t.order_totals, root)
    assert _rows(read_table(spark, root, "fact_order_charges")) == stored


def test_closings_keep_what_was_known_then(spark, tmp_path):
    at = lambda month: dt.datetime(2024, month, 20)
    header = lambda order, status, month: (order, d("2024-01-05"), "C1", "A1", "Web", "Card", status, True, at(month))
    line = lambda item, order, n, month: (item, order, "P1", n, D("10.00"), D("0.00"), "Fulfilled", at(month))
    headers = [header("O1", "Shipped", 1), header("O1", "cancelled ", 4), header("O2", "Shipped", 2), header("O2", "Shipped", 2)]
    # I1 moves from O1 to O2 in March; I2 stays in O1, which is cancelled in April.
    items = [line("I1", "O1", 1, 1), line("I1", "O2", 1, 3), line("I2", "O1", 3, 1), line("I3", "O2", 2, 5)]
    t = SourceTables(spark, write_tables(spark, str(tmp_path), with_changes(order_headers=headers, order_items=items)))
    got = finance.sales_restatements(t.order_headers, t.order_items)
    january = d("2024-01-01")
    assert _rows(got) == [
        (january, d("2024-01-01"), D("40.00"), D("40.00")),
        (january, d("2024-04-01"), D("10.00"), D("-30.00")),
        (january, d("2024-05-01"), D("30.00"), D("20.00")),
    ]


def test_standard_spellings_keep_all_rows_and_settle(spark, tmp_path):
    statuses = ["Delivered", "delivered ", "Delivered", None, "SHIPPED", "shipped"]
    headers = [(f"O{i}", d("2024-01-05"), "C1", "A1", "Web", "Card", status, True, T0) for i, status in enumerate(statuses)]
    source, root = str(tmp_path / "source"), str(tmp_path / "conformed")
    t = SourceTables(spark, write_tables(spark, source, with_changes(order_headers=headers)))
    known = {row.given_value: row.standard_value for row in conform.conform_sources(t, root).where("column_name = 'order_status'").collect()}
    assert known == {"Delivered": "Delivered", "delivered ": "Delivered", "SHIPPED": "SHIPPED", "shipped": "SHIPPED"}
    after = SourceTables(spark, root)
    assert [row.order_status for row in after.order_headers.sort("order_id").collect()] == [known.get(status) for status in statuses]
    assert after.order_headers.columns == t.order_headers.columns
    assert all(after[name].count() == t[name].count() for name in SOURCE_TABLE_NAMES)
    before = {name: _rows(after[name]) for name in SOURCE_TABLE_NAMES}
    again = conform.conform_sources(after, root)
    assert again.where("given_value != standard_value").isEmpty()
    assert {name: _rows(after[name]) for name in SOURCE_TABLE_NAMES} == before


def _extracts(spark, folder):
    """The fixture's tables as pipe-separated files."""
    tables = SourceTables(spark, write_tables(spark, f"{folder}/given", ROWS))
    for name in SOURCE_TABLE_NAMES:
        rows = tables[name]
        text = [F.coalesce(F.col(c).cast("int" if kind == "boolean" else "string").cast("string"), F.lit("")) for c, kind in rows.dtypes]
        header = spark.createDataFrame([("|".join(rows.columns),)], "value string")
        header.union(rows.select(F.concat_ws("|", *text))).coalesce(1).write.text(f"{folder}/{name}.psv", lineSep="\r\n")
    return folder
