"""Updates of the published star: keys stay, results equal a full build, stops change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixture import ROWS, T0, d, with_changes, write_tables
from oracle import compare, duckdb_connection

from souqstar.plans import star_updates, warehouse
from souqstar.schema import SOURCE_TABLES
from souqstar.sources.tables import SourceTables

LATER = T0 + dt.timedelta(days=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_incremental_load_matches_reference_sql(spark, data_root, name):
    path = f"{data_root}/{name}"
    got, want = compare(
        star_updates.star_incremental_load_job(spark, path), duckdb_connection(path), star_updates.STAR_INCREMENTAL_LOAD_SQL
    )
    assert got == want


def content(star):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in star.items()}


def without_keys(star):
    """The fact with ids instead of the keys that may differ from a full build."""
    fact = warehouse.star_rows(star, "customer_id")
    return sorted(map(tuple, fact.drop("sales_key", "customer_key").select("order_item_id", *sorted(set(fact.columns) - {"order_item_id", "sales_key", "customer_key"})).collect()), key=repr)


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    """A star of the small marketplace, and new rows for it."""
    base, root = (str(tmp_path_factory.mktemp(name)) for name in ("source", "star"))
    # The last customer is not known at first.
    write_tables(spark, base, with_changes(customers=ROWS["customers"][:2], order_headers=[*ROWS["order_headers"], ("O6", d("2024-03-09"), "C3", "A4", "Web", "Card", "Pending", False, T0)], order_items=[*ROWS["order_items"], ("I6", "O6", "P3", 1, D("9.99"), D("0.00"), "Fulfilled", T0)]))
    t = SourceTables(spark, base)
    first = content(star_updates.update_star(t, t.order_headers, t.order_items, t.customers, root))
    frame = lambda name, rows: spark.createDataFrame(rows, t[name].schema)
    batch = (
        # One order is cancelled and another one no longer.
        frame("order_headers", [
            ("O1", d("2024-02-27"), "C1", "A1", "Web", "Card", "Cancelled", False, LATER),
            ("O4", d("2024-03-02"), "C2", "A3", "Web", "Card", "Shipped", False, LATER),
        ]),
        # A line moves to another order, and an old version of a line comes late.
        frame("order_items", [
            ("I3", "O3", "P2", 3, D("25.00"), D("50.00"), "Fulfilled", LATER),
            ("I4", "O3", "P1", 7, D("99.00"), D("1.00"), "Fulfilled", T0 - dt.timedelta(days=1)),
            ("I0", "O3", "P3", 2, D("9.99"), D("0.00"), "Fulfilled", LATER),
        ]),
        frame("customers", [("C3", "Nour", "Hany", "F", "01000000003", "c3@example.com", d("2024-01-10"), False, 2000, "Consumer", LATER)]),
    )
    return t, root, first, batch


def test_updates_keep_keys_and_equal_a_full_build(spark, updated, tmp_path, monkeypatch):
    t, root, first, batch = updated
    assert [row[:2] for row in first["fact_sales"]] == [(1, "I1"), (2, "I2"), (3, "I3"), (4, "I4")]
    # A run that stops before it publishes, or fails its checks, leaves the old star.
    for module, step in ((star_updates.TableSet, "publish"), (star_updates, "check_star")):
        with monkeypatch.context() as patch:
            patch.setattr(module, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                star_updates.update_star(t, *batch, root)
        assert content(warehouse.read_star(spark, root)) == first
    star = star_updates.update_star(t, *batch, root)
    keys = {row.order_item_id: row.sales_key for row in star["fact_sales"].collect()}
    assert keys == {"I3": 3, "I4": 4, "I0": 5, "I5": 6, "I6": 7}
    # The same rows again change nothing.
    second = content(star)
    assert content(star_updates.update_star(t, *batch, root)) == second
    # A full build of all rows has the same rows but for the keys.
    base = str(tmp_path / "all")
    everything = {name: t[name] for name in SOURCE_TABLES}
    for name, more in zip(("order_headers", "order_items", "customers"), batch):
        everything[name] = everything[name].union(more)
    for name, table in everything.items():
        table.write.parquet(f"{base}/{name}.parquet")
    warehouse.build_warehouse(spark, base, str(tmp_path / "full"))
    full = warehouse.read_star(spark, str(tmp_path / "full"))
    assert without_keys(warehouse.read_star(spark, root)) == without_keys(full)
    # The key of a removed line is not given out again, though its line comes back.
    back = spark.createDataFrame([("O1", d("2024-02-27"), "C1", "A1", "Web", "Card", "Delivered", True, LATER + dt.timedelta(days=1))], batch[0].schema)
    star = star_updates.update_star(t, back, batch[1].limit(0), batch[2].limit(0), root)
    keys = {row.order_item_id: row.sales_key for row in star["fact_sales"].collect()}
    assert keys == {"I3": 3, "I4": 4, "I0": 5, "I5": 6, "I6": 7, "I1": 8, "I2": 9}
