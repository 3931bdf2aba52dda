"""Exact results on the hand-made fixture and its edge variants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture import ROWS, T0, d, with_changes, write_tables
from souqstar.plans import operations, reports, sales, warehouse
from souqstar.sources.tables import SourceTables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))
    write_tables(spark, root)
    return SourceTables(spark, root)


def variant(spark, tmp_path_factory, **changes):
    root = str(tmp_path_factory.mktemp("variant"))
    write_tables(spark, root, with_changes(**changes))
    return SourceTables(spark, root)


def test_sales_kpis(tables):
    row = sales.sales_kpis(tables.order_headers, tables.order_items).first()
    assert row["gmv"] == D("404.00")
    assert row["orders"] == 3
    assert row["aov"] == D("134.666667")


def test_sales_by_governorate_sorted(tables):
    rows = sales.sales_by_governorate(tables.order_headers, tables.order_items, tables.addresses).collect()
    assert [(r.governorate, r.sales) for r in rows] == [
        ("Cairo", D("230.00")),
        ("Giza", D("99.00")),
        ("South Sinai", D("75.00")),
    ]


def test_sales_for_governorate(tables):
    rows = sales.sales_for_governorate(tables.order_headers, tables.order_items, tables.addresses).collect()
    assert [(r.governorate, r.sales) for r in rows] == [("South Sinai", D("75.00"))]


def test_return_rate(tables):
    row = sales.return_rate(tables.order_headers, tables.order_items, tables.item_returns).first()
    assert row["return_rate"] == D("0.666666666667")


def test_order_line_detail(tables):
    df = sales.order_line_detail(
        tables.order_headers, tables.order_items, tables.products, tables.subcategories, tables.categories
    )
    assert df.count() == 5
    assert len(df.columns) == 28


def test_dimensions(tables):
    assert warehouse.dim_date(tables.order_headers).count() == 5
    leap = warehouse.dim_date(tables.order_headers).where("date_key = 20240229").first()
    assert (leap.month_name, leap.day_name) == ("February", "Thursday")
    assert warehouse.dim_customer(tables.customers).count() == 3
    assert warehouse.dim_seller(tables.sellers).count() == 2
    assert warehouse.dim_geo(tables.addresses).count() == 4
    assert warehouse.dim_product(tables.products, tables.subcategories, tables.categories).count() == 3


def test_fact_measures_and_keys(spark, tables, tmp_path):
    root = str(tmp_path)
    warehouse.build_warehouse(spark, tables.root, root).collect()
    star = warehouse.read_star(spark, root)
    fact = {r.order_item_id: r for r in star["fact_sales"].collect()}
    assert sorted(fact) == ["I1", "I2", "I3", "I4"]
    assert (fact["I1"].revenue_egp, fact["I1"].cost_egp, fact["I1"].gross_profit_egp) == (
        D("180.00"),
        D("120.00"),
        D("60.00"),
    )
    assert fact["I3"].gross_profit_egp == D("-15.00")
    assert [fact[k].sales_key for k in ["I1", "I2", "I3", "I4"]] == [1, 2, 3, 4]
    total = sum(r.revenue_egp for r in fact.values())
    assert total == sales.sales_kpis(tables.order_headers, tables.order_items).first()["gmv"]


def test_rebuild_is_identical(spark, tables, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    warehouse.build_warehouse(spark, tables.root, first).collect()
    warehouse.build_warehouse(spark, tables.root, second).collect()
    for name in warehouse.STAR_NAMES:
        a = sorted(warehouse.read_star(spark, first)[name].collect())
        b = sorted(warehouse.read_star(spark, second)[name].collect())
        assert a == b, name


def test_rebuild_in_place_keeps_one_star(spark, tables, tmp_path):
    root = str(tmp_path)
    warehouse.build_warehouse(spark, tables.root, root).collect()
    counts = {r.table: r.rows for r in warehouse.build_warehouse(spark, tables.root, root).collect()}
    assert counts["fact_sales"] == 4


def test_reports_sum_to_gmv(tables):
    facts = warehouse.sales_facts(tables)
    for report in (
        reports.sales_by_date,
        reports.sales_by_segment,
        reports.sales_by_geography,
        reports.sales_by_seller,
        reports.sales_by_product_hierarchy,
        reports.sales_by_channel,
    ):
        assert sum(r.revenue_egp for r in report(facts).collect()) == D("404.00")


def test_rollup_grand_total(tables):
    rows = reports.sales_rollup(warehouse.sales_facts(tables)).where("level = 7").collect()
    assert len(rows) == 1 and rows[0].revenue_egp == D("404.00")


def test_cancelled_with_trailing_blank_is_excluded(spark, tmp_path_factory):
    headers = [r if r[0] != "O4" else r[:6] + ("cancelled ",) + r[7:] for r in ROWS["order_headers"]]
    t = variant(spark, tmp_path_factory, order_headers=headers)
    row = sales.sales_kpis(t.order_headers, t.order_items).first()
    assert row["gmv"] == D("404.00")


def test_everything_cancelled(spark, tmp_path_factory):
    headers = [r[:6] + ("Cancelled",) + r[7:] for r in ROWS["order_headers"]]
    t = variant(spark, tmp_path_factory, order_headers=headers)
    row = sales.sales_kpis(t.order_headers, t.order_items).first()
    assert (row["gmv"], row["orders"], row["aov"]) == (None, 0, None)
    assert sales.sales_by_governorate(t.order_headers, t.order_items, t.addresses).count() == 0
    assert sales.return_rate(t.order_headers, t.order_items, t.item_returns).first()[0] is None
    assert warehouse.dim_date(t.order_headers).count() == 5


def test_no_returns_gives_zero_rate(spark, tmp_path_factory):
    t = variant(spark, tmp_path_factory, item_returns=[])
    assert sales.return_rate(t.order_headers, t.order_items, t.item_returns).first()[0] == D("0E-12")


def test_no_orders(spark, tmp_path_factory):
    t = variant(spark, tmp_path_factory, order_headers=[], order_items=[], item_returns=[])
    assert warehouse.dim_date(t.order_headers).count() == 0
    assert warehouse.sales_facts(t).count() == 0


def test_later_version_wins(spark, tmp_path_factory):
    later = T0 + dt.timedelta(days=1)
    # O1 is cancelled by a later extract; I3 is corrected to one unit.
    headers = ROWS["order_headers"] + [("O1", dt.date(2024, 2, 27), "C1", "A1", "Web", "Card", "Cancelled", True, later)]
    items = ROWS["order_items"] + [("I3", "O2", "P2", 1, D("25.00"), D("50.00"), "Fulfilled", later)]
    t = variant(spark, tmp_path_factory, order_headers=headers, order_items=items)
    row = sales.sales_kpis(t.order_headers, t.order_items).first()
    assert row["gmv"] == D("124.00")
    assert row["orders"] == 2


def test_operations_on_fixture(tables):
    recon = {r.order_id for r in operations.order_totals_reconciliation(
        tables.order_headers, tables.order_items, tables.order_totals).collect()}
    assert recon == {"O3", "O4"}
    pay = {r.order_id: r.issue for r in operations.payment_reconciliation(tables.order_headers, tables.payments).collect()}
    assert pay == {"O2": "flag_without_payment", "O5": "flag_without_payment"}
    refunds = operations.refund_vs_line_value(tables.order_items, tables.item_returns).collect()
    assert [(r.order_item_id, r.refunded) for r in refunds] == []


def test_order_upsert_is_idempotent_and_takes_late_rows(spark, tables, tmp_path):
    from souqstar.plans import incremental

    root = str(tmp_path)
    later = T0 + dt.timedelta(days=400)
    # A late extract of an old order and an exact repeat of an existing row.
    batch_rows = [
        ("O2", dt.date(2024, 2, 29), "C1", "A2", "App", "Cash", "Returned", True, later),
        ROWS["order_headers"][0],
    ]
    batch = spark.createDataFrame(batch_rows, tables.order_headers.schema)
    stored = incremental.store_current_orders(tables.order_headers, root)
    once = sorted(incremental.order_upsert(stored, batch, root).collect())
    again = incremental.read_table(spark, root, "current_orders").select(*incremental.ORDER_COLUMNS)
    twice = sorted(incremental.order_upsert(again, batch, root).collect())
    assert once == twice
    assert {r.order_id: r.order_status for r in once}["O2"] == "Returned"
    assert len(once) == 5


def test_customer_history_merge_matches_full_build(spark, tables, tmp_path):
    from souqstar.plans import incremental

    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    more = [
        ("C1", "Mona", "Adel", "F", "01000000009", "c1@example.com", d("2023-05-01"), True, 1990, "Consumer", t1),
        ("C1", "Mona", "Adel", "F", "01000000009", "c1@example.com", d("2023-05-01"), False, 1990, "Consumer", t2),
        ("C2", "عمر", "سامي", "M", "01000000002", "c2@example.com", d("2023-06-15"), False, 1985, None, t2),
    ]
    new_rows = spark.createDataFrame(more, tables.customers.schema)
    incremental.merge_customer_history(tables.customers, str(tmp_path))
    merged = sorted(incremental.merge_customer_history(new_rows, str(tmp_path)).collect())
    # The same batch again changes nothing.
    assert sorted(incremental.merge_customer_history(new_rows, str(tmp_path)).collect()) == merged
    full = sorted(incremental.customer_versions(tables.customers.unionByName(new_rows)).collect())
    assert merged == full
    c1 = [r for r in full if r.customer_id == "C1"]
    assert [(r.version, r.is_prime, r.is_current) for r in c1] == [(1, True, False), (2, False, True)]
