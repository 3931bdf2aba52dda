"""Checks that guard the stored reports and the load audit, and the plan of the version lookup."""

from __future__ import annotations

import pytest
from fixture import with_changes, write_tables
from pyspark.sql import functions as F

from souqstar.plans import star_facts, warehouse
from souqstar.plans.warehouse import StarCheckError, read_star
from souqstar.sources.tables import SourceTables, read_table, table_exists


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    base = write_tables(spark, str(tmp_path_factory.mktemp("source")), with_changes())
    return SourceTables(spark, base), read_star(spark, warehouse.star_root(spark, base))


def test_a_report_that_disagrees_stops_all_six(spark, market, tmp_path, monkeypatch):
    _, star = market
    root = str(tmp_path)
    before = sorted(map(tuple, star_facts.refresh_reports(star, root).collect()), key=repr)
    dear = {**star, "fact_sales": star["fact_sales"].withColumn("revenue_egp", F.expr("cast(revenue_egp * 2 as decimal(18,2))"))}
    report, levels = star_facts.REPORTS["channel"]
    monkeypatch.setitem(star_facts.REPORTS, "channel", (lambda facts: report(facts.where("channel = 'Web'")), levels))
    with pytest.raises(StarCheckError):
        star_facts.refresh_reports(dear, root)
    assert sorted(map(tuple, star_facts.read_reports(spark, root).collect()), key=repr) == before
    assert {row[0] for row in before} == set(star_facts.REPORTS)


def test_audit_names_the_lines_left_out(spark, market, tmp_path):
    t, star = market
    rows = {row.outcome: row for row in star_facts.fact_load_audit(t, star, str(tmp_path)).collect()}
    assert tuple(rows) != () and set(rows) == set(star_facts.OUTCOMES)
    assert rows["loaded"].lines == 4 and rows["cancelled"].lines == 1 and sum(row.lines for row in rows.values()) == 5
    assert [row.order_item_id for row in read_table(spark, str(tmp_path), "left_out_lines").collect()] == ["I5"]
    # The audit counts stored outcomes, so they are not worked out a second time.
    stored = read_table(spark, str(tmp_path), "line_outcomes").groupBy("outcome").count().collect()
    assert {row[0]: row[1] for row in stored} == {"loaded": 4, "cancelled": 1}
    with pytest.raises(StarCheckError):
        star_facts.fact_load_audit(t, {**star, "fact_sales": star["fact_sales"].where("order_item_id != 'I1'")}, str(tmp_path))
    assert table_exists(spark, str(tmp_path), "fact_load_audit")


def test_versions_are_found_without_a_nested_loop(spark, market):
    t, star = market
    plan = star_facts.fact_customer_version(star, t.customers)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
