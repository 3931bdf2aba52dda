"""Safe replacement of tables, partitions and the star."""

from __future__ import annotations

import datetime as dt

import pytest
from fixture import ROWS, with_changes, write_tables
from pyspark.sql import functions as F
from test_plans import plan_text

from souqstar.plans import incremental, warehouse
from souqstar.sources import table_sets, tables
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables, read_table, replace_partitions, replace_table


def test_replace_table_never_appends(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.createDataFrame([(1,), (2,)], "k int"), root, "t")
    again = replace_table(spark.createDataFrame([(3,)], "k int"), root, "t")
    assert [r.k for r in again.collect()] == [3]


def test_replace_partitions_touches_only_listed(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(1, "a", 202401), (2, "b", 202402), (3, "c", 202403)], "k int, v string, m int")
    replace_partitions(spark, first, root, "t", "m", [], cluster_by="k")
    # Rewrite 202402 (k=2 changes), empty 202403, add 202404; 202401 is not listed.
    content = spark.createDataFrame([(2, "B", 202402), (4, "d", 202404)], "k int, v string, m int")
    replace_partitions(spark, content, root, "t", "m", [202402, 202403, 202404], cluster_by="k")
    got = sorted((r.k, r.v, r.m) for r in read_table(spark, root, "t").collect())
    assert got == [(1, "a", 202401), (2, "B", 202402), (4, "d", 202404)]


class Stopped(Exception):
    """Stands for a job that ends at this point."""


def stop(*_args, **_kwargs):
    raise Stopped


STEPS = ["_write", "publish"]


@pytest.mark.parametrize("step", STEPS)
def test_stopped_publish_leaves_the_old_content(spark, tmp_path, monkeypatch, step):
    root, schema = str(tmp_path), "k int, m int"
    replace_table(spark.createDataFrame([(1, 1)], schema), root, "whole")
    replace_partitions(spark, spark.createDataFrame([(1, 1), (2, 2)], schema), root, "months", "m", [])
    more = spark.createDataFrame([(3, 1), (4, 3)], schema)
    with monkeypatch.context() as patch:
        patch.setattr(tables, step, stop)
        with pytest.raises(Stopped):
            replace_table(more, root, "whole")
        with pytest.raises(Stopped):
            replace_partitions(spark, more, root, "months", "m", [1, 3])
    rows = lambda name: sorted((r.k, r.m) for r in read_table(spark, root, name).collect())
    assert rows("whole") == [(1, 1)] and rows("months") == [(1, 1), (2, 2)]
    replace_partitions(spark, more, root, "months", "m", [1, 3])
    assert rows("months") == [(2, 2), (3, 1), (4, 3)]


def test_second_of_two_writers_fails(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.createDataFrame([(1,)], "k int"), root, "t")
    version = tables.current_version(spark, root, "t")
    tables.publish(spark, root, "t", version, after=1)
    with pytest.raises(RuntimeError):
        tables.publish(spark, root, "t", version, after=1)


def test_old_versions_go_after_some_publishes(spark, tmp_path):
    root = str(tmp_path)
    for k in range(tables.KEPT + 3):
        replace_table(spark.createDataFrame([(k,)], "k int"), root, "t")
    assert len(list((tmp_path / "_versions" / "t").glob("version=*"))) == tables.KEPT
    assert read_table(spark, root, "t").first().k == tables.KEPT + 2


def test_failed_build_leaves_the_star(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_tables(spark, source, ROWS)
    before = {r.table: r.rows for r in warehouse.build_warehouse(spark, source, out).collect()}
    for step in ("check_star", "publish"):
        with monkeypatch.context() as patch:
            patch.setattr(warehouse, step, stop)
            with pytest.raises(Stopped):
                warehouse.build_warehouse(spark, source, out)
        assert {name: df.count() for name, df in warehouse.read_star(spark, out).items()} == before


def test_star_with_a_dangling_key_is_refused(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_tables(spark, source, ROWS)
    warehouse.build_warehouse(spark, source, out)
    star = warehouse.read_star(spark, out)
    star["dim_customer"] = star["dim_customer"].limit(0)
    with pytest.raises(warehouse.StarCheckError):
        warehouse.check_star(star)


@pytest.mark.parametrize("days", [1, 3])
def test_line_that_changes_order_is_loaded_once(spark, tmp_path, days):
    # Line I1 moves from O1 to O2, before or after the cutoff; then O1 arrives again.
    source, early = str(tmp_path / "source"), ROWS["order_headers"][0][-1]
    line = next(row for row in ROWS["order_items"] if row[0] == "I1")
    header = next(row for row in ROWS["order_headers"] if row[0] == line[1])
    moved = (line[0], "O2", *line[2:-1], early + dt.timedelta(days=days))
    again = (*header[:-1], early + dt.timedelta(days=4))
    changes = with_changes(order_headers=[*ROWS["order_headers"], again], order_items=[*ROWS["order_items"], moved])
    write_tables(spark, source, changes)
    cutoff = (early + dt.timedelta(days=2)).strftime("%Y-%m-%d %H:%M:%S")
    t = SourceTables(spark, source)
    got = incremental.fact_incremental_load(spark, source, str(tmp_path / "out"), cutoff)
    want = incremental.fact_rows(t, t.order_headers, t.order_items)
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())
    assert got.where("order_item_id = 'I1'").select("order_id").collect() == [("O2",)]


def test_merge_moves_whole_rows_once(spark, tmp_path, monkeypatch):
    stored, month = TableSet(spark, str(tmp_path), "set"), F.col("at")
    frame = lambda rows: spark.createDataFrame(rows, "id string, at int, text string")
    old = [("a", 1, "x"), ("a", 1, "y"), ("b", 1, "x"), ("c", 2, "x"), (None, 2, "x"), ("d", 3, "x")]
    stored.merge("rows", frame(old), frame(old).select("id"), "id", month)
    untouched = stored.version["folders"]["rows/3"]
    plans, write = [], table_sets.write_partitions
    monkeypatch.setattr(table_sets, "write_partitions", lambda df, *args: plans.append(plan_text(df)) or write(df, *args))
    # a moves to another month, c and the row without an id go or change, e is new.
    fresh = frame([("a", 2, "z"), (None, 2, "z"), ("e", 1, "z")])
    touched = spark.createDataFrame([("a",), ("c",), (None,), ("e",), ("e",)], "id string")
    got = stored.merge("rows", fresh, touched, "id", month)
    want = [("a", 2, "z"), ("b", 1, "x"), ("d", 3, "x"), ("e", 1, "z"), (None, 2, "z")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert stored.version["folders"]["rows/3"] == untouched
    assert "Join" not in plans[0] and "hashpartitioning" not in plans[0]
