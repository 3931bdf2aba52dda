"""Physical plans of the core jobs: no Python in the hot path, no cartesian
products, filters reaching the scan, and no global sort for surrogate keys."""

from __future__ import annotations

import pytest
from souqstar.plans import operations, reports, sales, warehouse
from souqstar.sources.tables import SourceTables


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_kpis_job,
        sales.sales_by_governorate_job,
        sales.return_rate_job,
        sales.order_line_detail_job,
        reports.sales_by_geography_job,
        reports.sales_rollup_job,
        operations.monthly_gmv_trend_job,
    ],
)
def test_no_python_no_cartesian(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_governorate_filter_reaches_scan(spark, sf_small):
    df = sales.sales_for_governorate_job(spark, sf_small)
    text = plan_text(df)
    assert "IsNotNull(address_id)" in text
    assert "ReadSchema: struct<address_id:string,governorate:string>" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_text(sales.sales_kpis_job(spark, sf_small))
    assert "ReadSchema: struct<order_id:string,order_status:string,ingested_at:timestamp>" in text
    assert "ReadSchema: struct<order_item_id:string,order_id:string,quantity:int,unit_price_egp:decimal(18,2),ingested_at:timestamp>" in text


@pytest.mark.parametrize(
    "job, tables",
    [
        (reports.sales_by_channel_job, {"fact_sales"}),
        (reports.sales_by_segment_job, {"fact_sales", "dim_customer"}),
        (reports.sales_by_seller_job, {"fact_sales", "dim_seller"}),
        (reports.sales_rollup_job, {"fact_sales", "dim_date", "dim_geo", "dim_product"}),
    ],
)
def test_reports_read_only_the_star_tables_they_group_by(spark, sf_small, job, tables):
    folders = {file.split("/")[-2] for file in job(spark, sf_small).inputFiles()}
    assert folders == {f"{table}.parquet" for table in tables}


def test_version_pick_limits_before_shuffle(spark, sf_small):
    t = SourceTables(spark, sf_small)
    from souqstar.operators.versions import current_orders

    text = plan_text(current_orders(t.order_headers))
    assert "WindowGroupLimit" in text


def test_monthly_trend_reads_each_table_once(spark, sf_small):
    text = plan_text(operations.monthly_gmv_trend_job(spark, sf_small))
    assert text.count("ReadSchema") == 2


def test_lines_are_moved_by_product_without_their_order(spark, sf_small):
    t, star = SourceTables(spark, sf_small), warehouse.read_star(spark, warehouse.star_root(spark, sf_small))
    dims = [star[name] for name in ("dim_customer", "dim_geo", "dim_product", "dim_seller")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_text(warehouse.sales_facts(t)), plan_text(warehouse.fact_rows_with_keys(t.order_headers, t.order_items, *dims))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for text in plans:
        moved = [step for step in text.split("\n\n") if "hashpartitioning(product_id" in step]
        assert moved and not [step for step in moved if "channel" in step]


def test_current_versions_are_not_looked_for_again(spark, sf_small):
    t, star = SourceTables(spark, sf_small), warehouse.read_star(spark, warehouse.star_root(spark, sf_small))
    dims = [star[name] for name in ("dim_customer", "dim_geo", "dim_product", "dim_seller")]
    text = plan_text(warehouse.fact_rows_with_keys(t.order_headers, t.order_items, *dims, current=True))
    assert "Window" not in text
