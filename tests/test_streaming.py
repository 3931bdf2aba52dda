"""Streaming jobs against the batch definitions, with late versions,
cancellation and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixture import ROWS, T0, with_changes, write_tables
from souqstar.functions.money import line_revenue
from souqstar.plans.incremental import fact_rows, read_fact_lines
from souqstar.plans.sales import sales_lines
from souqstar.schema import SOURCE_TABLES
from souqstar.sources.tables import SourceTables, read_table
from souqstar.streaming import orders
from souqstar.streaming.orders import daily_gmv, start_daily_gmv, start_fact_upsert
from souqstar.streaming.returns import start_refunds_by_date

LATER = T0 + dt.timedelta(days=2)
# Later extracts: O1 turns cancelled, I3 is corrected, I4 moves to O2, and a late line joins O3.
EXTRA_HEADERS = [("O1", dt.date(2024, 2, 27), "C1", "A1", "Web", "Card", "Cancelled", True, LATER)]
EXTRA_ITEMS = [
    ("I3", "O2", "P2", 1, D("25.00"), D("50.00"), "Fulfilled", LATER),
    ("I4", "O2", "P1", 1, D("99.00"), D("1.00"), "Fulfilled", LATER),
    ("I6", "O3", "P3", 4, D("9.99"), D("0.00"), "Fulfilled", LATER),
]


def _land(spark, folder, name, batches):
    schema = SOURCE_TABLES[name].struct()
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _all_rows(spark, tmp_path):
    root = str(tmp_path / "tables")
    write_tables(
        spark,
        root,
        with_changes(
            order_headers=ROWS["order_headers"] + EXTRA_HEADERS, order_items=ROWS["order_items"] + EXTRA_ITEMS
        ),
    )
    return SourceTables(spark, root)


@pytest.mark.parametrize("late_first", [False, True])
def test_daily_gmv_stream_matches_batch(spark, tmp_path, late_first):
    t = _all_rows(spark, tmp_path)
    # Later versions arrive first: the stream must still keep the latest.
    headers = _land(spark, str(tmp_path / "h"), "order_headers", [EXTRA_HEADERS, ROWS["order_headers"]])
    items = _land(spark, str(tmp_path / "i"), "order_items", [ROWS["order_items"], EXTRA_ITEMS][:: -1 if late_first else 1])
    out, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    start_daily_gmv(headers, items, out, ck).awaitTermination()
    start_daily_gmv(headers, items, out, ck).awaitTermination()
    got = {(r.order_date, r.gmv, r.orders) for r in daily_gmv(spark, out).collect()}
    lines = sales_lines(t.order_headers, t.order_items, ("order_date",))
    want = {
        (r.order_date, r.gmv, r.orders)
        for r in lines.groupBy("order_date")
        .agg(F.sum(line_revenue()).cast("decimal(38,2)").alias("gmv"), F.count_distinct("order_id").alias("orders"))
        .collect()
    }
    assert got == want
    assert (dt.date(2024, 2, 27), D("180.00"), 1) not in got


@pytest.mark.parametrize("late_first", [False, True])
def test_fact_stream_matches_rebuild(spark, tmp_path, late_first):
    t = _all_rows(spark, tmp_path)
    headers = _land(spark, str(tmp_path / "h"), "order_headers", [ROWS["order_headers"], EXTRA_HEADERS])
    items = _land(spark, str(tmp_path / "i"), "order_items", [ROWS["order_items"], EXTRA_ITEMS][:: -1 if late_first else 1])
    root, ck = str(tmp_path / "fact"), str(tmp_path / "ck")
    for _ in range(2):
        start_fact_upsert(t, headers, items, root, ck).awaitTermination()
    got = sorted(read_fact_lines(spark, root).collect())
    want = sorted(fact_rows(t, t.order_headers, t.order_items).collect())
    assert got == want
    assert "I1" not in {r.order_item_id for r in got}


def test_batch_is_read_from_its_source_once(spark, tmp_path):
    headers = _land(spark, str(tmp_path / "h"), "order_headers", [ROWS["order_headers"]])
    items = _land(spark, str(tmp_path / "i"), "order_items", [ROWS["order_items"]])
    kept = []
    update = lambda *rows: kept.append([(df.storageLevel.useMemory, df.storageLevel.useDisk, df.count()) for df in rows])
    orders._start(headers, items, update, str(tmp_path / "ck"), True).awaitTermination()
    assert kept == [[(True, True, len(ROWS["order_headers"])), (True, True, len(ROWS["order_items"]))]]


def test_line_without_id_that_lands_again_counts_once(spark, tmp_path):
    line, out = (None, *ROWS["order_items"][0][1:]), str(tmp_path / "daily")
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in SOURCE_TABLES["order_items"].struct()])
    headers = spark.createDataFrame(ROWS["order_headers"], SOURCE_TABLES["order_headers"].struct())
    for landed in (line, (*line[:-1], LATER)):
        orders.update_daily_gmv(headers, spark.createDataFrame([landed], nullable), out)
    assert [(r.gmv, r.orders) for r in daily_gmv(spark, out).collect()] == [(line[3] * line[4], 1)]


def test_refund_stream_drops_late_repeats(spark, tmp_path):
    returns = ROWS["item_returns"]
    stream = _land(spark, str(tmp_path / "r"), "item_returns", [returns[:2], returns[2:], returns[:1]])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):
        start_refunds_by_date(stream, out, ck).awaitTermination()
    got = {(r.return_date, r.claims, r.refunded_egp) for r in read_table(spark, out, "refunds_by_date").collect()}
    assert got == {
        (dt.date(2024, 3, 5), 1, D("90.00")),
        (dt.date(2024, 3, 6), 1, D("90.00")),
        (None, 1, D("0.00")),
        (dt.date(2024, 3, 7), 1, D("99.00")),
    }
