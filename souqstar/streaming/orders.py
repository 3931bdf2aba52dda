"""Order streams: daily sales and the sales fact kept current as order and line rows land.

Order headers and lines arrive as two streams, in any order and with late versions.
They are united into one stream of events. Each micro-batch is merged into stored
tables of current orders and current lines, the latest ``ingested_at`` winning. That
tells which orders changed, also where a line has moved from one order to another.

* The sales fact gets the changed orders' lines anew.
* The daily totals lose what the changed orders gave before and get what they give now.

The stored tables of a stream change together, when a new pointer appears. A batch
that is run again after a failure finds its rows stored already and changes nothing
more, so nothing is lost or counted twice. All steps are joins and aggregations in Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souqstar.functions.money import line_revenue
from souqstar.functions.status import status_is_not
from souqstar.plans.incremental import merge_orders, update_fact_lines
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables


def _start(
    headers: DataFrame,
    lines: DataFrame,
    update: Callable[[DataFrame, DataFrame], object],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Call ``update`` with the header and line rows of each micro-batch. They are kept
    while it runs, as it reads them several times and Spark would read the source anew."""
    header, line = F.struct(*headers.columns), F.struct(*lines.columns)
    events = headers.select(header.alias("header"), F.lit(None).alias("line")).union(
        lines.select(F.lit(None), line)
    )

    def run(batch: DataFrame, _number: int) -> None:
        rows = [batch.where(f"{kind} is not null").select(f"{kind}.*").persist() for kind in ("header", "line")]
        try:
            update(*rows)
        finally:
            for kept in rows:
                kept.unpersist()

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _daily(orders: DataFrame, lines: DataFrame, sign: int) -> DataFrame:
    """What sales give to each day, or with ``sign`` -1 take from it."""
    sales = orders.where(status_is_not("order_status", "Cancelled")).join(lines, "order_id")
    return sales.groupBy("order_date").agg(
        (sign * F.sum(line_revenue())).cast("decimal(38,2)").alias("gmv"), (sign * F.count_distinct("order_id")).alias("orders")
    )


def update_daily_gmv(headers: DataFrame, lines: DataFrame, root: str) -> None:
    """Apply new rows of orders and lines to the daily totals under ``root``."""
    tables = TableSet(headers.sparkSession, root, "daily_gmv")
    names = "current_orders", "current_lines"
    before = [tables.read(name) for name in names if name in tables]
    total = tables.read("daily_gmv") if "daily_gmv" in tables else None
    changed = merge_orders(tables, headers, lines)
    for version, sign in ((before, -1), (map(tables.read, names), 1)):
        touched = [table.join(changed, "order_id", "left_semi") for table in version]
        if touched:
            part = _daily(*touched, sign)
            total = part if total is None else total.union(part)
    total = total.groupBy("order_date").agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"), F.sum("orders").cast("bigint").alias("orders")
    )
    tables.replace("daily_gmv", total.where("orders > 0"))
    tables.publish()


def start_daily_gmv(
    headers: DataFrame, lines: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the daily totals under ``root`` current."""
    return _start(headers, lines, lambda *rows: update_daily_gmv(*rows, root), checkpoint, available_now)


def daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals: ``(order_date, gmv, orders)`` for days with sales."""
    return TableSet(spark, root, "daily_gmv").read("daily_gmv")


def start_fact_upsert(
    t: SourceTables, headers: DataFrame, lines: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the sales fact under ``root`` current (see
    :func:`~souqstar.plans.incremental.update_fact_lines`)."""
    return _start(headers, lines, lambda *rows: update_fact_lines(t, *rows, root), checkpoint, available_now)
