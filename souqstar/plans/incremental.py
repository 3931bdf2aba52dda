"""Stored tables kept current as new extracts land: whole-table refresh,
date-clustered order layout, order upserts, incremental fact loads and a
type-2 customer history.

Parquet files are immutable, so a merge writes new files and publishes them
with a new pointer (see :mod:`souqstar.sources.tables`). The merges recompute only
the keys a batch touches: touched keys are rebuilt from their stored rows
plus the batch. Tables that take merges are partitioned by order month, and
a merge rewrites only the months that hold a touched key, carrying over
their untouched rows with an anti join; other months are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.operators.versions import current_lines, current_orders, latest_version
from souqstar.plans.sales import CURRENT_VERSIONS_SQL, ORDER_COLUMNS
from souqstar.plans.warehouse import FACT_ROWS_SQL, sales_facts
from souqstar.session import scratch_path
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables, read_table, replace_partitions, replace_table, table_exists

DEFAULT_CUTOFF = "2025-07-01 00:00:00"

FACT_LOAD_COLUMNS = [
    "order_item_id",
    "order_id",
    "date_key",
    "customer_id",
    "address_id",
    "product_id",
    "seller_id",
    "quantity",
    "revenue_egp",
    "cost_egp",
    "gross_profit_egp",
]

HISTORY_PARTS = 16
TRACKED_CUSTOMER_ATTRIBUTES = ("gender", "segment", "signup_date", "is_prime", "birth_year")


# ---------------------------------------------------------------------------
# Whole-table refresh and clustered layout
# ---------------------------------------------------------------------------


def store_current_orders(order_headers: DataFrame, root: str, name: str = "current_orders") -> DataFrame:
    """Store the current orders as table ``name`` partitioned by order month,
    the layout :func:`order_upsert` merges into."""
    current = current_orders(order_headers).select(*ORDER_COLUMNS).withColumn("order_month", order_month())
    touched = current.select("order_id").limit(0)
    return merge_into_months(order_headers.sparkSession, root, name, current, touched, "order_id", ORDER_COLUMNS)


def table_full_refresh(order_headers: DataFrame, root: str, name: str = "current_orders") -> DataFrame:
    """Replace stored table ``name`` under ``root`` with the current orders
    and return it read back; the folder is created when absent."""
    return replace_table(current_orders(order_headers).select(*ORDER_COLUMNS), root, name)


def write_clustered_orders(order_headers: DataFrame, order_items: DataFrame, root: str) -> None:
    """Store current orders partitioned by order year and sorted by date within
    files, and current lines sorted by order id, under ``root``.

    Date-range reads then skip whole year folders and, inside them, row groups
    whose date statistics fall outside the range; lookups of an order's lines
    skip row groups by their order-id statistics."""
    orders = (
        current_orders(order_headers)
        .select(*ORDER_COLUMNS)
        .withColumn("order_year", F.year("order_date"))
        .repartitionByRange("order_date", "order_id")  # a busy day spreads over tasks
        .sortWithinPartitions("order_date", "order_id")
    )
    replace_table(orders, root, "orders_by_date", partition_by=["order_year"])
    lines = current_lines(order_items).repartitionByRange("order_id").sortWithinPartitions("order_id")
    replace_table(lines, root, "lines_by_order")


def orders_in_range(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Orders with ``start <= order_date <= end`` (inclusive) read from the
    clustered layout. The year condition prunes partitions; the date
    condition is pushed into the Parquet scan."""
    stored = read_table(spark, root, "orders_by_date")
    y0, y1 = int(start[:4]), int(end[:4])
    return stored.where(
        F.col("order_year").between(y0, y1)
        & F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    ).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Order upsert
# ---------------------------------------------------------------------------


def order_month(col: str = "order_date"):
    """``yyyyMM`` of a date, the partition key of month-partitioned tables."""
    return (F.year(col) * 100 + F.month(col)).cast("int")


def merge_into_months(
    spark: SparkSession,
    root: str,
    name: str,
    merged_touched: DataFrame,
    touched: DataFrame,
    key: str,
    columns: list[str],
) -> DataFrame:
    """Write ``merged_touched`` (the new rows of the ``touched`` keys, with an
    ``order_month`` column) into table ``name`` partitioned by order month,
    rewriting only the months that held or now hold a touched key. Returns
    the stored table without the partition column."""
    if not table_exists(spark, root, name):
        replace_partitions(
            spark, merged_touched.select(*columns, "order_month"), root, name, "order_month", [], cluster_by=key
        )
        return read_table(spark, root, name).select(*columns)
    stored = read_table(spark, root, name)
    # Both are read several times below (months to rewrite, rows to keep, new
    # rows); checkpointing computes them once and fixes them against a lost
    # executor. They hold only the touched keys.
    merged_touched = merged_touched.checkpoint(eager=True)
    touched = touched.checkpoint(eager=True)
    months = (
        stored.select(key, "order_month")
        .join(touched, key, "left_semi")
        .select("order_month")
        .unionByName(merged_touched.select("order_month"))
        .distinct()
    )
    month_list = [r.order_month for r in months.collect()]
    kept = stored.where(F.col("order_month").isin(month_list)).join(touched, key, "left_anti")
    content = kept.select(*columns, "order_month").unionByName(merged_touched.select(*columns, "order_month"))
    replace_partitions(spark, content, root, name, "order_month", month_list, cluster_by=key)
    return read_table(spark, root, name).select(*columns)


def order_upsert(stored: DataFrame, batch: DataFrame, root: str, name: str = "current_orders") -> DataFrame:
    """Merge a batch of order header rows into table ``name`` under ``root``
    (stored by :func:`store_current_orders`) by order id, the latest
    ``ingested_at`` winning, and return it.

    The table is partitioned by order month; only months holding an order of
    the batch (before or after the merge) are rewritten, so a late row of an
    old order rewrites its own month, not the whole table."""
    spark = batch.sparkSession
    batch = batch.select(*ORDER_COLUMNS)
    touched = batch.select("order_id").distinct()
    candidates = stored.select(*ORDER_COLUMNS).join(touched, "order_id", "left_semi").unionByName(batch)
    merged = latest_version(candidates, "order_id", "ingested_at").withColumn("order_month", order_month())
    return merge_into_months(spark, root, name, merged, touched, "order_id", ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Incremental fact load
# ---------------------------------------------------------------------------


def fact_rows(
    t: SourceTables, order_headers: DataFrame, order_items: DataFrame, current: bool = False
) -> DataFrame:
    """Fact rows (business ids, no surrogate keys) from the given order and
    line rows, with the dimension tables of ``t``. With ``current``, the rows given are
    current versions only."""
    view = _TablesWith(t, order_headers=order_headers, order_items=order_items)
    return sales_facts(view, current).select(
        "order_item_id",
        "order_id",
        "date_key",
        "customer_id",
        F.col("ship_to_address_id").alias("address_id"),
        "product_id",
        "seller_id",
        "quantity",
        "revenue_egp",
        "cost_egp",
        "gross_profit_egp",
    )


class _TablesWith(SourceTables):
    """Source tables with some replaced by given DataFrames."""

    def __init__(self, base: SourceTables, **override: DataFrame):
        super().__init__(base.spark, base.root)
        self._override = override

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._override:
            return self._override[name]
        return super().__getitem__(name)


def merge_versions(
    tables: TableSet, name: str, rows: DataFrame, key: str, at: str, month: Column
) -> tuple[DataFrame, DataFrame]:
    """Take ``rows`` into the stored current versions. Returns the stored table and the
    earlier versions of the keys in ``rows``."""
    keys, before = rows.select(key).distinct(), rows.limit(0)
    if name in tables:
        keys = keys.checkpoint()
        same = F.col(key).eqNullSafe(F.col("_key"))
        before = tables.read(name).join(keys.select(F.col(key).alias("_key")), same, "left_semi")
        before = before.select(rows.columns).checkpoint()
    current = latest_version(before.union(rows), key, at)
    return tables.merge(name, current, keys, key, month), before


def merge_orders(tables: TableSet, order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Take new rows into the tables ``current_orders`` and ``current_lines``. Returns the
    ids of all orders that changed: those with new rows, and those that a line has left."""
    merge_versions(tables, "current_orders", order_headers, "order_id", "ingested_at", order_month())
    landed = order_month(F.to_date("ingested_at"))
    _, moved = merge_versions(tables, "current_lines", order_items, "order_item_id", "ingested_at", landed)
    ids = (df.select("order_id") for df in (order_headers, order_items, moved))
    return reduce(DataFrame.union, ids).distinct().checkpoint()


def update_fact_lines(t: SourceTables, order_headers: DataFrame, order_items: DataFrame, root: str) -> DataFrame:
    """Apply new rows of orders and lines to the stored fact under ``root``, which may be
    empty, and return it.

    Current orders and lines are stored beside the fact. So the changed orders are built
    again from them, and older raw rows are not read. Only months that hold a changed
    row are written. All three tables change together, and the same rows applied again
    change nothing."""
    tables = TableSet(t.spark, root, "fact")
    changed = merge_orders(tables, order_headers, order_items)
    orders, lines = (tables.read(name).join(changed, "order_id", "left_semi") for name in ("current_orders", "current_lines"))
    rows = fact_rows(t, orders, lines, current=True).select(FACT_LOAD_COLUMNS)
    tables.merge("fact_lines", rows, changed, "order_id", (F.col("date_key") / 100).cast("int"))
    tables.publish()
    return read_fact_lines(t.spark, root)


def read_fact_lines(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(spark, root, "fact").read("fact_lines")


def fact_incremental_load(spark: SparkSession, data_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the fact of the rows ingested up to ``cutoff``, apply the later rows and
    return the stored result (which equals a full rebuild)."""
    t = SourceTables(spark, data_dir)
    late = F.col("ingested_at") > F.to_timestamp(F.lit(cutoff))
    update_fact_lines(t, t.order_headers.where(~late), t.order_items.where(~late), root)
    return update_fact_lines(t, t.order_headers.where(late), t.order_items.where(late), root)


# ---------------------------------------------------------------------------
# Type-2 customer history
# ---------------------------------------------------------------------------


def customer_versions(rows: DataFrame) -> DataFrame:
    """Type-2 history from customer rows: a version starts at a customer's
    first row and at every row whose tracked attributes differ from the
    previous row (NULL equals NULL); untracked changes start nothing."""
    attrs = list(TRACKED_CUSTOMER_ATTRIBUTES)
    distinct = rows.select("customer_id", "updated_at", *attrs).dropDuplicates(["customer_id", "updated_at"])
    by_time = Window.partitionBy("customer_id").orderBy("updated_at")
    changed = reduce(lambda acc, a: acc | ~F.col(a).eqNullSafe(F.lag(a).over(by_time)), attrs, F.lit(False))
    first = F.lag("updated_at").over(by_time).isNull()
    starts = distinct.withColumn("_starts", first | changed).where("_starts").drop("_starts")
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    return starts.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version"),
        *attrs,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_customer_history(new_rows: DataFrame, root: str) -> DataFrame:
    """Merge a batch of customer rows into the stored history under ``root``, which may be
    empty, and return it.

    Closed versions are only ever added to. Open ones lie apart, in ``HISTORY_PARTS``
    parts by customer id, and a merge writes the parts that hold a customer of the batch.
    Rows that are not later than a customer's open version are taken for known, so the
    same batch again changes nothing. Batches should land in the order of time."""
    tables, attrs = TableSet(new_rows.sparkSession, root, "customer_history"), list(TRACKED_CUSTOMER_ATTRIBUTES)
    rows = new_rows.select("customer_id", "updated_at", *attrs)
    if "open" in tables:
        ids = rows.select("customer_id").distinct()
        held = tables.read("open").join(ids, "customer_id", "left_semi").checkpoint()
        begun = held.select("customer_id", "valid_from", (F.col("version") - 1).alias("earlier"))
        rows = rows.join(begun, "customer_id", "left").where("valid_from is null or updated_at > valid_from")
        rows = rows.select("customer_id", "updated_at", *attrs).union(held.select("customer_id", "valid_from", *attrs))
        versions = customer_versions(rows)
        number = (F.col("version") + F.coalesce("earlier", F.lit(0))).cast("int")
        versions = versions.join(begun.drop("valid_from"), "customer_id", "left").withColumn("version", number).select(versions.columns)
    else:
        versions = customer_versions(rows)
    versions = versions.checkpoint()
    tables.append("closed", versions.where("not is_current"))
    part = F.pmod(F.hash("customer_id"), F.lit(HISTORY_PARTS))
    opened = versions.where("is_current")
    # Open versions without a customer id are only added to: they were not looked up above.
    tables.merge("open", opened, opened.select("customer_id").dropna(), "customer_id", part)
    tables.publish()
    return tables.read("closed").union(tables.read("open"))


def customer_scd2(spark: SparkSession, data_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the history of customer rows updated up to ``cutoff``, merge the later rows
    into it and return the stored result."""
    customers = SourceTables(spark, data_dir).customers
    late = F.col("updated_at") > F.to_timestamp(F.lit(cutoff))
    merge_customer_history(customers.where(~late), root)
    return merge_customer_history(customers.where(late), root)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def table_full_refresh_job(spark, data_dir):
    return table_full_refresh(SourceTables(spark, data_dir).order_headers, scratch_path(spark, "refresh"))


def orders_clustered_scan_job(spark, data_dir, start: str = "2024-11-01", end: str = "2024-11-30"):
    t = SourceTables(spark, data_dir)
    root = scratch_path(spark, "clustered")
    write_clustered_orders(t.order_headers, t.order_items, root)
    return orders_in_range(spark, root, start, end)


def order_upsert_job(spark, data_dir, cutoff: str = DEFAULT_CUTOFF):
    headers = SourceTables(spark, data_dir).order_headers
    ts = F.to_timestamp(F.lit(cutoff))
    root = scratch_path(spark, "upsert")
    stored = store_current_orders(headers.where(F.col("ingested_at") <= ts), root)
    return order_upsert(stored, headers.where(F.col("ingested_at") > ts), root)


def fact_incremental_load_job(spark, data_dir):
    return fact_incremental_load(spark, data_dir, scratch_path(spark, "fact-incremental"))


def customer_scd2_job(spark, data_dir):
    return customer_scd2(spark, data_dir, scratch_path(spark, "customer-history"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

TABLE_FULL_REFRESH_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select order_id, order_date, customer_id, ship_to_address_id, channel, payment_method, order_status,
       is_paid, ingested_at from cur_orders"""
)

ORDER_UPSERT_SQL = TABLE_FULL_REFRESH_SQL

ORDERS_CLUSTERED_SCAN_SQL = TABLE_FULL_REFRESH_SQL + " where order_date between date '2024-11-01' and date '2024-11-30'"

FACT_INCREMENTAL_LOAD_SQL = (
    "with "
    + FACT_ROWS_SQL
    + """
select order_item_id, order_id, date_key, customer_id, ship_to_address_id address_id, product_id, seller_id,
       quantity, revenue_egp, cost_egp, gross_profit_egp from f"""
)

CUSTOMER_SCD2_SQL = """
with d as (select * from customers qualify row_number() over (partition by customer_id, updated_at) = 1),
c as (select *, lag(updated_at) over w prev_at,
             lag(gender) over w pg, lag(segment) over w ps, lag(signup_date) over w psd,
             lag(is_prime) over w pp, lag(birth_year) over w pb
      from d window w as (partition by customer_id order by updated_at)),
s as (select * from c
      where prev_at is null or gender is distinct from pg or segment is distinct from ps
         or signup_date is distinct from psd or is_prime is distinct from pp or birth_year is distinct from pb)
select customer_id, cast(row_number() over w as integer) version, gender, segment, signup_date, is_prime,
       birth_year, updated_at valid_from, lead(updated_at) over w valid_to,
       lead(updated_at) over w is null is_current
from s window w as (partition by customer_id order by updated_at)
"""
