"""Bring a published star up to date from newly arrived rows.

Beside the star, the current version of every order, line and customer is stored, so
an update reads the new rows and these tables, and none of the older raw rows. An
update finds the orders whose fact rows may change: those with new rows, those that a
line has left, and those whose customer, address, product or seller is new or
changed. Only their lines are built again, and only the months that hold them
are written.

Surrogate keys never change. New members and lines continue from the highest key
ever given, in the order of their ids. Members that leave the source tables stay.
Dimensions, fact and stored versions are published together, after the checks. So a
stopped or failed update leaves everything as it was, and can be run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.operators.keys import with_dense_key
from souqstar.operators.versions import latest_version
from souqstar.plans.incremental import DEFAULT_CUTOFF, merge_versions, order_month
from souqstar.plans.warehouse import (
    FACT_ROWS_SQL,
    check_star,
    dim_customer_members,
    dim_date,
    dim_geo_members,
    dim_product_members,
    dim_seller_members,
    fact_rows_with_keys,
    read_star,
)
from souqstar.schema import STAR_TABLES
from souqstar.session import run_concurrently, scratch_path
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables


def _keep_keys(star: TableSet, name: str, members: DataFrame, business_key: str) -> DataFrame:
    """``members`` as dimension ``name``: known ones under their keys, new ones after them."""
    key, columns = STAR_TABLES[name].key, STAR_TABLES[name].column_names
    if name not in star:
        return with_dense_key(members, business_key, key).select(columns)
    stored = star.read(name)
    known = members.join(stored.select(business_key, key), business_key, "left")
    highest = stored.agg(F.max(key)).first()[0] or 0
    new = with_dense_key(known.where(F.col(key).isNull()).drop(key), business_key, key)
    new = new.withColumn(key, (F.col(key) + highest).cast("int"))
    left = stored.join(members, business_key, "left_anti")
    return known.where(F.col(key).isNotNull()).select(columns).union(new.select(columns)).union(left.select(columns))


def _prices(star: dict[str, DataFrame]) -> DataFrame:
    """What a fact row takes from its product."""
    return star["dim_product"].join(star["dim_seller"], "seller_id").select("product_id", "seller_key", "unit_cost_egp")


def update_star(
    t: SourceTables, order_headers: DataFrame, order_items: DataFrame, customers: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Apply new rows of orders, lines and customers to the star under ``root``, and
    return it. Addresses, sellers and the product tables are read whole from ``t``. The
    first update of an empty ``root`` gives the star that a full build would."""
    star = TableSet(t.spark, root, "star")
    first = "fact_sales" not in star
    old = None if first else {name: star.read(name) for name in STAR_TABLES}
    orders, _ = merge_versions(star, "current_orders", order_headers, "order_id", "ingested_at", order_month())
    lines, moved = merge_versions(
        star, "current_lines", order_items, "order_item_id", "ingested_at", order_month(F.to_date("ingested_at"))
    )
    known = star.read("current_customers").unionByName(customers) if "current_customers" in star else customers
    people = star.replace("current_customers", latest_version(known, "customer_id", "updated_at"))

    products = dim_product_members(t.products, t.subcategories, t.categories)
    members = {
        "dim_customer": (dim_customer_members(people), "customer_id"),
        "dim_seller": (dim_seller_members(t.sellers), "seller_id"),
        "dim_geo": (dim_geo_members(t.addresses), "address_id"),
        "dim_product": (products, "product_id"),
    }
    keyed = run_concurrently({name: (lambda n=name, m=m: _keep_keys(star, n, *m)) for name, m in members.items()})
    new = {name: star.replace(name, content) for name, content in keyed.items()}
    new["dim_date"] = star.replace("dim_date", dim_date(orders))

    if first:
        touched = orders.select("order_id").union(lines.select("order_id")).distinct()
        keys = None
    else:
        people = new["dim_customer"].join(old["dim_customer"], "customer_id", "left_anti").select("customer_id")
        places = new["dim_geo"].join(old["dim_geo"], "address_id", "left_anti")
        places = places.select(F.col("address_id").alias("ship_to_address_id"))
        goods = _prices(new).subtract(_prices(old)).select("product_id")
        touched = order_headers.select("order_id")
        for more in (
            order_items,
            moved,
            orders.join(people, "customer_id", "left_semi"),
            orders.join(places, "ship_to_address_id", "left_semi"),
            lines.join(goods, "product_id", "left_semi"),
        ):
            touched = touched.union(more.select("order_id"))
        touched = touched.distinct().checkpoint()
        orders, lines = (df.join(touched, "order_id", "left_semi") for df in (orders, lines))
        keys = old["fact_sales"].join(touched, "order_id", "left_semi").select("order_item_id", "sales_key")

    dims = (new[f"dim_{name}"] for name in ("customer", "geo", "product", "seller"))
    rows = fact_rows_with_keys(orders, lines, *dims, current=True)
    rows = rows.join(keys, "order_item_id", "left") if keys else rows.withColumn("sales_key", F.lit(None).cast("long"))
    rows = rows.checkpoint()
    highest = star.version.get("highest_sales_key", 0)
    added = with_dense_key(rows.where("sales_key is null").drop("sales_key"), "order_item_id", "sales_key", "bigint")
    added = added.withColumn("sales_key", F.col("sales_key") + F.lit(highest).cast("bigint"))
    columns = STAR_TABLES["fact_sales"].column_names
    rows = rows.where("sales_key is not null").select(columns).union(added.select(columns)).checkpoint()
    check_star({**new, "fact_sales": rows})
    month = (F.col("date_key") / 100).cast("int")
    star.version["highest_sales_key"] = max(highest, rows.agg(F.max("sales_key")).first()[0] or 0)
    star.merge("fact_sales", rows, touched, "order_id", month)
    star.publish()
    return read_star(t.spark, root)


def star_incremental_load(spark: SparkSession, data_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the star of the rows that arrived before ``cutoff``, apply all others, and
    return the fact."""
    t, time = SourceTables(spark, data_dir), F.to_timestamp(F.lit(cutoff))
    for early in (True, False):
        new = lambda table, at: table.where((F.col(at) < time) == early)
        star = update_star(
            t, new(t.order_headers, "ingested_at"), new(t.order_items, "ingested_at"), new(t.customers, "updated_at"), root
        )
    return star["fact_sales"]


def star_incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_incremental_load(spark, data_dir, scratch_path(spark, "star-updates"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_EARLY_ROWS_SQL = FACT_ROWS_SQL
for _table, _at in (("order_headers", "ingested_at"), ("order_items", "ingested_at"), ("customers", "updated_at")):
    _EARLY_ROWS_SQL = _EARLY_ROWS_SQL.replace(
        f"select * from {_table}", f"select * from {_table} where {_at} < timestamptz '{DEFAULT_CUTOFF}+00'"
    )

STAR_INCREMENTAL_LOAD_SQL = f"""
with {FACT_ROWS_SQL},
early as (
  with {_EARLY_ROWS_SQL}
  select order_item_id, row_number() over (order by order_item_id) sales_key from f),
numbered as (
  select f.*, coalesce(e.sales_key, (select coalesce(max(sales_key), 0) from early)
           + row_number() over (partition by e.sales_key is null order by f.order_item_id)) sales_key
  from f left join early e on f.order_item_id = e.order_item_id)
select f.sales_key, f.order_item_id, f.order_id, f.date_key, dc.customer_key, dp.product_key, ds.seller_key,
       dg.geo_key, f.channel, f.payment_method, f.order_status, f.quantity, f.unit_price_egp, f.discount_pct,
       f.revenue_egp, f.cost_egp, f.gross_profit_egp
from numbered f
join (select customer_id, row_number() over (order by first_at >= timestamptz '{DEFAULT_CUTOFF}+00', customer_id) customer_key
      from (select customer_id, min(updated_at) first_at from customers group by customer_id)) dc
  on f.customer_id = dc.customer_id
join (select product_id, row_number() over (order by product_id) product_key from prod) dp on f.product_id = dp.product_id
join (select seller_id, row_number() over (order by seller_id) seller_key
      from (select distinct seller_id from sellers)) ds on f.seller_id = ds.seller_id
join (select address_id, row_number() over (order by address_id) geo_key
      from (select distinct address_id from addresses)) dg on f.ship_to_address_id = dg.address_id
"""
