"""Sales over the source tables: the business KPIs and their shared steps.

Every job here starts from the raw extracts. Orders and lines are first
reduced to their current versions (latest landing timestamp), then joined on
order id. A sale is a current line of a current order whose status is not
``Cancelled`` (ignoring case and trailing blanks); line status, payment,
discount, shipping and VAT do not enter the figures.

Plans are shaped for large inputs: measures are pre-aggregated per order or
per address before joining anything that grows with the data, so joins see
one row per order or address rather than per line, and grouping keys that
are skewed (a third of sales in one governorate) only ever meet partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.functions.money import line_cost, line_revenue, money, rounded_ratio
from souqstar.functions.status import status_is, status_is_not
from souqstar.operators.versions import current_lines, current_orders
from souqstar.sources.tables import SourceTables

ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "ship_to_address_id",
    "channel",
    "payment_method",
    "order_status",
    "is_paid",
    "ingested_at",
]


# ---------------------------------------------------------------------------
# Shared steps
# ---------------------------------------------------------------------------


def orders_not_cancelled(order_headers: DataFrame) -> DataFrame:
    """Current orders whose status is set and is not ``Cancelled``."""
    return current_orders(order_headers).where(status_is_not("order_status", "Cancelled"))


def orders_delivered(order_headers: DataFrame) -> DataFrame:
    """Current orders whose status is ``Delivered``."""
    return current_orders(order_headers).where(status_is("order_status", "Delivered"))


def sales_lines(
    order_headers: DataFrame,
    order_items: DataFrame,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Current lines of current non-cancelled orders.

    Returns the line columns plus ``order_columns`` of the order. Orders
    without lines drop out (inner join)."""
    orders = orders_not_cancelled(order_headers).select("order_id", *order_columns)
    return current_lines(order_items).join(orders, "order_id", "inner")


def order_lines(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current lines joined to their current order header; an order without
    lines, or a line without an order, drops out."""
    orders = current_orders(order_headers).select(
        "order_id", "order_date", "customer_id", "order_status"
    )
    return (
        current_lines(order_items)
        .join(orders, "order_id", "inner")
        .select(
            "order_item_id",
            "order_id",
            "order_date",
            "customer_id",
            "order_status",
            "product_id",
            "quantity",
            "unit_price_egp",
        )
    )


def product_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """One row per product with its subcategory and category (inner joins,
    exact ids). The taxonomy tables are a few dozen rows; Spark broadcasts
    them from their measured size, and would shuffle-join them if they grew."""
    subs = subcategories.select("subcategory_id", "category_id", "subcategory_name")
    cats = categories.select("category_id", "category_name")
    return (
        products.select("product_id", "subcategory_id")
        .join(subs, "subcategory_id", "inner")
        .join(cats, "category_id", "inner")
        .select("product_id", "subcategory_id", "subcategory_name", "category_id", "category_name")
    )


def line_measures(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and gross profit of each current line whose product exists,
    at the product's current unit cost; each exact ``decimal(18,2)``."""
    lines = current_lines(order_items).select("order_item_id", "product_id", "quantity", "unit_price_egp")
    costs = products.select("product_id", "unit_cost_egp")
    return lines.join(costs, "product_id", "inner").select(
        "order_item_id",
        money(line_revenue()).alias("revenue_egp"),
        money(line_cost()).alias("cost_egp"),
        money(line_revenue() - line_cost()).alias("gross_profit_egp"),
    )


def returned_line_ids(item_returns: DataFrame) -> DataFrame:
    """Distinct order item ids with at least one return claim of any status."""
    return item_returns.select("order_item_id").distinct()


def lines_with_return_flag(order_items: DataFrame, item_returns: DataFrame) -> DataFrame:
    """Each current line with its number of distinct return claims.

    Claims are counted per line before the join, so a line with several
    claims stays one row."""
    claims = (
        item_returns.select("order_item_id", "return_id")
        .groupBy("order_item_id")
        .agg(F.count_distinct("return_id").alias("returns"))
    )
    lines = current_lines(order_items).select("order_item_id")
    return (
        lines.join(claims, "order_item_id", "left")
        .select("order_item_id", F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"))
        .withColumn("is_returned", F.col("returns") > 0)
    )


# ---------------------------------------------------------------------------
# Business KPIs
# ---------------------------------------------------------------------------


def sales_kpis(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row: gross merchandise value, orders with sales and average order value.

    ``gmv`` is NULL and ``aov`` is NULL when nothing was sold."""
    lines = sales_lines(order_headers, order_items)
    per_order = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("order_gmv"))
    totals = per_order.agg(
        F.sum("order_gmv").cast("decimal(38,2)").alias("gmv"),
        F.count("order_id").alias("orders"),
    )
    return totals.select(
        "gmv",
        "orders",
        rounded_ratio(F.col("gmv"), F.col("orders"), 38, 6).alias("aov"),
    )


def _sales_by_address(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    lines = sales_lines(order_headers, order_items, ("ship_to_address_id",))
    return lines.groupBy("ship_to_address_id").agg(F.sum(line_revenue()).alias("sales"))


def sales_by_governorate(
    order_headers: DataFrame, order_items: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Sales per ship-to governorate (exact text), largest first.

    Lines are summed per ship-to address first, so the join to addresses and
    the final grouping see at most one row per address."""
    by_address = _sales_by_address(order_headers, order_items)
    places = addresses.select(F.col("address_id").alias("ship_to_address_id"), "governorate")
    return (
        by_address.join(places, "ship_to_address_id", "inner")
        .groupBy("governorate")
        .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
        .orderBy(F.desc("sales"), F.asc("governorate"))
    )


def sales_for_governorate(
    order_headers: DataFrame,
    order_items: DataFrame,
    addresses: DataFrame,
    name: str = "South Sinai",
) -> DataFrame:
    """Sales of the governorate groups equal to ``name`` ignoring case and
    trailing blanks; no row when nothing matches.

    Orders are cut down to those shipped to matching addresses before they meet
    the lines."""
    places = addresses.where(status_is("governorate", name)).select(
        F.col("address_id").alias("ship_to_address_id"), "governorate"
    )
    orders = (
        orders_not_cancelled(order_headers)
        .select("order_id", "ship_to_address_id")
        .join(places, "ship_to_address_id", "inner")
    )
    return (
        current_lines(order_items)
        .join(orders, "order_id", "inner")
        .groupBy("governorate")
        .agg(F.sum(line_revenue()).cast("decimal(38,2)").alias("sales"))
        .orderBy(F.desc("sales"), F.asc("governorate"))
    )


def return_rate(
    order_headers: DataFrame, order_items: DataFrame, item_returns: DataFrame
) -> DataFrame:
    """Share of the distinct lines of delivered orders with at least one return.

    One row; NULL when there are no such lines. Returns are reduced to
    distinct line ids before the outer join, so several claims on one line
    never multiply it."""
    delivered = orders_delivered(order_headers).select("order_id")
    lines = (
        order_items.select("order_item_id", "order_id")
        .join(delivered, "order_id", "left_semi")
        .select("order_item_id")
        .distinct()
    )
    flagged = returned_line_ids(item_returns).withColumn("_returned", F.lit(True))
    counts = lines.join(flagged, "order_item_id", "left").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_returned").alias("returned"),
    )
    return counts.select(rounded_ratio(F.col("returned"), F.col("lines"), 24, 12).alias("return_rate"))


def order_line_detail(
    order_headers: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Every order line with its header, product and both hierarchy levels.

    Raw rows, no filter: repeated rows pair with every match, and cancelled
    orders are included."""
    headers = order_headers.withColumnRenamed("ingested_at", "order_ingested_at")
    items = order_items.withColumnRenamed("ingested_at", "line_ingested_at")
    subs = subcategories.select("subcategory_id", "category_id", "subcategory_name")
    cats = categories.select("category_id", "category_name")
    return (
        headers.join(items, "order_id", "inner")
        .join(products, "product_id", "inner")
        .join(subs, "subcategory_id", "inner")
        .join(cats, "category_id", "inner")
        .select(
            "order_id",
            "order_date",
            "customer_id",
            "ship_to_address_id",
            "channel",
            "payment_method",
            "order_status",
            "is_paid",
            "order_ingested_at",
            "order_item_id",
            "product_id",
            "quantity",
            "unit_price_egp",
            "discount_pct",
            "line_status",
            "line_ingested_at",
            "sku",
            "product_name",
            "brand",
            "subcategory_id",
            "seller_id",
            "unit_cost_egp",
            "list_price_egp",
            "is_fragile",
            "warranty_months",
            "subcategory_name",
            "category_id",
            "category_name",
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def sales_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return sales_kpis(t.order_headers, t.order_items)


def sales_by_governorate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return sales_by_governorate(t.order_headers, t.order_items, t.addresses)


def sales_for_governorate_job(spark: SparkSession, data_dir: str, name: str = "South Sinai") -> DataFrame:
    t = SourceTables(spark, data_dir)
    return sales_for_governorate(t.order_headers, t.order_items, t.addresses, name)


def return_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return return_rate(t.order_headers, t.order_items, t.item_returns)


def order_line_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return order_line_detail(t.order_headers, t.order_items, t.products, t.subcategories, t.categories)


def orders_not_cancelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_not_cancelled(SourceTables(spark, data_dir).order_headers).select(*ORDER_COLUMNS)


def orders_delivered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_delivered(SourceTables(spark, data_dir).order_headers).select(*ORDER_COLUMNS)


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return order_lines(t.order_headers, t.order_items)


def line_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return line_measures(t.order_items, t.products)


def lines_with_return_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return lines_with_return_flag(t.order_items, t.item_returns)


def product_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return product_hierarchy(t.products, t.subcategories, t.categories)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns, used by the tests.
# Views carry the source table names. Ratios are rounded half up exactly with
# integer arithmetic, as DuckDB divides decimals in floating point.
# ---------------------------------------------------------------------------

CURRENT_VERSIONS_SQL = """
cur_orders as (
  select * from order_headers
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1),
cur_lines as (
  select * from order_items
  qualify row_number() over (partition by order_item_id order by ingested_at desc) = 1),
sale_lines as (
  select l.*, o.ship_to_address_id, o.order_date, o.customer_id, o.channel
  from cur_lines l join cur_orders o using (order_id)
  where o.order_status is not null and lower(rtrim(o.order_status)) <> 'cancelled')
"""


def exact_ratio_sql(num: str, den: str, scale: int) -> str:
    """SQL text for num/den rounded half up to ``scale`` places, exactly, for
    non-negative num with at most 2 decimals and positive integer den."""
    return (
        f"(case when coalesce({den}, 0) = 0 then null else "
        f"cast((cast(round({num} * 100) as hugeint) * {10 ** scale // 100 if scale >= 2 else 1} * 2 "
        f"+ {den}) // (2 * {den}) as decimal(38,0)) * cast('1e-{scale}' as decimal(38,{scale})) end)"
    )


def exact_count_ratio_sql(num: str, den: str, scale: int) -> str:
    """SQL text for integer num/den rounded half up to ``scale`` places."""
    return (
        f"(case when coalesce({den}, 0) = 0 then null else "
        f"cast((cast({num} as hugeint) * {10 ** scale} * 2 + {den}) // (2 * {den}) as decimal(38,0))"
        f" * cast('1e-{scale}' as decimal(38,{scale})) end)"
    )


SALES_KPIS_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
k as (select cast(sum(quantity * unit_price_egp) as decimal(38,2)) gmv,
             count(distinct order_id) orders from sale_lines)
select gmv, orders, """
    + exact_ratio_sql("gmv", "orders", 6)
    + """ as aov from k"""
)

SALES_BY_GOVERNORATE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select a.governorate, cast(sum(s.quantity * s.unit_price_egp) as decimal(38,2)) sales
from sale_lines s join addresses a on s.ship_to_address_id = a.address_id
group by a.governorate
order by sales desc, a.governorate"""
)

SALES_FOR_GOVERNORATE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select a.governorate, cast(sum(s.quantity * s.unit_price_egp) as decimal(38,2)) sales
from sale_lines s join addresses a on s.ship_to_address_id = a.address_id
group by a.governorate
having lower(rtrim(a.governorate)) = 'south sinai'
order by sales desc"""
)

RETURN_RATE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
lines as (select distinct i.order_item_id from order_items i
          join cur_orders o using (order_id)
          where lower(rtrim(o.order_status)) = 'delivered'),
c as (select count(*) n,
             count(*) filter (where order_item_id in (select order_item_id from item_returns)) r
      from lines)
select """
    + exact_count_ratio_sql("r", "n", 12)
    + """ as return_rate from c"""
)

ORDER_LINE_DETAIL_SQL = """
select o.order_id, o.order_date, o.customer_id, o.ship_to_address_id, o.channel,
       o.payment_method, o.order_status, o.is_paid, o.ingested_at as order_ingested_at,
       i.order_item_id, i.product_id, i.quantity, i.unit_price_egp, i.discount_pct,
       i.line_status, i.ingested_at as line_ingested_at, p.sku, p.product_name, p.brand,
       p.subcategory_id, p.seller_id, p.unit_cost_egp, p.list_price_egp, p.is_fragile,
       p.warranty_months, s.subcategory_name, c.category_id, c.category_name
from order_headers o join order_items i on o.order_id = i.order_id
join products p on i.product_id = p.product_id
join subcategories s on p.subcategory_id = s.subcategory_id
join categories c on s.category_id = c.category_id
"""

ORDERS_NOT_CANCELLED_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select order_id, order_date, customer_id, ship_to_address_id, channel, payment_method,
       order_status, is_paid, ingested_at
from cur_orders where order_status is not null and lower(rtrim(order_status)) <> 'cancelled'"""
)

ORDERS_DELIVERED_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select order_id, order_date, customer_id, ship_to_address_id, channel, payment_method,
       order_status, is_paid, ingested_at
from cur_orders where lower(rtrim(order_status)) = 'delivered'"""
)

ORDER_LINES_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select l.order_item_id, l.order_id, o.order_date, o.customer_id, o.order_status,
       l.product_id, l.quantity, l.unit_price_egp
from cur_lines l join cur_orders o using (order_id)"""
)

LINE_MEASURES_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select l.order_item_id,
       cast(l.quantity * l.unit_price_egp as decimal(18,2)) revenue_egp,
       cast(l.quantity * p.unit_cost_egp as decimal(18,2)) cost_egp,
       cast(l.quantity * l.unit_price_egp - l.quantity * p.unit_cost_egp as decimal(18,2)) gross_profit_egp
from cur_lines l join products p using (product_id)"""
)

LINES_WITH_RETURN_FLAG_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
claims as (select order_item_id, count(distinct return_id) n from item_returns group by 1)
select l.order_item_id, coalesce(c.n, 0) as returns, coalesce(c.n, 0) > 0 as is_returned
from cur_lines l left join claims c using (order_item_id)"""
)

PRODUCT_HIERARCHY_SQL = """
select p.product_id, p.subcategory_id, s.subcategory_name, c.category_id, c.category_name
from products p join subcategories s on p.subcategory_id = s.subcategory_id
join categories c on s.category_id = c.category_id
"""
