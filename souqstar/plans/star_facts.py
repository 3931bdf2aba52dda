"""Facts and stored reports beside the sales fact: the customer version of each sale,
why lines are left out, returns, order fulfilment, and the dashboard's report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.functions.money import line_revenue
from souqstar.functions.status import status_is
from souqstar.operators.versions import current_lines, current_orders, latest_version
from souqstar.plans import reports
from souqstar.plans.incremental import CUSTOMER_SCD2_SQL, customer_versions
from souqstar.plans.sales import CURRENT_VERSIONS_SQL
from souqstar.plans.warehouse import FACT_ROWS_SQL, FACT_SALES_SQL, StarCheckError, read_star, star_root, star_rows
from souqstar.session import scratch_path
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables, replace_table

# ---------------------------------------------------------------------------
# Customer version of each sale
# ---------------------------------------------------------------------------


def fact_customer_version(star: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Each fact line with the customer version valid on its order date: the last one
    begun by then, or else the first.

    The versions of a customer, one for each change of attributes, are few. They are
    gathered in a list, so a sale looks its version up there. It is a plain join by
    customer, which Spark splits for a customer with very many sales."""
    version = F.struct(
        F.when(F.col("version") > 1, F.to_date("valid_from")).alias("start"), "version", "segment", "is_prime"
    )
    lists = customer_versions(customers).groupBy("customer_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    sales = star_rows({**star, "fact_sales": star["fact_sales"].select("order_item_id", "customer_key", "date_key")}, "customer_id", "order_date")
    begun = F.filter("versions", lambda v: v["start"].isNull() | (v["start"] <= F.col("order_date")))
    held = sales.join(lists, "customer_id").withColumn("held", F.element_at(begun, -1))
    return held.select("order_item_id", "customer_id", "order_date", "held.version", "held.segment", "held.is_prime")


# ---------------------------------------------------------------------------
# Lines in and out of the fact
# ---------------------------------------------------------------------------

OUTCOMES = (
    "order_missing",
    "cancelled",
    "status_missing",
    "customer_missing",
    "address_missing",
    "product_missing",
    "hierarchy_missing",
    "seller_missing",
    "loaded",
)


def line_outcomes(t: SourceTables) -> DataFrame:
    """Every current line with its ``outcome``: the first reason that keeps it out of the
    fact, or ``loaded``. Reasons are found at order and at product grain, so lines meet
    two joins."""
    there = lambda name: F.lit(True).alias(name)
    orders = (
        current_orders(t.order_headers)
        .join(t.customers.select("customer_id", there("customer")).distinct(), "customer_id", "left")
        .join(t.addresses.select(F.col("address_id").alias("ship_to_address_id"), there("address")).distinct(), "ship_to_address_id", "left")
        .select(
            "order_id",
            F.when(status_is("order_status", "Cancelled"), "cancelled")
            .when(F.col("order_status").isNull(), "status_missing")
            .when(F.col("customer").isNull(), "customer_missing")
            .when(F.col("address").isNull(), "address_missing")
            .otherwise("")
            .alias("order_fault"),
        )
    )
    hierarchy = t.subcategories.join(t.categories, "category_id", "left_semi").select("subcategory_id", there("hierarchy")).distinct()
    products = (
        t.products.dropDuplicates(["product_id"])
        .join(hierarchy, "subcategory_id", "left")
        .join(t.sellers.select("seller_id", there("seller")).distinct(), "seller_id", "left")
        .select(
            "product_id",
            F.when(F.col("hierarchy").isNull(), "hierarchy_missing")
            .when(F.col("seller").isNull(), "seller_missing")
            .otherwise("loaded")
            .alias("product_outcome"),
        )
    )
    outcome = (
        F.when(F.col("order_fault").isNull(), "order_missing")
        .when(F.col("order_fault") != "", F.col("order_fault"))
        .otherwise(F.coalesce("product_outcome", F.lit("product_missing")))
    )
    lines = current_lines(t.order_items).join(products, "product_id", "left").join(orders, "order_id", "left")
    return lines.withColumn("outcome", outcome).drop("order_fault", "product_outcome")


def fact_load_audit(t: SourceTables, star: dict[str, DataFrame], root: str) -> DataFrame:
    """Lines, orders and value by outcome, nine rows in all. The lines left out are stored
    as table ``left_out_lines`` under ``root``. Raises :class:`StarCheckError` if the
    loaded lines are not those of the published fact.

    Outcomes are found once and stored as table ``line_outcomes``, from which the lines
    left out and the counts are read."""
    lines = replace_table(line_outcomes(t), root, "line_outcomes")
    replace_table(lines.where("outcome != 'loaded'"), root, "left_out_lines")
    per_order = lines.groupBy("outcome", "order_id").agg(F.count("*").alias("lines"), F.sum(line_revenue()).alias("value_egp"))
    counts = per_order.groupBy("outcome").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"), F.sum("value_egp").alias("value_egp")
    )
    every = t.spark.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    money = F.coalesce("value_egp", F.lit(0)).cast("decimal(38,2)").alias("value_egp")
    zero = F.lit(0).cast("long")
    audit = every.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("lines", zero).alias("lines"), F.coalesce("orders", zero).alias("orders"), money
    )
    audit = replace_table(audit, root, "fact_load_audit")
    fact = star["fact_sales"].agg(F.count("*"), F.count_distinct("order_id"), F.coalesce(F.sum("revenue_egp"), F.lit(0))).first()
    loaded = audit.where("outcome = 'loaded'").select("lines", "orders", "value_egp").first()
    if tuple(fact) != tuple(loaded):
        raise StarCheckError(f"the fact has {tuple(fact)} lines, orders and revenue, the sources give {tuple(loaded)}")
    return audit


# ---------------------------------------------------------------------------
# Returns and fulfilment
# ---------------------------------------------------------------------------


def fact_returns(star: dict[str, DataFrame], item_returns: DataFrame) -> DataFrame:
    """Each return claim on a fact line, with the line's dimension keys."""
    keys = ["order_item_id", "order_id", "date_key", "customer_key", "product_key", "seller_key", "geo_key"]
    sales = star["fact_sales"].select(keys).join(star["dim_date"].select("date_key", F.col("date").alias("order_date")), "date_key")
    return latest_version(item_returns, "return_id", "ingested_at").join(sales, "order_item_id").select(
        "return_id",
        *keys,
        "return_date",
        F.date_diff("return_date", "order_date").alias("days_to_return"),
        "return_reason",
        "return_status",
        F.coalesce("refund_amount_egp", F.lit(0)).cast("decimal(18,2)").alias("refund_egp"),
    )


def order_fulfilment(t: SourceTables) -> DataFrame:
    """One row per current order with the dates of its payment, shipping, delivery and
    return.

    Orders, payments, shipments and returns are brought to one form and grouped by order
    once, instead of joining each of them."""
    columns = ["order_id", "header", "paid", "shipment", "shipped", "delivered", "returned"]

    def events(table: DataFrame, **values) -> DataFrame:
        return table.select("order_id", *(F.col(values[c]).alias(c) if c in values else F.lit(None).alias(c) for c in columns[1:]))

    orders = current_orders(t.order_headers).withColumn("header", F.struct("customer_id", "order_status", "order_date"))
    shipments = latest_version(t.shipments, "shipment_id", "ingested_at")
    returns = t.item_returns.groupBy("order_item_id").agg(F.min("return_date").alias("return_date"))
    returns = current_lines(t.order_items).select("order_item_id", "order_id").join(returns, "order_item_id")
    every = reduce(
        DataFrame.union,
        [
            events(orders, header="header"),
            events(latest_version(t.payments, "payment_id", "ingested_at"), paid="payment_date"),
            events(shipments, shipment="shipment_id", shipped="ship_date", delivered="delivery_date"),
            events(returns, returned="return_date"),
        ],
    )
    grouped = every.groupBy("order_id").agg(
        F.max("header").alias("header"),
        F.min("paid").alias("paid_date"),
        F.min("shipped").alias("shipped_date"),
        F.when(F.count("delivered") == F.count("shipment"), F.max("delivered")).alias("delivered_date"),
        F.min("returned").alias("returned_date"),
        F.count("shipment").alias("shipments"),
    )
    return grouped.where("header is not null").select(
        "order_id",
        "header.*",
        "paid_date",
        "shipped_date",
        "delivered_date",
        "returned_date",
        "shipments",
        F.date_diff("shipped_date", "header.order_date").alias("days_to_ship"),
        F.date_diff("delivered_date", "header.order_date").alias("days_to_deliver"),
    )


# ---------------------------------------------------------------------------
# Stored reports
# ---------------------------------------------------------------------------

REPORTS = {
    "date": (reports.sales_by_date, ("year", "quarter", "month")),
    "segment": (reports.sales_by_segment, ("segment",)),
    "geography": (reports.sales_by_geography, ("governorate", "city")),
    "seller": (reports.sales_by_seller, ("seller_id", "seller_type")),
    "product": (reports.sales_by_product_hierarchy, ("category_name", "subcategory_name")),
    "channel": (reports.sales_by_channel, ("channel",)),
}
_SUMS = ("quantity", "revenue_egp", "cost_egp", "gross_profit_egp")


def refresh_reports(star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write a table for each of the six reports, publish all of them together as set
    ``star_reports`` under ``root``, and return them as one. Raises
    :class:`StarCheckError`, and publishes nothing, if a report's totals are not those
    of the fact."""
    spark = star["fact_sales"].sparkSession
    stored, wanted = TableSet(spark, root, "star_reports"), star["fact_sales"].agg(*map(F.sum, _SUMS)).first()
    for name, (report, levels) in REPORTS.items():
        attributes = ["order_date"] if name == "date" else [c for c in levels if c not in star["fact_sales"].columns]
        table = stored.replace(name, report(star_rows(star, *attributes)))
        found = table.agg(*map(F.sum, _SUMS)).first()
        if tuple(found) != tuple(wanted):
            raise StarCheckError(f"report {name} adds up to {tuple(found)}, the fact to {tuple(wanted)}")
    stored.publish()
    return read_reports(spark, root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The published reports in one form, with up to three levels as text."""
    stored, parts = TableSet(spark, root, "star_reports"), []
    for name, (_, levels) in REPORTS.items():
        texts = [F.col(level).cast("string") for level in levels] + [F.lit(None).cast("string")] * (3 - len(levels))
        parts.append(
            stored.read(name).select(F.lit(name).alias("report"), *(text.alias(f"level_{i}") for i, text in enumerate(texts, 1)), "orders", *_SUMS)
        )
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_star(spark, star_root(spark, data_dir))


def fact_customer_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_customer_version(_star(spark, data_dir), SourceTables(spark, data_dir).customers)


def fact_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_load_audit(SourceTables(spark, data_dir), _star(spark, data_dir), scratch_path(spark, "audit"))


def fact_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = fact_returns(_star(spark, data_dir), SourceTables(spark, data_dir).item_returns)
    return replace_table(returns, star_root(spark, data_dir), "fact_returns")


def order_fulfilment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(order_fulfilment(SourceTables(spark, data_dir)), scratch_path(spark, "fulfilment"), "fact_fulfilment")


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_reports(_star(spark, data_dir), scratch_path(spark, "reports"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

FACT_CUSTOMER_VERSION_SQL = f"""
with {FACT_ROWS_SQL},
v as ({CUSTOMER_SCD2_SQL}),
held as (
  select f.order_item_id, max(case when cast(v.valid_from as date) <= f.order_date or v.version = 1 then v.version end) version
  from f join v on f.customer_id = v.customer_id group by f.order_item_id)
select f.order_item_id, f.customer_id, f.order_date, v.version, v.segment, v.is_prime
from f join held on f.order_item_id = held.order_item_id
join v on f.customer_id = v.customer_id and v.version = held.version
"""

FACT_LOAD_AUDIT_SQL = f"""
with {CURRENT_VERSIONS_SQL},
o as (
  select l.order_id, l.quantity * l.unit_price_egp value_egp, case
    when h.order_id is null then 'order_missing'
    when lower(rtrim(h.order_status)) = 'cancelled' then 'cancelled'
    when h.order_status is null then 'status_missing'
    when h.customer_id not in (select customer_id from customers) then 'customer_missing'
    when h.ship_to_address_id not in (select address_id from addresses) then 'address_missing'
    when p.product_id is null then 'product_missing'
    when s.subcategory_id is null then 'hierarchy_missing'
    when p.seller_id not in (select seller_id from sellers) then 'seller_missing'
    else 'loaded' end outcome
  from cur_lines l left join cur_orders h on l.order_id = h.order_id
  left join products p on l.product_id = p.product_id
  left join (select subcategory_id from subcategories where category_id in (select category_id from categories)) s
    on p.subcategory_id = s.subcategory_id)
select n.outcome, count(o.outcome) lines, count(distinct o.order_id) orders,
       cast(coalesce(sum(o.value_egp), 0) as decimal(38,2)) value_egp
from (select unnest({list(OUTCOMES)}) outcome) n left join o on n.outcome = o.outcome group by n.outcome
"""

FACT_RETURNS_SQL = f"""
with fs as ({FACT_SALES_SQL}),
r as (select * from item_returns qualify row_number() over (partition by return_id order by ingested_at desc) = 1)
select r.return_id, fs.order_item_id, fs.order_id, fs.date_key, fs.customer_key, fs.product_key, fs.seller_key,
       fs.geo_key, r.return_date,
       datediff('day', cast(strptime(cast(fs.date_key as varchar), '%Y%m%d') as date), r.return_date) days_to_return,
       r.return_reason, r.return_status, cast(coalesce(r.refund_amount_egp, 0) as decimal(18,2)) refund_egp
from r join fs on r.order_item_id = fs.order_item_id
"""

ORDER_FULFILMENT_SQL = f"""
with {CURRENT_VERSIONS_SQL},
p as (select order_id, min(payment_date) paid from payments group by order_id),
s as (select order_id, min(ship_date) shipped, count(*) n,
             case when count(delivery_date) = count(*) then max(delivery_date) end delivered
      from (select * from shipments qualify row_number() over (partition by shipment_id order by ingested_at desc) = 1)
      group by order_id),
r as (select l.order_id, min(i.return_date) returned
      from cur_lines l join item_returns i on l.order_item_id = i.order_item_id group by l.order_id)
select o.order_id, o.customer_id, o.order_status, o.order_date, p.paid paid_date, s.shipped shipped_date,
       s.delivered delivered_date, r.returned returned_date, coalesce(s.n, 0) shipments,
       datediff('day', o.order_date, s.shipped) days_to_ship, datediff('day', o.order_date, s.delivered) days_to_deliver
from cur_orders o left join p on o.order_id = p.order_id left join s on o.order_id = s.order_id
left join r on o.order_id = r.order_id
"""

_LEVELS_SQL = {
    "date": ("year(order_date)", "quarter(order_date)", "month(order_date)"),
    **{name: levels for name, (_, levels) in REPORTS.items() if name != "date"},
}

STAR_REPORTS_SQL = f"with {FACT_ROWS_SQL}\n" + "\nunion all\n".join(
    f"""select '{name}' report, {', '.join(f'cast({level} as varchar) level_{i}' for i, level in enumerate((*levels, 'null', 'null')[:3], 1))},
       count(distinct order_id) orders, sum(quantity) quantity, sum(revenue_egp) revenue_egp, sum(cost_egp) cost_egp,
       sum(gross_profit_egp) gross_profit_egp
from f group by 1, 2, 3, 4"""
    for name, levels in _LEVELS_SQL.items()
)
