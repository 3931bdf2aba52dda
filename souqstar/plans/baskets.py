"""What is bought together, and what sellers are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.functions.money import line_revenue
from souqstar.functions.status import status_is
from souqstar.plans.sales import CURRENT_VERSIONS_SQL, sales_lines
from souqstar.session import scratch_path
from souqstar.sources.tables import SourceTables, replace_table


def basket_affinity(
    order_headers: DataFrame, order_items: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Pairs of subcategories that share an order more often than chance.

    Orders with the same set of subcategories are counted first, so pairs are
    formed once per different basket, not once per order. A basket holds at most
    the subcategories of the taxonomy, however many lines its order has."""
    names = subcategories.select("subcategory_id", "subcategory_name").dropDuplicates(["subcategory_id"])
    known = products.select("product_id", "subcategory_id").join(names, "subcategory_id", "left_semi")
    baskets = (
        sales_lines(order_headers, order_items)
        .select("order_id", "product_id")
        .join(known, "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("subcategory_id")).alias("basket"))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each member is also paired with itself, which counts the baskets that hold it.
    # The counts have at most one row per pair of subcategories.
    counts = (
        baskets.select("basket", "n", F.explode("basket").alias("a"))
        .select("n", "a", "basket", F.explode("basket").alias("b"), (F.col("a") == F.col("basket")[0]).alias("_first"))
        .where(F.col("a") <= F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("_first") & (F.col("a") == F.col("b")), F.col("n"))).alias("_baskets"))
        .checkpoint()
    )
    total = F.lit(counts.agg(F.sum("_baskets")).first()[0]).cast("bigint")
    holding = counts.where(F.col("a") == F.col("b")).join(names, F.col("a") == F.col("subcategory_id"))
    a = holding.select("a", F.col("subcategory_name").alias("name_a"), F.col("n").alias("_a"))
    b = holding.select("b", F.col("subcategory_name").alias("name_b"), F.col("n").alias("_b"))
    pairs = counts.where(F.col("a") < F.col("b")).select("a", "b", F.col("n").alias("orders")).join(a, "a").join(b, "b")

    def product(x, y):
        return x.cast("decimal(19,0)") * y.cast("decimal(19,0)")

    together, by_chance = product(F.col("orders"), total), product(F.col("_a"), F.col("_b"))
    return pairs.where(together > by_chance).select(
        F.col("a").alias("subcategory_a"),
        F.col("b").alias("subcategory_b"),
        "name_a",
        "name_b",
        "orders",
        (F.col("orders") / total).alias("support"),
        (F.col("orders") / F.col("_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("_b")).alias("confidence_ba"),
        (together.cast("double") / by_chance.cast("double")).alias("lift"),
    )


def seller_settlement(
    order_headers: DataFrame, order_items: DataFrame, products: DataFrame, item_returns: DataFrame
) -> DataFrame:
    """Per seller and month with any posting: sales by order date, refunds by
    return date (by landing date, in UTC, where it is missing), and the balance.

    Lines and refunds are summed per product before they meet the sellers, so a
    product with a large part of all lines costs one row per month there."""
    lines = sales_lines(order_headers, order_items, ("order_date",))
    zero = F.lit(0).cast("decimal(18,2)")
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    refunded = item_returns.dropDuplicates(["return_id"]).where(status_is("return_status", "Refunded"))
    claims = refunded.select(
        "order_item_id",
        F.trunc(F.coalesce("return_date", landed_on), "month").alias("month"),
        F.coalesce("refund_amount_egp", zero).alias("refund"),
    )
    sales = lines.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("sales")
    )
    refunds = (
        lines.select("order_item_id", "product_id")
        .join(claims, "order_item_id")
        .groupBy("product_id", "month")
        .agg(F.sum("refund").cast("decimal(38,2)").alias("refunds"))
    )
    months = (
        sales.unionByName(refunds, allowMissingColumns=True)
        .join(products.select("product_id", "seller_id").dropDuplicates(["product_id"]), "product_id")
        .groupBy("seller_id", "month")
        .agg(
            F.coalesce(F.sum("sales"), zero).cast("decimal(38,2)").alias("sales_egp"),
            F.coalesce(F.sum("refunds"), zero).cast("decimal(38,2)").alias("refunds_egp"),
        )
        .withColumn("net_egp", (F.col("sales_egp") - F.col("refunds_egp")).cast("decimal(38,2)"))
    )
    so_far = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance_egp", F.sum("net_egp").over(so_far).cast("decimal(38,2)"))


def basket_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return basket_affinity(t.order_headers, t.order_items, t.products, t.subcategories)


def seller_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the statements as table ``seller_settlement`` in the work folder."""
    t = SourceTables(spark, data_dir)
    statements = seller_settlement(t.order_headers, t.order_items, t.products, t.item_returns)
    return replace_table(statements, scratch_path(spark, "settlement"), "seller_settlement")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

BASKET_AFFINITY_SQL = f"""with {CURRENT_VERSIONS_SQL},
m as (select distinct order_id, subcategory_id s from sale_lines join products using (product_id)
      where subcategory_id in (select subcategory_id from subcategories)),
h as (select s, count(*) n from m group by s),
p as (select x.s a, y.s b, count(*) n from m x join m y on x.order_id = y.order_id and x.s < y.s group by all),
t as (select count(distinct order_id) n from m),
names as (select subcategory_id s, any_value(subcategory_name) name from subcategories group by all)
select p.a subcategory_a, p.b subcategory_b, na.name name_a, nb.name name_b, p.n orders, p.n / t.n support,
       p.n / ha.n confidence_ab, p.n / hb.n confidence_ba,
       cast(p.n * t.n as double) / cast(ha.n * hb.n as double) lift
from p, t, h ha, h hb, names na, names nb
where ha.s = p.a and hb.s = p.b and na.s = p.a and nb.s = p.b and p.n * t.n > ha.n * hb.n"""

SELLER_SETTLEMENT_SQL = f"""with {CURRENT_VERSIONS_SQL},
owned as (select l.*, p.seller_id from sale_lines l
          join (select distinct product_id, seller_id from products) p using (product_id)),
posted as (
  select seller_id, date_trunc('month', order_date) m, quantity * unit_price_egp sales, 0 refunds from owned
  union all
  select seller_id, date_trunc('month', coalesce(return_date, cast(r.ingested_at at time zone 'UTC' as date))), 0,
         coalesce(refund_amount_egp, 0)
  from owned join (select * from item_returns qualify row_number() over (partition by return_id) = 1) r
    using (order_item_id)
  where lower(rtrim(return_status)) = 'refunded'),
g as (select seller_id, cast(m as date) as "month", cast(sum(sales) as decimal(38,2)) sales_egp,
             cast(sum(refunds) as decimal(38,2)) refunds_egp from posted group by all)
select *, cast(sales_egp - refunds_egp as decimal(38,2)) net_egp,
       cast(sum(sales_egp - refunds_egp) over (partition by seller_id order by "month") as decimal(38,2)) balance_egp
from g"""
