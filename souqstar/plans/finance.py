"""What customers were charged, and how reported sales changed after their month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.functions.dates import utc_month
from souqstar.functions.money import line_revenue, money
from souqstar.functions.status import status_is_not
from souqstar.plans.sales import CURRENT_VERSIONS_SQL, sales_lines
from souqstar.plans.warehouse import StarCheckError, star_root
from souqstar.session import scratch_path
from souqstar.sources.tables import SourceTables, replace_table

# ---------------------------------------------------------------------------
# Shipping and VAT by line
# ---------------------------------------------------------------------------


def _shares(lines: DataFrame, charge: str, share: str) -> DataFrame:
    """Split the order's ``charge`` over its lines by ``_weight``, to the hundredth.

    Each line gets its part rounded down. The hundredths left over are as many as the
    remainders add up to, and go to the lines with the largest ones."""
    order = Window.partitionBy("order_id")
    part = (F.col(charge) * 100).cast("decimal(18,0)") * F.col("_weight")
    by_loss = order.orderBy(F.col("_rest").desc(), "order_item_id")
    lines = lines.withColumn("_rest", part % F.col("_total"))
    left_over = F.sum("_rest").over(order) / F.col("_total")
    one_more = F.when(F.row_number().over(by_loss) <= left_over, 1).otherwise(0)
    hundredths = F.expr(f"(cast({charge} * 100 as decimal(18,0)) * _weight) div _total") + one_more
    return lines.withColumn(share, money(hundredths.cast("decimal(18,0)") / 100)).drop("_rest")


def order_charges(order_headers: DataFrame, order_items: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Each sale line with its share of the order's shipping fee and VAT.

    Shares follow the lines' revenue, or are equal where an order has none, and add up
    exactly to what the order was charged. They are NULL for an order without totals.
    All steps group by order, so lines are shuffled to their order once."""
    totals = order_totals.select("order_id", "shipping_fee_egp", "vat_egp").dropDuplicates(["order_id"])
    order = Window.partitionBy("order_id")
    lines = (
        sales_lines(order_headers, order_items)
        .select("order_item_id", "order_id", money(line_revenue()).alias("revenue_egp"))
        .join(totals, "order_id", "left")
        .withColumn("_revenue", F.sum("revenue_egp").over(order))
        .withColumn("_weight", F.when(F.col("_revenue") == 0, 1).otherwise(F.col("revenue_egp") * 100).cast("decimal(18,0)"))
        .withColumn("_total", F.sum("_weight").over(order).cast("decimal(18,0)"))
    )
    lines = _shares(_shares(lines, "shipping_fee_egp", "shipping_egp"), "vat_egp", "_vat")
    charged = money(F.col("revenue_egp") + F.col("shipping_egp") + F.col("_vat"))
    return lines.select(
        "order_item_id", "order_id", "revenue_egp", "shipping_egp", F.col("_vat").alias("vat_egp"), charged.alias("charged_egp")
    )


def publish_order_charges(charges: DataFrame, order_totals: DataFrame, root: str) -> DataFrame:
    """Store ``charges`` as table ``fact_order_charges`` under ``root``. Raises
    :class:`StarCheckError`, and leaves the table as it was, if the shares of an order do
    not add up to its charges."""
    charges = charges.checkpoint()
    added = charges.groupBy("order_id").agg(F.sum("shipping_egp").alias("_shipping"), F.sum("vat_egp").alias("_vat"))
    wrong = added.join(order_totals, "order_id").where(
        ~(F.col("_shipping").eqNullSafe(F.col("shipping_fee_egp")) & F.col("_vat").eqNullSafe(F.col("vat_egp")))
    )
    found = wrong.select("order_id").limit(20).collect()
    if found:
        raise StarCheckError(f"shares do not add up to the charges of orders {[row[0] for row in found]}")
    return replace_table(charges, root, "fact_order_charges")


# ---------------------------------------------------------------------------
# Sales as reported at each closing
# ---------------------------------------------------------------------------


def _reported(rows: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """The version of each ``key`` that every month's closing saw last, with the closing
    ``since`` which it counts and the one ``until`` which another replaces it."""
    versions = Window.partitionBy(key).orderBy("ingested_at")
    return (
        rows.select(key, "ingested_at", *columns, utc_month("ingested_at").alias("since"))
        .withColumn("until", F.lead("since").over(versions))
        .where("until is null or until > since")
        .drop("ingested_at")
    )


def sales_restatements(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order month, each closing at which its sales differ from the closing before.

    A line adds its value to the first closing that knows both it and a valid version of
    its order, and takes it back at the closing where either is replaced. So the work
    follows the number of versions, not that of closings."""
    orders = _reported(order_headers, "order_id", "order_status", F.trunc("order_date", "month").alias("order_month"))
    orders = orders.where(status_is_not("order_status", "Cancelled"))
    lines = _reported(order_items, "order_item_id", "order_id", line_revenue().alias("value"))
    both = lines.join(orders.withColumnsRenamed({"since": "_since", "until": "_until"}), "order_id").select(
        "order_month", "value", F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")
    )
    postings = both.where("until is null or since < until").select(
        "order_month",
        F.inline(
            F.array(
                F.struct(F.col("since").alias("closing_month"), F.col("value").alias("change")),
                F.struct(F.col("until").alias("closing_month"), (-F.col("value")).alias("change")),
            )
        ),
    )
    changes = (
        postings.where("closing_month is not null")
        .groupBy("order_month", "closing_month")
        .agg(F.sum("change").cast("decimal(38,2)").alias("change"))
        .where("change != 0")
    )
    so_far = Window.partitionBy("order_month").orderBy("closing_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("order_month", "closing_month", F.sum("change").over(so_far).cast("decimal(38,2)").alias("gmv"), "change")


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def order_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the charges beside the sales fact of the published star."""
    t = SourceTables(spark, data_dir)
    charges = order_charges(t.order_headers, t.order_items, t.order_totals)
    return publish_order_charges(charges, t.order_totals, star_root(spark, data_dir))


def sales_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the closings as table ``sales_restatements`` in the work folder."""
    t = SourceTables(spark, data_dir)
    return replace_table(sales_restatements(t.order_headers, t.order_items), scratch_path(spark, "closings"), "sales_restatements")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------


def _share_sql(charge: str) -> str:
    part = f"cast({charge} * 100 as hugeint) * w"
    rank = f"row_number() over (partition by order_id order by ({part}) % t desc, order_item_id)"
    left = f"cast({charge} * 100 as hugeint) - sum(({part}) // t) over (partition by order_id)"
    return f"cast((({part}) // t + case when {rank} <= {left} then 1 else 0 end) * 0.01 as decimal(18,2))"


ORDER_CHARGES_SQL = f"""with {CURRENT_VERSIONS_SQL},
r as (select order_item_id, order_id, cast(quantity * unit_price_egp as decimal(18,2)) revenue_egp from sale_lines),
g as (select *, cast(case when sum(revenue_egp) over (partition by order_id) = 0 then 1 else revenue_egp * 100 end as hugeint) w from r),
l as (select g.*, sum(w) over (partition by order_id)::hugeint t, shipping_fee_egp, vat_egp vat
      from g left join (select distinct * from order_totals) using (order_id)),
s as (select *, {_share_sql('shipping_fee_egp')} shipping_egp, {_share_sql('vat')} vat_egp from l)
select order_item_id, order_id, revenue_egp, shipping_egp, vat_egp,
       cast(revenue_egp + shipping_egp + vat_egp as decimal(18,2)) charged_egp from s"""

SALES_RESTATEMENTS_SQL = """
with closings as (
  select cast(unnest(generate_series(date_trunc('month', min(i)), date_trunc('month', max(i)), interval 1 month)) as date) c
  from (select ingested_at at time zone 'UTC' i from order_headers union all select ingested_at at time zone 'UTC' from order_items)),
o as (select c, h.* from closings join order_headers h on ingested_at at time zone 'UTC' < c + interval 1 month
      qualify row_number() over (partition by c, order_id order by ingested_at desc) = 1),
l as (select c, i.* from closings join order_items i on ingested_at at time zone 'UTC' < c + interval 1 month
      qualify row_number() over (partition by c, order_item_id order by ingested_at desc) = 1),
g as (select c, cast(date_trunc('month', order_date) as date) m, sum(quantity * unit_price_egp) gmv
      from o join l using (c, order_id) where lower(rtrim(order_status)) <> 'cancelled' group by all),
every as (select m, c, coalesce(gmv, 0) gmv from (select distinct m from g) cross join closings left join g using (m, c)),
d as (select *, gmv - coalesce(lag(gmv) over (partition by m order by c), 0) change from every)
select m order_month, c closing_month, cast(gmv as decimal(38,2)) gmv, cast(change as decimal(38,2)) change from d where change <> 0"""
