"""Dashboard figures where a bounded error buys a fixed-size aggregate:
distinct buyers per month, order-value quantiles per channel, best-selling
products, and grouping of customer ids that belong to one person.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile
sketch; both are mergeable partial aggregates, so a group of any size costs
one small sketch per partition. The best-seller list counts lines exactly
(the per-product counts are a partial aggregate too) and keeps the top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.functions.contact import normalized_email, normalized_phone
from souqstar.functions.money import line_revenue
from souqstar.operators.components import connected_components
from souqstar.operators.versions import current_lines
from souqstar.plans.sales import CURRENT_VERSIONS_SQL, sales_lines
from souqstar.sources.tables import SourceTables

# Relative standard deviation of the distinct-count sketch. At 1% the 5%
# bound on every row is five standard deviations away.
BUYERS_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_monthly_buyers(order_headers: DataFrame, order_items: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct buying customers per month of order date (months
    with sales only)."""
    lines = sales_lines(order_headers, order_items, ("customer_id", "order_date"))
    return lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers")
    )


def approx_order_value_quantiles(
    order_headers: DataFrame, order_items: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of order value per channel; each
    value's rank is within ``count / accuracy`` of the requested rank."""
    per_order = sales_lines(order_headers, order_items, ("channel",)).groupBy("order_id", "channel").agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("order_value")
    )
    q = F.percentile_approx("order_value", list(QUANTILES), accuracy)
    return per_order.groupBy("channel").agg(q.alias("_q")).select(
        "channel",
        *[
            F.col("_q").getItem(i).cast("decimal(38,2)").alias(name)
            for i, name in enumerate(("p25", "p50", "p75", "p99"))
        ],
    )


def approx_top_products(order_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most current lines (ties to the smaller
    product id), with their line counts.

    Counts are exact: the per-product count is a partial aggregate, so a
    product holding a tenth of all lines is combined map-side, and the top k
    are taken per partition before the final merge."""
    counts = current_lines(order_items).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.orderBy(F.desc("lines_estimate"), F.asc("product_id")).limit(k)


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids linked through a shared normalised email or phone (on any
    of their rows), grouped transitively: ``(customer_id, group_id,
    group_size)`` with the group's smallest id as ``group_id``."""
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    contacts = customers.select(
        "customer_id",
        F.array(
            F.concat(F.lit("e:"), normalized_email("email")),
            F.concat(F.lit("p:"), normalized_phone("phone")),
        ).alias("_keys"),
    )
    links = (
        contacts.select("customer_id", F.explode("_keys").alias("link"))
        .where(F.col("link").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    labels = connected_components(ids, links, "customer_id", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("group_id"), "group_size"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def approx_monthly_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return approx_monthly_buyers(t.order_headers, t.order_items)


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return approx_order_value_quantiles(t.order_headers, t.order_items)


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_products(SourceTables(spark, data_dir).order_items)


def customer_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_groups(SourceTables(spark, data_dir).customers)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact parts
# ---------------------------------------------------------------------------

APPROX_TOP_PRODUCTS_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """
select product_id, count(*) lines_estimate from cur_lines group by 1
order by lines_estimate desc, product_id limit 20"""
)

CUSTOMER_IDENTITY_GROUPS_SQL = """
with recursive k as (
  select customer_id id, 'e:' || lower(trim(email)) link from customers
  where email is not null and trim(email) <> ''
  union
  select customer_id, 'p:' || case when ltrim(phone) like '+20%'
                                    then '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                                    else regexp_replace(phone, '[^0-9]', '', 'g') end
  from customers where phone is not null and regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
e as (select a.id a, b.id b from k a join k b on a.link = b.link
      union select distinct customer_id, customer_id from customers),
r(a, b) as (select a, b from e union select r.a, e.b from r join e on r.b = e.a)
select a customer_id, min(b) group_id, count(distinct b) group_size from r group by a
"""
