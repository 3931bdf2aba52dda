"""Reports along the star's axes: date, customer segment, geography, seller,
product hierarchy and channel, plus a rollup, a seller scorecard, top
products per category and a flat view of the stored star.

Every report groups fact rows that carry the attributes it needs. From a stored
star these are :func:`~souqstar.plans.warehouse.star_rows`, which joins only the
dimensions asked for; :func:`~souqstar.plans.warehouse.sales_facts` gives the same
rows from source tables. Grouping uses built-in aggregates, so grouping keys that are heavily skewed (one
governorate holding a third of sales, one product a tenth of lines) are
reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.functions.money import rounded_ratio
from souqstar.plans.sales import returned_line_ids
from souqstar.plans.warehouse import FACT_ROWS_SQL, read_star, star_root, star_rows
from souqstar.sources.tables import read_table


def sales_measures() -> list:
    """Distinct orders, units and the three money measures of a group."""
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue_egp").cast("decimal(38,2)").alias("revenue_egp"),
        F.sum("cost_egp").cast("decimal(38,2)").alias("cost_egp"),
        F.sum("gross_profit_egp").cast("decimal(38,2)").alias("gross_profit_egp"),
    ]


def sales_by(facts: DataFrame, *columns) -> DataFrame:
    """Sales measures per group of ``columns`` (exact values; NULL is a group)."""
    return facts.groupBy(*columns).agg(*sales_measures())


def with_date_parts(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            "year": F.year("order_date").cast("smallint"),
            "quarter": F.quarter("order_date").cast("tinyint"),
            "month": F.month("order_date").cast("tinyint"),
        }
    )


def sales_by_date(facts: DataFrame) -> DataFrame:
    return sales_by(with_date_parts(facts), "year", "quarter", "month")


def sales_by_segment(facts: DataFrame) -> DataFrame:
    return sales_by(facts, "segment")


def sales_by_geography(facts: DataFrame) -> DataFrame:
    return sales_by(facts, "governorate", "city")


def sales_by_seller(facts: DataFrame) -> DataFrame:
    return sales_by(facts, "seller_id", "seller_type")


def sales_by_product_hierarchy(facts: DataFrame) -> DataFrame:
    return sales_by(facts, "category_name", "subcategory_name")


def sales_by_channel(facts: DataFrame) -> DataFrame:
    return sales_by(facts, "channel")


def sales_rollup(facts: DataFrame) -> DataFrame:
    """Revenue and gross profit for all eight groupings of year, category and
    governorate. ``level`` has bit 4 set when the year is rolled up, 2 for the
    category and 1 for the governorate (7 is the grand total)."""
    return (
        with_date_parts(facts)
        .cube("year", "category_name", "governorate")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("revenue_egp").cast("decimal(38,2)").alias("revenue_egp"),
            F.sum("gross_profit_egp").cast("decimal(38,2)").alias("gross_profit_egp"),
        )
        .select("year", "category_name", "governorate", "level", "revenue_egp", "gross_profit_egp")
    )


def seller_scorecard(facts: DataFrame, item_returns: DataFrame) -> DataFrame:
    """Per seller with sales: rating, orders, lines, revenue, gross profit and
    the share of its lines with at least one return claim."""
    flagged = returned_line_ids(item_returns).withColumn("_returned", F.lit(1))
    lines = facts.select(
        "seller_id", "rating", "order_id", "order_item_id", "revenue_egp", "gross_profit_egp"
    ).join(flagged, "order_item_id", "left")
    return (
        lines.groupBy("seller_id")
        .agg(
            F.first("rating").alias("rating"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue_egp").cast("decimal(38,2)").alias("revenue_egp"),
            F.sum("gross_profit_egp").cast("decimal(38,2)").alias("gross_profit_egp"),
            F.count("_returned").alias("returned_lines"),
        )
        .withColumn("returned_share", rounded_ratio(F.col("returned_lines"), F.col("lines"), 24, 12))
    )


def top_products_by_revenue(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category; ties go
    to the smaller product id.

    Revenue is summed per product first; the ranking window then sees one row
    per product, and its ``row_number() <= k`` filter is applied per
    partition before the shuffle, so a large category sends at most ``k``
    rows per partition."""
    per_product = facts.groupBy("category_name", "product_id").agg(
        F.first("product_name").alias("product_name"),
        F.sum("revenue_egp").cast("decimal(38,2)").alias("revenue_egp"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    w = Window.partitionBy("category_name").orderBy(F.desc("revenue_egp"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_name", "rank", "product_id", "product_name", "revenue_egp", "quantity")
    )


def star_view(star: dict[str, DataFrame]) -> DataFrame:
    """Flat view of a stored star: each fact line with its calendar, customer,
    geography, seller and product attributes."""
    f = star["fact_sales"]
    return (
        f.join(star["dim_date"].select("date_key", "date", "year", "month"), "date_key")
        .join(star["dim_customer"].select("customer_key", "segment"), "customer_key")
        .join(star["dim_geo"].select("geo_key", "governorate", "city"), "geo_key")
        .join(star["dim_seller"].select("seller_key", "seller_id", "seller_type"), "seller_key")
        .join(star["dim_product"].select("product_key", "category_name", "subcategory_name"), "product_key")
        .select(
            "order_item_id",
            F.col("date").alias("order_date"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "segment",
            "governorate",
            "city",
            "seller_id",
            "seller_type",
            "category_name",
            "subcategory_name",
            "channel",
            "quantity",
            "revenue_egp",
            "cost_egp",
            "gross_profit_egp",
        )
    )


def register_star_view(spark: SparkSession, root: str, view_name: str = "sales_star_view") -> DataFrame:
    """Register the flat view over the star published under ``root`` as a
    temporary view and return it."""
    star_view(read_star(spark, root)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def _facts(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return star_rows(read_star(spark, star_root(spark, data_dir)), *attributes)


def sales_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_date(_facts(spark, data_dir, "order_date"))


def sales_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_segment(_facts(spark, data_dir, "segment"))


def sales_by_geography_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_geography(_facts(spark, data_dir, "governorate", "city"))


def sales_by_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_seller(_facts(spark, data_dir, "seller_id", "seller_type"))


def sales_by_product_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_product_hierarchy(_facts(spark, data_dir, "category_name", "subcategory_name"))


def sales_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_channel(_facts(spark, data_dir))


def sales_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rollup(_facts(spark, data_dir, "order_date", "category_name", "governorate"))


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _facts(spark, data_dir, "seller_id", "rating")
    return seller_scorecard(facts, read_table(spark, data_dir, "item_returns"))


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_revenue(_facts(spark, data_dir, "category_name", "product_id", "product_name"))


def sales_star_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view over the star of the source tables."""
    return register_star_view(spark, star_root(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_MEASURES_SQL = """count(distinct order_id) orders, cast(sum(quantity) as bigint) quantity,
       cast(sum(revenue_egp) as decimal(38,2)) revenue_egp, cast(sum(cost_egp) as decimal(38,2)) cost_egp,
       cast(sum(gross_profit_egp) as decimal(38,2)) gross_profit_egp"""


def _by_sql(select_cols: str, group_cols: str) -> str:
    return f"with {FACT_ROWS_SQL} select {select_cols}, {_MEASURES_SQL} from f group by {group_cols}"


SALES_BY_DATE_SQL = _by_sql(
    'cast(year(order_date) as smallint) as "year", cast(quarter(order_date) as tinyint) as "quarter", '
    'cast(month(order_date) as tinyint) as "month"',
    "1, 2, 3",
)
SALES_BY_SEGMENT_SQL = _by_sql("segment", "segment")
SALES_BY_GEOGRAPHY_SQL = _by_sql("governorate, city", "governorate, city")
SALES_BY_SELLER_SQL = _by_sql("seller_id, seller_type", "seller_id, seller_type")
SALES_BY_PRODUCT_HIERARCHY_SQL = _by_sql("category_name, subcategory_name", "category_name, subcategory_name")
SALES_BY_CHANNEL_SQL = _by_sql("channel", "channel")

SALES_ROLLUP_SQL = f"""with {FACT_ROWS_SQL}
select cast(year(order_date) as smallint) as "year", category_name, governorate,
       cast(grouping(year(order_date), category_name, governorate) as integer) level,
       cast(sum(revenue_egp) as decimal(38,2)) revenue_egp,
       cast(sum(gross_profit_egp) as decimal(38,2)) gross_profit_egp
from f group by cube (year(order_date), category_name, governorate)"""

SELLER_SCORECARD_SQL = f"""with {FACT_ROWS_SQL},
r as (select distinct order_item_id from item_returns),
g as (select seller_id, any_value(rating) rating, count(distinct order_id) orders, count(*) lines,
             cast(sum(revenue_egp) as decimal(38,2)) revenue_egp,
             cast(sum(gross_profit_egp) as decimal(38,2)) gross_profit_egp,
             count(r.order_item_id) returned_lines
      from f left join r using (order_item_id) group by seller_id)
select seller_id, rating, orders, lines, revenue_egp, gross_profit_egp, returned_lines,
       cast((cast(returned_lines as hugeint) * 1000000000000 * 2 + lines) // (2 * lines) as decimal(38,0))
         * cast('1e-12' as decimal(38,12)) returned_share
from g"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""with {FACT_ROWS_SQL},
p as (select category_name, product_id, any_value(product_name) product_name,
             cast(sum(revenue_egp) as decimal(38,2)) revenue_egp, cast(sum(quantity) as bigint) quantity
      from f group by category_name, product_id)
select category_name, cast(row_number() over (partition by category_name
         order by revenue_egp desc, product_id) as integer) rank,
       product_id, product_name, revenue_egp, quantity
from p qualify rank <= 10"""

SALES_STAR_VIEW_SQL = f"""with {FACT_ROWS_SQL}
select order_item_id, order_date, cast(year(order_date) as integer) as "year",
       cast(month(order_date) as integer) as "month", segment, governorate, city, seller_id, seller_type,
       category_name, subcategory_name, channel, quantity, revenue_egp, cost_egp, gross_profit_egp
from f"""
