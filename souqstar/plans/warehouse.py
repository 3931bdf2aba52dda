"""The star schema: calendar, customer, seller, geography and product
dimensions and the sales fact, built from the source tables.

Dimensions carry dense surrogate keys numbered in binary order of their
business key (see :mod:`souqstar.operators.keys`), so a rebuild of the same
input gives the same keys whatever the partitioning. The fact keeps one row
per current line of a current non-cancelled order whose customer, ship-to
address, product (with its subcategory and category) and seller exist.

The build stages all six tables in one fresh folder, checks them (unique
keys, unique business keys, every fact key resolving), and only then
publishes a pointer to the folder, so readers see either the whole previous
star or the whole new one; a failed check leaves the previous star.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.functions.dates import calendar_columns, date_key
from souqstar.functions.money import line_cost, line_revenue, money
from souqstar.functions.status import status_is_not
from souqstar.operators.keys import with_dense_key
from souqstar.operators.spine import date_bounds, date_spine
from souqstar.operators.versions import current_customers, current_lines, current_orders
from souqstar.schema import BUSINESS_KEYS, FACT_FOREIGN_KEYS, STAR_TABLES
from souqstar.session import run_concurrently, scratch_path
from souqstar.sources.table_sets import TableSet
from souqstar.sources.tables import SourceTables, current_version, new_folder, publish, read_table, table_state

STAR_NAMES = ("dim_date", "dim_customer", "dim_seller", "dim_geo", "dim_product", "fact_sales")


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def dim_date(orders: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last ``order_date`` of ``orders``.

    The span comes from a one-row aggregate and is expanded with ``sequence``,
    so the calendar costs one pass over the order dates."""
    return date_spine(date_bounds(orders, "order_date")).select(*calendar_columns("date"))


def dim_customer_members(customers: DataFrame) -> DataFrame:
    """One member per customer id from its latest version; personal data left out."""
    return current_customers(customers).select(
        "customer_id", "gender", "segment", "signup_date", "is_prime", "birth_year"
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return with_dense_key(dim_customer_members(customers), "customer_id", "customer_key").select(
        *STAR_TABLES["dim_customer"].column_names
    )


def dim_seller_members(sellers: DataFrame) -> DataFrame:
    """One member per seller id; a rating that does not fit ``decimal(3,2)``
    becomes NULL. The seller's name is left out."""
    return sellers.dropDuplicates(["seller_id"]).select(
        "seller_id",
        "seller_type",
        F.col("rating").try_cast("decimal(3,2)").alias("rating"),
        "onboard_date",
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    return with_dense_key(dim_seller_members(sellers), "seller_id", "seller_key").select(
        *STAR_TABLES["dim_seller"].column_names
    )


def dim_geo_members(addresses: DataFrame) -> DataFrame:
    """One member per address (identical places at different addresses stay
    separate); owner and default flag left out."""
    return addresses.dropDuplicates(["address_id"]).select(
        "address_id", "governorate", "city", "district", "postal_code"
    )


def dim_geo(addresses: DataFrame) -> DataFrame:
    return with_dense_key(dim_geo_members(addresses), "address_id", "geo_key").select(
        *STAR_TABLES["dim_geo"].column_names
    )


def dim_product_members(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products whose subcategory and category exist, with both names flattened
    in (one scan of each table; the taxonomy is joined by size-based strategy)."""
    subs = subcategories.select("subcategory_id", "category_id", "subcategory_name")
    cats = categories.select("category_id", "category_name")
    return (
        products.dropDuplicates(["product_id"])
        .join(subs, "subcategory_id", "inner")
        .join(cats, "category_id", "inner")
        .select(
            "product_id",
            "sku",
            "product_name",
            "brand",
            "category_name",
            "subcategory_name",
            "list_price_egp",
            "unit_cost_egp",
            "is_fragile",
            "warranty_months",
            "seller_id",
        )
    )


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    members = dim_product_members(products, subcategories, categories)
    return with_dense_key(members, "product_id", "product_key").select(
        *STAR_TABLES["dim_product"].column_names
    )


# ---------------------------------------------------------------------------
# Fact
# ---------------------------------------------------------------------------


def fact_orders(orders: DataFrame) -> DataFrame:
    """Those of the current orders that count as sales, with the attributes the fact keeps."""
    return orders.where(status_is_not("order_status", "Cancelled")).select(
        "order_id",
        "order_date",
        "customer_id",
        "ship_to_address_id",
        "channel",
        "payment_method",
        "order_status",
    )


def with_measures(lines: DataFrame) -> DataFrame:
    """Revenue, cost and gross profit of a line, each exact ``decimal(18,2)``."""
    return lines.withColumns(
        {
            "revenue_egp": money(line_revenue()),
            "cost_egp": money(line_cost()),
            "gross_profit_egp": money(line_revenue() - line_cost()),
        }
    )


def fact_rows_with_keys(
    order_headers: DataFrame,
    order_items: DataFrame,
    dim_customer_df: DataFrame,
    dim_geo_df: DataFrame,
    dim_product_df: DataFrame,
    dim_seller_df: DataFrame,
    current: bool = False,
) -> DataFrame:
    """Fact rows, but for ``sales_key``, with surrogate keys looked up in the given
    dimensions. With ``current``, the orders and lines given are current versions only,
    which are not looked for again.

    Order-level keys (customer, geography) are attached to the orders before
    they meet the lines, so those lookups run at order grain; the product and
    its owning seller are resolved once per product. Lines meet the products
    first, so that what they take from their order is not moved by product."""
    if not current:
        order_headers, order_items = current_orders(order_headers), current_lines(order_items)
    orders = (
        fact_orders(order_headers)
        .join(dim_customer_df.select("customer_id", "customer_key"), "customer_id", "inner")
        .join(
            dim_geo_df.select(F.col("address_id").alias("ship_to_address_id"), "geo_key"),
            "ship_to_address_id",
            "inner",
        )
    )
    product_keys = dim_product_df.select("product_id", "product_key", "seller_id", "unit_cost_egp").join(
        dim_seller_df.select("seller_id", "seller_key"), "seller_id", "inner"
    )
    lines = order_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_egp", "discount_pct"
    )
    rows = with_measures(lines.join(product_keys, "product_id", "inner").join(orders, "order_id", "inner"))
    columns = [c for c in STAR_TABLES["fact_sales"].column_names if c != "sales_key"]
    return rows.withColumn("date_key", date_key("order_date")).select(columns)


def fact_sales(
    order_headers: DataFrame,
    order_items: DataFrame,
    dim_customer_df: DataFrame,
    dim_geo_df: DataFrame,
    dim_product_df: DataFrame,
    dim_seller_df: DataFrame,
) -> DataFrame:
    """The sales fact; ``sales_key`` numbers the rows by ``order_item_id``."""
    rows = fact_rows_with_keys(order_headers, order_items, dim_customer_df, dim_geo_df, dim_product_df, dim_seller_df)
    keyed = with_dense_key(rows, "order_item_id", "sales_key", key_type="bigint")
    return keyed.select(*STAR_TABLES["fact_sales"].column_names)


def sales_facts(t: SourceTables, current: bool = False) -> DataFrame:
    """Fact rows with the attributes reports group by, without surrogate keys.

    Same rows as :func:`fact_sales` (the inner joins are the existence rules),
    carrying business ids and dimension attributes instead of keys. With ``current``,
    the orders and lines of ``t`` are current versions only."""
    headers, items = t.order_headers, t.order_items
    if not current:
        headers, items = current_orders(headers), current_lines(items)
    customers = current_customers(t.customers).select("customer_id", "segment")
    places = t.addresses.dropDuplicates(["address_id"]).select(
        F.col("address_id").alias("ship_to_address_id"), "governorate", "city"
    )
    orders = fact_orders(headers).join(customers, "customer_id", "inner").join(
        places, "ship_to_address_id", "inner"
    )
    sellers = t.sellers.dropDuplicates(["seller_id"]).select(
        "seller_id", "seller_type", F.col("rating").try_cast("decimal(3,2)").alias("rating")
    )
    products = (
        dim_product_members(t.products, t.subcategories, t.categories)
        .select("product_id", "product_name", "category_name", "subcategory_name", "seller_id", "unit_cost_egp")
        .join(sellers, "seller_id", "inner")
    )
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_egp", "discount_pct"
    )
    rows = lines.join(products, "product_id", "inner").join(orders, "order_id", "inner")
    return with_measures(rows).withColumn("date_key", date_key("order_date"))


# ---------------------------------------------------------------------------
# Star checks
# ---------------------------------------------------------------------------


def star_foreign_key_misses(star: dict[str, DataFrame]) -> DataFrame:
    """Always five rows: ``fact_column`` and the number of fact rows whose key
    has no row in its dimension (0 on a correct build)."""
    fact = star["fact_sales"]
    parts = []
    for col, (dim, key) in FACT_FOREIGN_KEYS.items():
        keys = star[dim].select(F.col(key).alias(col)).distinct()
        missing = fact.select(col).join(keys, col, "left_anti").agg(F.count(F.lit(1)).alias("missing"))
        parts.append(missing.select(F.lit(col).alias("fact_column"), "missing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Repeated surrogate or business keys in the star: ``(table, column, key_value, n)``."""
    parts = []
    for name in STAR_NAMES:
        key = STAR_TABLES[name].key
        parts.append(_repeats(star[name], name, key))
        if name in BUSINESS_KEYS:
            parts.append(_repeats(star[name], name, BUSINESS_KEYS[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeats(df: DataFrame, table: str, col: str) -> DataFrame:
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table).alias("table"),
            F.lit(col).alias("column"),
            F.col(col).cast("string").alias("key_value"),
            "n",
        )
    )


class StarCheckError(RuntimeError):
    """Raised when a staged star fails its checks; nothing is published."""


# ---------------------------------------------------------------------------
# Build and publish
# ---------------------------------------------------------------------------


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published star under ``root`` as a dict of DataFrames."""
    version = current_version(spark, root, "star")
    if version is None:
        raise FileNotFoundError(f"no star was published under {root}")
    if "schemas" in version:
        star = TableSet(spark, root, "star")
        return {name: star.read(name) for name in STAR_NAMES}
    base = f"{root.rstrip('/')}/{version['folders']['']}"
    return {name: read_table(spark, base, name) for name in STAR_NAMES}


def _write(df: DataFrame, base: str, name: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    path = f"{base}/{name}.parquet"
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_star(spark: SparkSession, t: SourceTables, stage: str) -> dict[str, DataFrame]:
    """Write the six star tables under ``stage`` and return them read back.

    The five dimensions are independent and are built side by side; they are
    written and read back before the fact is built, so the fact's keys come
    from what was stored. The fact is laid out by date
    (range-partitioned and sorted on ``date_key``, then line, so a busy day
    spreads over many files), which lets date filters skip files and row groups
    by their statistics."""
    orders = current_orders(t.order_headers)
    star = run_concurrently(
        {
            "dim_date": lambda: _write(dim_date(orders), stage, "dim_date"),
            "dim_customer": lambda: _write(dim_customer(t.customers), stage, "dim_customer"),
            "dim_seller": lambda: _write(dim_seller(t.sellers), stage, "dim_seller"),
            "dim_geo": lambda: _write(dim_geo(t.addresses), stage, "dim_geo"),
            "dim_product": lambda: _write(
                dim_product(t.products, t.subcategories, t.categories), stage, "dim_product"
            ),
        },
        max_workers=5,
    )
    fact = fact_sales(
        t.order_headers,
        t.order_items,
        star["dim_customer"],
        star["dim_geo"],
        star["dim_product"],
        star["dim_seller"],
    )
    star["fact_sales"] = _write(fact, stage, "fact_sales", cluster_by=("date_key", "order_item_id"))
    return star


def check_star(star: dict[str, DataFrame]) -> None:
    """Raise :class:`StarCheckError` when a key repeats or a fact key misses."""
    repeats = star_key_violations(star).limit(20).collect()
    misses = [r for r in star_foreign_key_misses(star).collect() if r["missing"] > 0]
    if repeats or misses:
        raise StarCheckError(f"star checks failed: repeated keys {repeats}, missing fact keys {misses}")


def build_warehouse(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Build, check and publish the star under ``out_root``; return
    ``(table, rows)`` for the six published tables.

    The new star is written to a fresh folder, and only after every check passes
    does the pointer that readers follow name it. A stop or failure before that
    leaves the previous star in place, and a rerun on the same input gives
    identical tables."""
    t = SourceTables(spark, data_dir)
    folder = new_folder(out_root, "star")
    check_star(build_star(spark, t, f"{out_root.rstrip('/')}/{folder}"))
    publish(spark, out_root, "star", {"folders": {"": folder}})
    published = read_star(spark, out_root)
    counts = [
        published[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name in STAR_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


STAR_SOURCES = (
    "categories",
    "subcategories",
    "customers",
    "addresses",
    "sellers",
    "products",
    "order_headers",
    "order_items",
)

# Where this process published a star, by application, source folder and state
# of the source tables.
_STARS: dict[tuple, str] = {}


def star_root(spark: SparkSession, data_dir: str) -> str:
    """Folder with the published star of the source tables in ``data_dir``.

    The first call builds it in the shared work folder. Later calls in the same
    application reuse it until one of the source tables is replaced."""
    states = tuple(table_state(spark, data_dir, name) for name in STAR_SOURCES)
    key = (spark.sparkContext.applicationId, data_dir, states)
    if key not in _STARS:
        root = scratch_path(spark, "warehouse")
        build_warehouse(spark, data_dir, root)
        _STARS[key] = root
    return _STARS[key]


def star_rows(star: dict[str, DataFrame], *attributes: str) -> DataFrame:
    """Fact rows of a stored star with the given dimension ``attributes``.

    Only dimensions that have one of them are joined. ``order_date`` is the date
    of the calendar. An attribute that several dimensions have comes from the
    smaller one."""
    rows, missing = star["fact_sales"], set(attributes) - set(star["fact_sales"].columns)
    for dim, key in (
        ("dim_date", "date_key"),
        ("dim_seller", "seller_key"),
        ("dim_geo", "geo_key"),
        ("dim_product", "product_key"),
        ("dim_customer", "customer_key"),
    ):
        members = star[dim].withColumnRenamed("date", "order_date") if dim == "dim_date" else star[dim]
        found = sorted(missing & set(members.columns))
        if found:
            rows = rows.join(members.select(key, *found), key)
            missing -= set(found)
    if missing:
        raise ValueError(f"the star has no {sorted(missing)}")
    return rows


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def _stored(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over every order_headers row, written and read back."""
    return _stored(dim_date(SourceTables(spark, data_dir).order_headers), spark, "dim_date")


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(dim_customer(SourceTables(spark, data_dir).customers), spark, "dim_customer")


def dim_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(dim_seller(SourceTables(spark, data_dir).sellers), spark, "dim_seller")


def dim_geo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(dim_geo(SourceTables(spark, data_dir).addresses), spark, "dim_geo")


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return _stored(dim_product(t.products, t.subcategories, t.categories), spark, "dim_product")


def fact_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as published by a full warehouse build into a scratch folder."""
    root = scratch_path(spark, "warehouse")
    build_warehouse(spark, data_dir, root).collect()
    return read_star(spark, root)["fact_sales"]


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))


def check_star_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    star = build_star(spark, t, scratch_path(spark, "star-check"))
    return star_foreign_key_misses(star)


def surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for every distinct order id, in binary order of the id."""
    ids = SourceTables(spark, data_dir).order_headers.select("order_id").distinct()
    return with_dense_key(ids, "order_id", "order_key", key_type="bigint")


def date_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_spine(date_bounds(SourceTables(spark, data_dir).order_headers, "order_date"))


def order_date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_bounds(SourceTables(spark, data_dir).order_headers, "order_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

DIM_DATE_SQL = """
with b as (select min(order_date) s, max(order_date) e from order_headers),
d as (select cast(unnest(generate_series(s, e, interval 1 day)) as date) as date from b where s is not null)
select cast(strftime(date, '%Y%m%d') as integer) date_key, date, cast(year(date) as smallint) as "year",
       cast(quarter(date) as tinyint) as "quarter", cast(month(date) as tinyint) as "month",
       strftime(date, '%B') month_name, cast(day(date) as tinyint) as "day", strftime(date, '%A') day_name
from d
"""

DIM_CUSTOMER_SQL = """
with c as (select * from customers
           qualify row_number() over (partition by customer_id order by updated_at desc) = 1)
select cast(row_number() over (order by customer_id) as integer) customer_key, customer_id, gender,
       segment, signup_date, is_prime, birth_year
from c
"""

DIM_SELLER_SQL = """
with s as (select * from sellers qualify row_number() over (partition by seller_id) = 1)
select cast(row_number() over (order by seller_id) as integer) seller_key, seller_id, seller_type,
       try_cast(rating as decimal(3,2)) rating, onboard_date
from s
"""

DIM_GEO_SQL = """
with a as (select * from addresses qualify row_number() over (partition by address_id) = 1)
select cast(row_number() over (order by address_id) as integer) geo_key, address_id, governorate,
       city, district, postal_code
from a
"""

DIM_PRODUCT_SQL = """
with p as (select p.*, s.subcategory_name, c.category_name
           from products p join subcategories s on p.subcategory_id = s.subcategory_id
           join categories c on s.category_id = c.category_id)
select cast(row_number() over (order by product_id) as integer) product_key, product_id, sku,
       product_name, brand, category_name, subcategory_name, list_price_egp, unit_cost_egp,
       is_fragile, warranty_months, seller_id
from p
"""

SURROGATE_KEYS_SQL = """
select order_id, row_number() over (order by order_id) order_key
from (select distinct order_id from order_headers)
"""

DATE_SPINE_SQL = """
with b as (select min(order_date) s, max(order_date) e from order_headers)
select cast(unnest(generate_series(s, e, interval 1 day)) as date) as date from b where s is not null
"""

ORDER_DATE_BOUNDS_SQL = "select min(order_date) start_date, max(order_date) end_date from order_headers"

# Fact rows as the star defines them, with business ids; shared by the
# reference SQL of the fact and of the reports built on it.
FACT_ROWS_SQL = """
cur_orders as (
  select * from order_headers
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1),
cur_lines as (
  select * from order_items
  qualify row_number() over (partition by order_item_id order by ingested_at desc) = 1),
cur_customers as (
  select * from customers
  qualify row_number() over (partition by customer_id order by updated_at desc) = 1),
prod as (
  select p.*, s.subcategory_name, c.category_name
  from products p join subcategories s on p.subcategory_id = s.subcategory_id
  join categories c on s.category_id = c.category_id),
f as (
  select l.order_item_id, l.order_id, o.order_date, o.customer_id, o.ship_to_address_id,
         l.product_id, p.seller_id, o.channel, o.payment_method, o.order_status, l.quantity,
         l.unit_price_egp, l.discount_pct,
         cast(l.quantity * l.unit_price_egp as decimal(18,2)) revenue_egp,
         cast(l.quantity * p.unit_cost_egp as decimal(18,2)) cost_egp,
         cast(l.quantity * l.unit_price_egp - l.quantity * p.unit_cost_egp as decimal(18,2)) gross_profit_egp,
         cast(strftime(o.order_date, '%Y%m%d') as integer) date_key,
         cu.segment, a.governorate, a.city, se.seller_type, try_cast(se.rating as decimal(3,2)) rating,
         p.category_name, p.subcategory_name, p.product_name
  from cur_lines l
  join cur_orders o on l.order_id = o.order_id
  join cur_customers cu on o.customer_id = cu.customer_id
  join addresses a on o.ship_to_address_id = a.address_id
  join prod p on l.product_id = p.product_id
  join sellers se on p.seller_id = se.seller_id
  where o.order_status is not null and lower(rtrim(o.order_status)) <> 'cancelled')
"""

FACT_SALES_SQL = (
    "with "
    + FACT_ROWS_SQL
    + """
select row_number() over (order by f.order_item_id) sales_key, f.order_item_id, f.order_id, f.date_key,
       dc.customer_key, dp.product_key, ds.seller_key, dg.geo_key, f.channel, f.payment_method,
       f.order_status, f.quantity, f.unit_price_egp, f.discount_pct, f.revenue_egp, f.cost_egp,
       f.gross_profit_egp
from f
join (select customer_id, row_number() over (order by customer_id) customer_key
      from (select distinct customer_id from customers)) dc on f.customer_id = dc.customer_id
join (select product_id, row_number() over (order by product_id) product_key from prod) dp
  on f.product_id = dp.product_id
join (select seller_id, row_number() over (order by seller_id) seller_key
      from (select distinct seller_id from sellers)) ds on f.seller_id = ds.seller_id
join (select address_id, row_number() over (order by address_id) geo_key
      from (select distinct address_id from addresses)) dg on f.ship_to_address_id = dg.address_id
"""
)

CHECK_STAR_FOREIGN_KEYS_SQL = """
select * from (values ('date_key', 0), ('customer_key', 0), ('product_key', 0),
                      ('seller_key', 0), ('geo_key', 0)) t(fact_column, missing)
"""
