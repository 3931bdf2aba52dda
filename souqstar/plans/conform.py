"""One spelling for each status, segment, place and other category value.

Values of a column that differ only in case or in spaces around them mean the same.
The spelling that most rows have becomes the standard one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.operators.integrity import union_all
from souqstar.schema import SOURCE_TABLE_NAMES
from souqstar.session import run_concurrently, scratch_path
from souqstar.sources.tables import SourceTables, replace_table

CATEGORY_COLUMNS = {
    "customers": ("gender", "segment"),
    "addresses": ("governorate", "city"),
    "sellers": ("seller_type",),
    "products": ("brand",),
    "categories": ("category_name",),
    "subcategories": ("subcategory_name",),
    "order_headers": ("channel", "payment_method", "order_status"),
    "order_items": ("line_status",),
    "payments": ("payment_method", "payment_status"),
    "shipments": ("carrier", "shipment_status"),
    "item_returns": ("return_reason", "return_status"),
}


def spellings(t: SourceTables) -> DataFrame:
    """Every value of the category columns as given, with its standard spelling and the
    rows that hold it. Each table is read once and counted before anything is shuffled;
    ties go to the first spelling in binary order."""
    counts = union_all(
        [
            t[table]
            .select(*columns)
            .unpivot([], list(columns), "column_name", "given_value")
            .where("given_value is not null")
            .groupBy(F.lit(table).alias("table_name"), "column_name", "given_value")
            .agg(F.count("*").alias("row_count"))
            for table, columns in CATEGORY_COLUMNS.items()
        ]
    )
    cut = F.trim("given_value")
    alike = Window.partitionBy("table_name", "column_name", F.lower(cut))
    best = alike.orderBy(F.col("_rows").desc(), cut).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        counts.withColumn("_rows", F.sum("row_count").over(Window.partitionBy("table_name", "column_name", cut)))
        .withColumn("standard_value", F.first(cut).over(best))
        .select("table_name", "column_name", "given_value", "standard_value", "row_count")
    )


def conformed(df: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """``df`` with the category columns of ``table`` in the standard spellings of ``known``.
    All rows and other columns stay as they are. Only spellings that change are joined."""
    changing = known.where((F.col("table_name") == table) & (F.col("given_value") != F.col("standard_value")))
    columns = df.columns
    for column in CATEGORY_COLUMNS.get(table, ()):
        new = changing.where(F.col("column_name") == column).select(
            F.col("given_value").alias(column), F.col("standard_value").alias("_standard")
        )
        df = df.join(new, column, "left").withColumn(column, F.coalesce("_standard", column)).drop("_standard")
    return df.select(columns)


def conform_sources(t: SourceTables, root: str) -> DataFrame:
    """Write the source tables with standard spellings under ``root``, which may be the
    folder they come from, and return the list of spellings, stored as table
    ``spellings``. Each table is replaced at once, so a stopped run leaves whole tables
    and can be repeated; a second run changes nothing."""
    known = replace_table(spellings(t), root, "spellings")
    names = SOURCE_TABLE_NAMES if root.rstrip("/") != t.root.rstrip("/") else CATEGORY_COLUMNS
    run_concurrently({name: (lambda n=name: replace_table(conformed(t[n], n, known), root, n)) for name in names})
    return known


def conform_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_sources(SourceTables(spark, data_dir), scratch_path(spark, "conformed"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_GIVEN_SQL = " union all ".join(
    f"select '{table}' table_name, '{column}' column_name, {column} given_value from {table} where {column} is not null"
    for table, columns in CATEGORY_COLUMNS.items()
    for column in columns
)

SPELLINGS_SQL = f"""
with g as ({_GIVEN_SQL}),
s as (select table_name, column_name, trim(given_value) v, count(*) n from g group by all),
best as (select * from s qualify row_number() over (partition by table_name, column_name, lower(v) order by n desc, v) = 1)
select g.table_name, g.column_name, g.given_value, b.v standard_value, count(*) row_count
from g join best b on g.table_name = b.table_name and g.column_name = b.column_name and lower(trim(g.given_value)) = lower(b.v)
group by all"""
