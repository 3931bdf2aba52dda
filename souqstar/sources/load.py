"""Loading the raw extracts into typed source tables.

``load_source`` turns one extract into its typed table, ``source_load`` runs
the whole load of the twelve extracts (quarantining lines that do not fit,
repairing missing refunds, publishing each table, reporting integrity
violations) and ``reload_returns`` replaces only the returns table.

Extract files are found as ``<extract_dir>/<table>.psv`` unless explicit
paths are given. Each publish replaces the table (never appends), so a rerun
gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from souqstar.operators.integrity import union_all
from souqstar.plans.quality import fill_refunds, publish_quality_report
from souqstar.schema import SOURCE_TABLE_NAMES, SOURCE_TABLES
from souqstar.session import run_concurrently
from souqstar.sources.psv import REJECTED_FIELDS, loaded_rows, parse_psv, rejected_fields
from souqstar.sources.tables import SourceTables, read_table, replace_table


def extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir.rstrip('/')}/{table}.psv"


def quarantine_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/_quarantine"


def load_source(spark: SparkSession, path: str, table: str, out_root: str) -> DataFrame:
    """Load the extract at ``path`` as source table ``table`` under ``out_root``
    (lines that do not fit are left out) and return the stored table.

    Text is kept byte for byte, repeats are kept, empty refunds stay NULL."""
    spec = SOURCE_TABLES[table]
    return replace_table(loaded_rows(parse_psv(spark, path, spec), spec), out_root, table)


def _load_one(spark: SparkSession, path: str, table: str, out_root: str, fill: str | None) -> int:
    """Load one extract in one pass and return its number of data lines. Only an
    extract with rejected lines is read again, to number them."""
    spec = SOURCE_TABLES[table]
    parsed = parse_psv(spark, path, spec)
    seen = Observation()
    lines = parsed.observe(
        seen, F.count("_errors").alias("lines"), F.count_if(F.size("_errors") > 0).alias("rejected")
    )
    rows = loaded_rows(lines, spec)
    if table == "item_returns" and fill is not None:
        rows = fill_refunds(rows, fill)
    replace_table(rows, out_root, table)
    counts = seen.get
    rejects = rejected_fields(parsed, table) if counts["rejected"] else spark.createDataFrame([], REJECTED_FIELDS)
    replace_table(rejects, quarantine_root(out_root), table)
    return counts["lines"]


def load_counts(spark: SparkSession, out_root: str, lines: dict[str, int]) -> DataFrame:
    """``(table, rows_read, rows_rejected, rows_loaded)``: the data ``lines``
    counted in each extract, and what its quarantine folder and table hold."""
    parts = []
    for table, n in lines.items():
        loaded = read_table(spark, out_root, table).select(F.lit(1).alias("_loaded"), F.lit(None).cast("bigint").alias("_line"))
        rejected = read_table(spark, quarantine_root(out_root), table).select(
            F.lit(None).cast("int").alias("_loaded"), F.col("line_no").alias("_line")
        )
        counts = loaded.unionByName(rejected).agg(
            F.count("_loaded").alias("rows_loaded"), F.count_distinct("_line").alias("rows_rejected")
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table"),
                F.lit(n).cast("bigint").alias("rows_read"),
                "rows_rejected",
                "rows_loaded",
            )
        )
    return union_all(parts)


def source_load(
    spark: SparkSession,
    extract_dir: str,
    out_root: str,
    fill: str = "0.00",
    paths: dict[str, str] | None = None,
    fail_on: tuple[str, ...] = (),
) -> DataFrame:
    """Load all twelve extracts into typed tables under ``out_root``; the
    tables are loaded side by side as independent jobs.

    Rejected fields go to ``<out_root>/_quarantine/<table>.parquet`` with line number,
    column, reason and the raw line; missing refunds become ``fill``; the
    integrity report of the loaded tables is written to
    ``<out_root>/_reports/data_quality.parquet`` (raising when a check in ``fail_on``
    has violations). Returns the per-table counts."""
    paths = paths or {}
    lines = run_concurrently(
        {
            table: (lambda t=table: _load_one(spark, paths.get(t, extract_path(extract_dir, t)), t, out_root, fill))
            for table in SOURCE_TABLE_NAMES
        }
    )
    publish_quality_report(SourceTables(spark, out_root), f"{out_root.rstrip('/')}/_reports", fail_on)
    return load_counts(spark, out_root, lines)


def reload_returns(
    spark: SparkSession, path: str, out_root: str, fill: str = "0.00"
) -> DataFrame:
    """Reload only the returns extract into ``out_root``, leaving the other
    tables alone: lines that do not fit are quarantined, exact repeated rows
    (a batch delivered twice) are kept once, and missing refunds become
    ``fill``. Returns one row ``(returns_loaded, refunds_filled)``."""
    spec = SOURCE_TABLES["item_returns"]
    parsed = parse_psv(spark, path, spec)
    replace_table(rejected_fields(parsed, "item_returns"), quarantine_root(out_root), "item_returns")
    seen = Observation()
    rows = loaded_rows(parsed, spec).dropDuplicates().observe(
        seen, F.count(F.lit(1)).alias("loaded"), F.count_if(F.col("refund_amount_egp").isNull()).alias("filled")
    )
    replace_table(fill_refunds(rows, fill), out_root, "item_returns")
    counts = seen.get
    return spark.range(1).select(
        F.lit(counts["loaded"]).cast("bigint").alias("returns_loaded"),
        F.lit(counts["filled"]).cast("bigint").alias("refunds_filled"),
    )
