"""Typed reader for the order system's pipe-separated extracts.

Extract files are UTF-8 text with one header line, a pipe between fields,
CRLF between rows and no quoting: commas, quotes and bare line feeds inside a
field are data. Fields bind by position to a declared :class:`TableSpec`; an
empty field is NULL.

The files are read with Spark's text source split on CRLF, so large files are
cut into splits and parsed in parallel, in one pass without a shuffle. An extract
may also be a folder of part files. The first line, of the first file by name, is the
header; a line equal to it further on (part files put together) is a header too.
Only rejected lines are numbered: see :func:`rejected_fields`.

A field fails when the line has the wrong number of fields (reason
``field_count``), a non-empty value does not parse as its type (``type``:
dates strictly ``yyyy-MM-dd`` and real days, flags ``0``/``1``, plain
integers and decimals with optional sign and dot, ISO timestamps), a decimal
has more digits than its precision or scale allow (``precision``), or text
is longer than its declared length in characters (``length``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.schema import Column as Col
from souqstar.schema import TableSpec
from souqstar.session import scratch_path

REJECTED_FIELDS = "table_name string, line_no bigint, column_name string, reason string, line string"

_BYTE_ORDER_MARK = "\ufeff"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with their file, the start of their
    split in it, and ``_is_header``."""
    lines = spark.read.text(path, lineSep="\r\n").select(
        F.col("value").alias("_line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
    )
    text = F.ltrim("_line", F.lit(_BYTE_ORDER_MARK))
    # Spark reads large files first, so the first line is looked up in the first file by name.
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    start = files.agg(F.min("_metadata.file_path")).first()[0]
    first = lines.where((F.col("_file") == start) & (F.col("_split") == 0)).select(text).first()
    return lines.withColumn("_is_header", text == F.lit(first[0] if first else None))


def _decimal_fits(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal whose significant digits fit: at most ``precision -
    scale`` digits before the dot (leading zeros aside) and ``scale`` after it
    (trailing zeros aside)."""
    pattern = rf"^[+-]?0*[0-9]{{0,{precision - scale}}}(\.[0-9]{{0,{scale}}}0*)?$"
    return text.rlike(pattern)


def parse_field(text: Column, col: Col) -> Column:
    """Typed value of one raw field, NULL when it is empty or does not parse."""
    if col.kind == "string":
        return F.when(text != "", text)
    if col.kind == "date":
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    if col.kind == "bool":
        return F.when(text == "1", True).when(text == "0", False)
    if col.kind in ("byte", "short", "int", "long"):
        sql_type = {"byte": "tinyint", "short": "smallint", "int": "int", "long": "bigint"}[col.kind]
        return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))
    if col.kind == "decimal":
        fits = text.rlike(_DECIMAL) & _decimal_fits(text, col.precision, col.scale)
        return F.when(fits, text.try_cast(f"decimal({col.precision},{col.scale})"))
    if col.kind == "timestamp":
        return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp"))
    raise ValueError(f"unsupported column kind {col.kind}")


def field_error(text: Column, col: Col, check_length: bool = True) -> Column:
    """Why a raw field does not fit, given its parsed value in column ``col.name``; else NULL."""
    if col.kind == "string":
        return F.when(F.char_length(text) > col.length, "length") if col.length and check_length else F.lit(None).cast("string")
    reason = F.when(text.rlike(_DECIMAL), "precision").otherwise("type") if col.kind == "decimal" else F.lit("type")
    return F.when(F.col(col.name).isNull() & (text != ""), reason)


def parse_psv(spark: SparkSession, path: str, spec: TableSpec, check_length: bool = True) -> DataFrame:
    """Every line of the extract at ``path`` with its typed columns and
    ``_errors``: an array of ``(column_name, reason)`` structs, empty when the
    line loads and NULL for a header. Also carries the raw text (``_line``) and
    where it stood (``_file``, ``_split``, and ``_position``, which counts up by one within a split). With ``check_length``, text
    longer than its column declares does not fit."""
    raw = [F.get("_f", F.lit(i)) for i in range(len(spec.columns))]
    lines = _text_lines(spark, path).withColumn("_f", F.split("_line", r"\|", -1))
    typed = lines.select(
        "_file", "_split", "_line", "_is_header", "_f",
        *(parse_field(text, col).cast(col.spark_type()).alias(col.name) for text, col in zip(raw, spec.columns)),
    )
    reasons = [field_error(text, col, check_length) for text, col in zip(raw, spec.columns)]
    errors = F.array(*(
        F.when(reason.isNotNull(), F.struct(F.lit(col.name).alias("column_name"), reason.alias("reason")))
        for reason, col in zip(reasons, spec.columns)
    ))
    count_error = F.array(
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("field_count").alias("reason"))
    )
    # Most lines fit, and for them no list of errors is put together.
    all_errors = (
        F.when(F.col("_is_header"), None)
        .when(F.size("_f") != len(raw), count_error)
        .when(F.coalesce(*reasons).isNull(), F.array().cast("array<struct<column_name:string,reason:string>>"))
        .otherwise(F.array_compact(errors))
    )
    position = F.monotonically_increasing_id().alias("_position")
    return typed.select("_file", "_split", position, "_line", *spec.column_names, all_errors.alias("_errors"))


def loaded_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The lines whose fields all fit, as a table of the declared schema.

    Spark would move a filter on ``_errors`` alone below the parsing and parse each line
    again for it. It does not move one that needs the numbers of the lines."""
    return parsed.where((F.size("_errors") == 0) & (F.col("_position") >= 0)).select(*spec.column_names)


def rejected_fields(parsed: DataFrame, table: str) -> DataFrame:
    """One row per failing line and column: ``(table_name, line_no, column_name, reason, line)``.

    ``line_no`` counts from 1 after the header of each file. A file without a header
    goes on from the one before it by name. One pass writes the position of every line,
    with text for failing lines only, to the shared work folder. From there the lines
    of the earlier splits are added up (one row per split), so the numbers hold however
    the extract was cut."""
    spark = parsed.sparkSession
    failed = F.size("_errors") > 0
    path = scratch_path(spark, "lines")
    parsed.select(
        "_file",
        "_split",
        "_position",
        F.col("_errors").isNull().alias("_is_header"),
        F.when(failed, F.col("_line")).alias("_line"),
        F.when(failed, F.col("_errors")).alias("_errors"),
    ).write.mode("errorifexists").parquet(path)
    lines = spark.read.parquet(path)
    in_order = Window.orderBy("_file", "_split")
    earlier = Window.partitionBy("_headers").orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    begins = (F.col("_split") == 0) & F.min_by("_is_header", "_position")
    splits = (
        lines.groupBy("_file", "_split")
        .agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_n"), begins.alias("_begins"))
        .withColumn("_headers", F.count_if("_begins").over(in_order))
        .select("_file", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        lines.where(F.col("_errors").isNotNull())
        .join(splits, ["_file", "_split"])
        .select(
            F.lit(table).alias("table_name"),
            (F.col("_before") + F.col("_position") - F.col("_first")).alias("line_no"),
            F.explode("_errors").alias("_e"),
            F.col("_line").alias("line"),
        )
        .select("table_name", "line_no", "_e.column_name", "_e.reason", "line")
    )


def read_psv(spark: SparkSession, path: str, spec: TableSpec, check_length: bool = False) -> DataFrame:
    """Typed rows of the extract at ``path``. Lines with another number of fields, or with
    a value that does not parse, are left out; with ``check_length`` so is over-long text."""
    return loaded_rows(parse_psv(spark, path, spec, check_length), spec)
