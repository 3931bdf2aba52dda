"""Stored tables as Parquet files, and their safe replacement.

A table ``name`` that comes from elsewhere lies at ``<root>/<name>.parquet`` (a
single file or a folder of part files). A table that these functions store lies
in fresh folders under ``<root>/_versions/<name>/``, and a small pointer file in
``<root>/_current/<name>/`` lists the folders that make it up. Publishing writes
the new folders first, then the next pointer, which appears with one rename to a
name not used before. Readers follow the pointer with the highest number. So a
reader sees the old table or the new one, also where many partitions change, and
a stop at any moment leaves the old one in place. If two writers publish at once,
the second fails and changes nothing.

A running job removes the folders that it wrote itself and that no pointer has
named for ``KEPT`` publishes. Whatever earlier runs wrote stays for rollback.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqstar.schema import SOURCE_TABLES

# Publishes for which a replaced folder stays readable for queries under way.
KEPT = 5


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Schemas of plain tables already read, keyed by path and modification time, so
# a table is only inspected once per version instead of on every scan.
_SCHEMAS: dict[tuple[str, int], object] = {}

# Folders that this process wrote.
_WRITTEN: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file or folder was last changed, in milliseconds."""
    fs, hpath = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def _pointers(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_current/{name}"


def pointer_number(spark: SparkSession, root: str, name: str) -> int:
    """Number of the pointer in force; 0 if there is none."""
    fs, folder = _fs(spark, _pointers(root, name))
    if not fs.exists(folder):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()), default=0)


def _pointer(spark: SparkSession, root: str, name: str, number: int) -> dict:
    fs, path = _fs(spark, f"{_pointers(root, name)}/{number:012d}.json")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str, name: str) -> dict | None:
    """What the pointer in force says, or None for a table never published here."""
    number = pointer_number(spark, root, name)
    return _pointer(spark, root, name, number) if number else None


def publish(spark: SparkSession, root: str, name: str, version: dict, after: int | None = None) -> None:
    """Make ``version`` the current one: its ``folders`` (partition value or "" to
    path under ``root``) and whatever else readers need. ``after`` is the number
    of the pointer that ``version`` builds on, if it builds on one."""
    number = 1 + (pointer_number(spark, root, name) if after is None else after)
    folder = _pointers(root, name)
    fs, draft = _fs(spark, f"{folder}/_{uuid.uuid4().hex}.json")
    stream = fs.create(draft)
    try:
        stream.write(json.dumps(version).encode())
    finally:
        stream.close()
    _, final = _fs(spark, f"{folder}/{number:012d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{name} was published by another writer meanwhile")
    _remove_unused(spark, root, name, number)


def _remove_unused(spark: SparkSession, root: str, name: str, number: int) -> None:
    old = number - KEPT
    if old < 1 or not path_exists(spark, f"{_pointers(root, name)}/{old:012d}.json"):
        return
    used = set()
    for later in range(old + 1, number + 1):
        used.update(_pointer(spark, root, name, later)["folders"].values())
    for folder in set(_pointer(spark, root, name, old)["folders"].values()) - used:
        written = f"{root.rstrip('/')}/{folder}"
        if written in _WRITTEN:
            fs, path = _fs(spark, written)
            fs.delete(path, True)
            _WRITTEN.discard(written)


def new_folder(root: str, name: str) -> str:
    """A fresh folder for a version of ``name``, as a path under ``root``."""
    folder = f"_versions/{name}/version={uuid.uuid4().hex}"
    _WRITTEN.add(f"{root.rstrip('/')}/{folder}")
    return folder


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return pointer_number(spark, root, name) > 0 or path_exists(spark, table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> int:
    """A number that changes when table ``name`` is replaced."""
    fs, path = _fs(spark, table_path(root, name))
    return pointer_number(spark, root, name) or int(fs.getFileStatus(path).getModificationTime())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan stored table ``name`` under ``root``."""
    version = current_version(spark, root, name)
    if version:
        return _read_version(spark, root, name, version)
    path = table_path(root, name)
    fs, hpath = _fs(spark, path)
    key = (path, int(fs.getFileStatus(hpath).getModificationTime()))
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def _read_version(spark: SparkSession, root: str, name: str, version: dict) -> DataFrame:
    schema, base = T.StructType.fromJson(version["schema"]), root.rstrip("/")
    folders = [f"{base}/{folder}" for folder in version["folders"].values()]
    if "partition" not in version:
        return spark.read.schema(schema).parquet(*folders)
    if not folders:
        return spark.createDataFrame([], schema)
    # The folders of the partitions may belong to different versions.
    both = T.StructType([*schema, T.StructField("version", T.StringType())])
    return spark.read.schema(both).option("basePath", f"{base}/_versions/{name}").parquet(*folders).select(schema.names)


class SourceTables:
    """Lazy accessor for the twelve raw source tables under one folder.

    ``tables.order_headers`` or ``tables["order_headers"]`` returns a scan;
    nothing is read until an action runs, so unused tables cost nothing and
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self[name]
        raise AttributeError(name)


def _write(df: DataFrame, root: str, name: str, partition_by: list[str]) -> str:
    folder = new_folder(root, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{folder}")
    return folder


def replace_table(
    df: DataFrame, root: str, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Replace table ``name`` under ``root`` with ``df`` (never appends) and
    return the stored table read back. The root is created if absent."""
    spark = df.sparkSession
    folder = _write(df, root, name, partition_by or [])
    publish(spark, root, name, {"folders": {"": folder}, "schema": df.schema.jsonValue()})
    return read_table(spark, root, name)


def write_partitions(content: DataFrame, root: str, name: str, partition_col: str) -> dict[str, str]:
    """Write ``content`` and return a folder, as a path under ``root``, for each value of
    ``partition_col``."""
    written = _write(content, root, name, [partition_col])
    fs, path = _fs(content.sparkSession, f"{root.rstrip('/')}/{written}")
    found = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    fresh = {part.partition("=")[2]: f"{written}/{part}" for part in found if part.startswith(f"{partition_col}=")}
    _WRITTEN.update(f"{root.rstrip('/')}/{folder}" for folder in fresh.values())
    return fresh


def replace_partitions(
    spark: SparkSession,
    content: DataFrame,
    root: str,
    name: str,
    partition_col: str,
    partitions: list,
    cluster_by: str | None = None,
) -> None:
    """Replace the listed partitions of table ``name`` (partitioned by
    ``partition_col``) with ``content``, leaving every other partition as it
    is. ``content`` holds the complete new rows of exactly those partitions;
    a listed partition that ``content`` leaves empty is dropped.

    All partitions change together, when the new pointer appears. With
    ``cluster_by``, rows are range-partitioned on the partition column and
    that key first, so each task writes into one or two partitions and a
    large partition is spread over many tasks."""
    if cluster_by:
        content = content.repartitionByRange(F.col(partition_col), F.col(cluster_by))
    number = pointer_number(spark, root, name)
    folders = _pointer(spark, root, name, number)["folders"] if number else {}
    fresh = write_partitions(content, root, name, partition_col)
    kept = {value: folder for value, folder in folders.items() if value not in {*map(str, partitions), *fresh}}
    version = {"folders": kept | fresh, "schema": content.schema.jsonValue(), "partition": partition_col}
    publish(spark, root, name, version, after=number)
