"""Run a Python function over the texts of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqstar.session import scratch_path, ship_package
from souqstar.sources.tables import read_table

# Rows worked on at once; with their texts they take some MB.
ROWS = 500

# Tables of known words keep parts of texts up to this length. Longer ones, such as
# sentences without spaces, rarely come again and would take much memory.
KNOWN_LENGTH = 32

# Python workers serve one operator after another. What an operator keeps for its
# later tasks goes when the next one starts.
_kept: dict = {}
_used: set = set()


def kept(make: Callable, *args):
    """What ``make(*args)`` gives, made once for all tasks of this operator in the process."""
    key = make, args
    _used.add(key)
    if key not in _kept:
        release()
        _kept[key] = make(*args)
    return _kept[key]


def release() -> None:
    """Let go of what earlier operators kept."""
    _kept.clear()


def _begin(make: Callable[[], Callable[[list], list]]) -> Callable[[list], list]:
    _used.clear()
    work = make()
    if not _used:
        release()
    return work


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared work folder. It is computed once,
    and a lost executor takes nothing of it along."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller wrote itself and has no more use for."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fixed_sample(docs: DataFrame, keys: DataFrame, rows: int) -> DataFrame:
    """``docs`` joined to the ``rows`` rows of ``keys`` whose ``doc_id`` hashes lowest,
    with that hash as ``place``. The choice does not depend on how tables are
    stored. Keys are chosen before any text is read, so only the sample's texts
    move, and the side that is broadcast has at most ``rows`` rows."""
    chosen = keys.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list], list]],
    outputs: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column`` and the columns ``outputs`` (a schema string) for every row.

    ``make`` runs once in each task and returns the function that turns a list
    of texts (None where null) into a list of columns. Other columns of
    ``docs`` are not read, so their names cannot clash."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    made = T.StructType([rows.schema[0], *T.StructType.fromDDL(outputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for whole in batches:
            work = work or _begin(make)
            for start in range(0, whole.num_rows, ROWS):
                ids, texts = whole.slice(start, ROWS).columns
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, work(texts.to_pylist()))], made.names)

    return rows.mapInArrow(run, made)


def filter_texts(docs: DataFrame, make: Callable[[], Callable[[list], list]], text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, for which the function that
    ``make`` returns gives True for the text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for whole in batches:
            work = work or _begin(make)
            for start in range(0, whole.num_rows, ROWS):
                part = whole.slice(start, ROWS)
                yield part.filter(pa.array(work(part.column(text_column).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
