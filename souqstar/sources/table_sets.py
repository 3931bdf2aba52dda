"""Several stored tables that change together.

A set has one pointer (see :mod:`souqstar.sources.tables`), which names the folders
of all its tables. A table is kept whole, by month in a folder for each month, or in
parts that were added one after the other.
An update replaces whole tables and months, takes the folders of all others over as
they are, and publishes the next pointer last. So readers see all tables of the old
set or all of the new one, and a stopped update leaves the old one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqstar.sources.tables import current_version, new_folder, pointer_number, publish, write_partitions


class TableSet:
    """The set ``name`` under ``root`` as published last, with the changes made here."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.number = pointer_number(spark, root, name)
        self.version = current_version(spark, root, name) or {"folders": {}, "schemas": {}}
        if "schemas" not in self.version:
            raise ValueError(f"{name} under {root} was not published as a set of tables")

    def __contains__(self, table: str) -> bool:
        return table in self.version["schemas"]

    def read(self, table: str) -> DataFrame:
        schema = T.StructType.fromJson(self.version["schemas"][table])
        folders = [f"{self.root}/{f}" for part, f in self.version["folders"].items() if part.partition("/")[0] == table]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write(self, table: str, content: DataFrame) -> str:
        folder = new_folder(self.root, self.name)
        content.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        self.version["schemas"][table] = content.schema.jsonValue()
        return folder

    def replace(self, table: str, content: DataFrame) -> DataFrame:
        self.version["folders"][table] = self._write(table, content)
        return self.read(table)

    def append(self, table: str, content: DataFrame) -> DataFrame:
        """Add ``content`` as one more part; what the table has is not written again."""
        folder = self._write(table, content)
        self.version["folders"][f"{table}/{folder}"] = folder
        return self.read(table)

    def merge(self, table: str, fresh: DataFrame, touched: DataFrame, key: str, month: Column) -> DataFrame:
        """Replace the rows of the ``touched`` keys in a table kept by month with ``fresh``.
        Only months that hold such a row before or after are written. ``month`` gives a
        row's month. NULL is a key like any other.

        Whole rows are moved once, when they are laid out by month and key. The keys whose
        old rows go are moved with them, and meet these rows there."""
        fresh = fresh.withColumn("_month", F.coalesce(month, F.lit(0)))
        if table in self:
            fresh = fresh.checkpoint()
            old = self.read(table).withColumn("_month", F.coalesce(month, F.lit(0)))
            same = F.col(key).eqNullSafe(F.col("_touched"))
            gone = old.select(key, "_month").join(touched.select(F.col(key).alias("_touched")), same, "left_semi")
            gone = gone.distinct().checkpoint()
            months = [row[0] for row in gone.select("_month").union(fresh.select("_month")).distinct().collect()]
            kept = old.where(F.col("_month").isin(months)).select(fresh.columns).withColumn("_kind", F.lit("kept"))
            rows = kept.union(fresh.withColumn("_kind", F.lit("new")))
            rows = rows.unionByName(gone.withColumn("_kind", F.lit("gone")), allowMissingColumns=True)
            any_gone = F.bool_or(F.col("_kind") == "gone").over(Window.partitionBy("_month", key))
            rows = rows.repartitionByRange("_month", key).withColumn("_any_gone", any_gone)
            fresh = rows.where("_kind = 'new' or not _any_gone").select(fresh.columns)
            for changed in months:
                self.version["folders"].pop(f"{table}/{changed}", None)
        else:
            fresh = fresh.repartitionByRange("_month", key)
        fresh = fresh.sortWithinPartitions("_month", key)
        for changed, folder in write_partitions(fresh, self.root, self.name, "_month").items():
            self.version["folders"][f"{table}/{changed}"] = folder
        self.version["schemas"][table] = fresh.drop("_month").schema.jsonValue()
        return self.read(table)

    def publish(self) -> None:
        publish(self.spark, self.root, self.name, self.version, after=self.number)
        self.number += 1
