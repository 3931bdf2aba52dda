"""Dense, repeatable surrogate keys computed without a single-partition sort.

A global ``row_number()`` over the whole table would pull every row into one
task. Instead the rows are range-partitioned on the business key and sorted
within each partition, so each partition holds one contiguous, ordered slice
of the key space. A row's position inside its slice comes from
``monotonically_increasing_id`` (its lower 33 bits count rows within the
partition), the slice sizes are counted (one small row per partition), and
the key is the running total of the earlier slices plus the position.

The staged slices are checkpointed to the shared checkpoint folder before the
counts are taken, so a lost executor cannot recompute a slice with different
range bounds than the counts were taken from. Keys depend only on the sorted
distinct business keys, never on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_MASK = (1 << 33) - 1


def with_dense_key(
    df: DataFrame,
    business_key: str,
    key_name: str,
    key_type: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = rank of ``business_key`` in ascending binary order,
    from 1 without gaps. ``business_key`` must be unique in ``df``.

    The result is checkpointed (written to ``spark.checkpoint.dir``)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, F.col(business_key))
        .sortWithinPartitions(business_key)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
    ).checkpoint(eager=True)
    sizes = staged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the staged data: the number of partitions is a
    # setting, not a function of the data, so this lookup is bounded.
    offsets = sizes.select(
        "_slice",
        (
            F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        staged.join(F.broadcast(offsets), "_slice")
        .withColumn(key_name, (F.col("_offset") + F.col("_pos") + 1).cast(key_type))
        .drop("_slice", "_pos", "_offset")
    )
