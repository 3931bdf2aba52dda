"""Streaming refunds per return date.

Return claims arrive as a stream; a batch delivered twice repeats rows with
the same return id, however late. The stream drops repeated return ids with
streaming deduplication (every id seen is kept in the state store, since a
repeat may come at any time) and sums claims and refunds per return date.
Each micro-batch publishes the complete per-date table, which has one row
per calendar day, so its size is bounded by the date range, not the data.
State and progress live under the checkpoint, so a restart neither loses nor
doubles a claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souqstar.sources.tables import replace_table


def refunds_by_date(returns_stream: DataFrame) -> DataFrame:
    """Streaming ``(return_date, claims, refunded_egp)`` over distinct return ids;
    a missing refund counts as 0 and NULL dates form one row."""
    return (
        returns_stream.dropDuplicates(["return_id"])
        .groupBy("return_date")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum(F.coalesce("refund_amount_egp", F.lit(0))).cast("decimal(38,2)").alias("refunded_egp"),
        )
    )


def start_refunds_by_date(
    returns_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream publishing ``<out_root>/refunds_by_date.parquet``."""
    writer = (
        refunds_by_date(returns_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _id: replace_table(batch.repartition(1), out_root, "refunds_by_date"))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
