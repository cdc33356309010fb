"""Ranks and running totals over a global order, without a single-task window.

Rows are range-partitioned by the order and stored with their place in their partition.
Partition totals, one row each, are summed up in order; every row then adds what its own
partition holds before it.  So a task never sees more than one range of the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

# monotonically_increasing_id() holds the partition above these bits.
_PLACE_BITS = 33


def running_totals(df: DataFrame, order_by: Sequence[Column], value: str, rank: str = "rank", total: str = "running_total") -> DataFrame:
    """Add each row's rank from 1 and the sum of ``value`` up to it, in the order of ``order_by``.

    ``order_by`` should leave no ties, or tied rows get their ranks in any order.  The result
    reads a stored copy in which each file covers a narrow range of the order.
    """
    spark = df.sparkSession
    unordered, stored = scratch_path(spark, "unordered"), scratch_path(spark, "ordered")
    df.write.parquet(unordered)  # finding the ranges reads the sort columns once more
    rows = spark.read.schema(df.schema).parquet(unordered)
    rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_at", F.monotonically_increasing_id()).write.parquet(stored)

    ordered = spark.read.parquet(stored).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("n"), F.sum(value).alias("v"))
    ahead = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"), F.coalesce(F.sum("v").over(before), F.lit(0)).alias("_v"))
    own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition, so what lies ahead is always small.
    return ordered.withColumns({rank: F.count("*").over(own), total: F.sum(value).over(own)}).join(F.broadcast(ahead), "_part").select(
        *df.columns, (F.col(rank) + F.col("_n")).alias(rank), (F.col(total) + F.col("_v")).alias(total)
    )
