"""Consecutive row numbers 1..N in a fixed order, without a single-partition sort.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id()`` leaves gaps between partitions.  Here the rows are
range-partitioned by all sort columns, so a busy first value spreads over many tasks, and
stored with their place in their partition.  The partitions' sizes, one row each, then
close the gaps.  Rows tied on every sort column are interchangeable, so the result equals a
global numbering whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import remove_scratch, scratch_path

# monotonically_increasing_id() holds the partition above these bits and the place within it below.
_PLACE_BITS = 33


def consecutive_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    Ordering is ascending with nulls first, text by code points.  The id column comes first
    in the output.  ``df`` is computed once and stored under the checkpoint folder; the
    result reads a stored copy in which each file covers a narrow range of the order.
    """
    if not order_by:
        raise ValueError("order_by needs at least one column")
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, ordered = scratch_path(spark, "unnumbered"), scratch_path(spark, "numbered")
    df.write.parquet(rows)  # finding the ranges reads the sort columns once more
    order = [F.col(c).asc_nulls_first() for c in order_by]
    (
        spark.read.schema(df.schema).parquet(rows)
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .write.parquet(ordered)
    )
    remove_scratch(spark, rows)

    stored = spark.read.parquet(ordered).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    # One row per partition, so the offsets are always small.
    numbered = stored.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_before") + place + F.lit(start)).cast("long").alias(id_col), *df.columns)
