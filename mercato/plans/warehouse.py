"""Storing the star: replace a table, build the whole warehouse, merge new keys.

Tables are Parquet folders.  A replace drops the old folder's content and writes the
new rows with the declared schema in one overwrite, so rerunning a build gives the
same tables, never twice the rows.  The fact is range-partitioned by day before it is
written by month: a busy month is spread over many tasks, each task writes few files,
and rows are clustered by day, so day filters skip whole row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import smallest_row_per_key
from ..schemas import FACT_SALES, STAR, cast_to
from .star import FACT_PARTITION, STAR_TABLES, Warehouse, read_star_table, surrogate_key


def table_replace(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    partition_by: str | None = None,
    partition_value=None,
    cluster_by: Sequence[str] = (),
) -> None:
    """Write ``df`` cast to ``schema`` to ``path``, replacing whatever was there.

    ``partition_value`` computes the partition column when it is not in the schema.
    ``cluster_by`` range-partitions the rows first, so each task writes a narrow range.
    """
    out = cast_to(df, schema)
    if partition_by is not None and partition_value is not None:
        out = out.withColumn(partition_by, partition_value)
    if cluster_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def store_fact(fact: DataFrame, path: str, clustered: bool = False) -> None:
    """Replace the stored fact, partitioned by purchase month (``yyyymm`` of ``date_key``).

    Rows are range-partitioned by day first unless ``clustered`` says they already are.
    """
    table_replace(
        fact,
        path,
        FACT_SALES,
        partition_by=FACT_PARTITION,
        partition_value=(F.col("date_key") / 100).cast("int"),
        cluster_by=() if clustered else ("date_key",),
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with exactly its declared columns."""
    return cast_to(spark.read.parquet(path), FACT_SALES)


def numbered_fact(fact: DataFrame) -> DataFrame:
    """The fact with ``fact_id``, clustered by day, so storing it needs no further shuffle."""
    return fact if "fact_id" in fact.columns else surrogate_key(fact)


def build_warehouse(wh: Warehouse, path: str) -> DataFrame:
    """Full refresh: write the three dimensions, then the fact, under ``path``.

    Returns one row per written table with its row count, read back from storage.
    """
    base = path.rstrip("/")
    spark = wh.fact_sales.sparkSession
    for name in ("dim_date", "dim_customer", "dim_product"):
        table_replace(wh.tables()[name], f"{base}/{name}", STAR[name])
    fact = wh.fact_sales
    store_fact(numbered_fact(fact), f"{base}/fact_sales", clustered="fact_id" not in fact.columns)
    counts = [
        read_star_table(spark, base, name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``incoming`` whose key is not in ``existing``, one per key.

    A key repeated in ``incoming`` resolves to its smallest attribute tuple.  Appending
    the result to ``existing`` adds only new keys; existing rows always win, and a
    second merge of the same batch adds nothing.
    """
    keys = list(keys)
    fresh = smallest_row_per_key(incoming.select(*existing.columns), keys)
    return fresh.join(existing.select(*keys), keys, "left_anti").select(*existing.columns)


def append_new_keys(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the new keys of ``incoming`` to the Parquet table at ``path`` and read it back.

    Safe for one writer at a time; rerunning with the same batch appends nothing.
    """
    existing = spark.read.parquet(path)
    new_rows = insert_if_absent(existing, incoming, keys)
    new_rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
