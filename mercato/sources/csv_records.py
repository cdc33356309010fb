"""CSV files whose fields hold line breaks, read in parallel.

A line break ends a record only where the quotes before it pair up.  Lines are read with
their block of the file, quotes are counted per block, and a prefix scan over the blocks
tells every line whether it begins inside a field.  Lines of one record are then joined, and
only records of several lines are shuffled for that.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from .csv import clean_header, typed_column


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of one CSV file as text: ``record`` and ``is_header``.  Line breaks within fields are kept as they are."""
    lines = (
        spark.read.option("lineSep", "\n").text(path)
        .select("value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
        .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    )
    stored = scratch_path(spark, "csv-lines")
    lines.write.parquet(stored)
    lines = spark.read.parquet(stored)

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block; blocks are numbered by where they begin in the file.
    odd = lines.groupBy("block").agg(F.sum("quotes").alias("q"))
    odd = odd.select("block", F.coalesce(F.sum("q").over(before), F.lit(0)).alias("ahead"))
    in_block = Window.partitionBy("block").orderBy("line")
    inside = (F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("ahead")) % 2 == 1
    marked = lines.join(F.broadcast(odd), "block").withColumn("inside", inside)
    header = (F.col("block") == 0) & (F.row_number().over(in_block) == 1)
    # The last line that begins a record, within the block and over the blocks before.
    own = F.last(F.when(~F.col("inside"), F.struct("block", "line")), ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    placed = marked.withColumns({"is_header": header, "start": own})
    spread = scratch_path(spark, "csv-marked")
    placed.write.parquet(spread)
    placed = spark.read.parquet(spread)

    whole = ~F.col("inside") & (F.col("quotes") % 2 == 0)
    single = placed.where(whole).select(F.col("value").alias("record"), "is_header")
    last = placed.groupBy("block").agg(F.max("start").alias("last"))
    carried = last.select("block", F.last("last", ignorenulls=True).over(before).alias("carried"))
    parts = placed.where(~whole).join(F.broadcast(carried), "block").withColumn("start", F.coalesce("start", "carried"))
    joined = parts.groupBy("start").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).getField("value"), "\n").alias("record"), F.max("is_header").alias("is_header")
    )
    return single.unionByName(joined.select("record", "is_header"))


def regular_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Like :func:`csv_records`, without empty ones; None for a file that can't be cut this way.

    That is one with quotes inside unquoted fields, which don't pair up, or with bare carriage returns as line ends.
    """
    first = spark.read.option("lineSep", "\n").text(path).select(F.regexp_replace("value", "\r$", "").contains("\r")).first()
    if first is None or first[0]:
        return None
    records = _without_ends(csv_records(spark, path))
    unquoted = F.regexp_replace(F.replace("record", F.lit('""'), F.lit("")), '(?<=^|,)"[^"]*"(?=,|$)', "")
    return records if records.where(unquoted.contains('"')).isEmpty() else None


def _without_ends(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")


def split_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Fields of the records as text; records with another number of fields are dropped."""
    fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in (*names, "_damaged"))
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_damaged", "maxCharsPerColumn": "-1"}
    return records.select(F.from_csv("record", fields, options).alias("r")).select("r.*").where("_damaged IS NULL").drop("_damaged")


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One CSV file bound to ``schema`` by header name, with safe casts; empty fields are null.

    Records with another number of fields than the header are dropped, and columns that the
    file lacks are null.  A quote without a partner takes all that follows into its field.
    """
    records = _without_ends(csv_records(spark, path))
    header = records.where("is_header").first()
    if header is None:
        return spark.createDataFrame([], schema)
    names = [clean_header(name) for name in next(csv.reader([header.record]))]
    parsed = split_fields(records.where("NOT is_header"), names)
    text = parsed.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names))
    return text.select(*(typed_column(f.name, f.dataType, f.name in names) for f in schema.fields))
