"""Flat binary files on any storage that Spark writes to.

Spark's text writer copies the bytes of a string column as they are and commits only the
files of tasks that succeed.  It ends every row with a separator; here that is the row's
own last byte, which therefore has to be the same ASCII character in every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bytes(rows: DataFrame, column: str, last: str, path: str) -> None:
    """Write a binary column back to back, one file per partition, in order.  Every value ends with ``last``."""
    body = F.substring(F.col(column), F.lit(1), F.octet_length(column) - 1)
    rows.select(body.cast("string").alias("value")).write.option("lineSep", last).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Name and content of each file."""
    return spark.read.format("binaryFile").load(path).select(file_name(F.col("path")).alias("file"), "content")


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def writer_order(file: str = "file") -> list[Column]:
    """Sort columns that put files in the order of the writer's partitions, whose numbers grow beyond their padding."""
    return [F.regexp_extract(file, r"part-(\d+)", 1).cast("long"), F.col(file)]
