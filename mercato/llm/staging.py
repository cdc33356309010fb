"""Intermediate tables in the shared checkpoint folder.

Long plans are cut by writing a table and reading it back, so a lost executor costs the
tasks it ran, not the steps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


class Scratch:
    """Tables written by one run of an operator, under a fresh folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._written: list[str] = []

    def path(self, name: str) -> str:
        """A path for files that the caller writes itself; ``drop`` removes it too."""
        path = f"{self.root}/{name}"
        self._written.append(path)
        return path

    def write(self, df: DataFrame, name: str, **options: int) -> DataFrame:
        """Write ``df`` as Parquet, with options of Spark's writer, and return the stored table."""
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads (all of them without names)."""
        paths = [f"{self.root}/{n}" for n in names] or list(self._written)
        for path in paths:
            if path in self._written:
                jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
                self._written.remove(path)
