"""A folder of periodic CSV exports, loaded into one typed table, each file once.

Columns of such exports change over the years.  Files are read together with all others of
the same header, bound by column names, and stored as a partition per file.  A ledger, written
last, names the files that are done: a run that stopped halfway is repeated for its files and
replaces what it left of them.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv import _reader, clean_header, csv_files, typed_column
from .parquet import read_if_present

LEDGER = "source_file string, records long, missing_columns array<string>, further_columns array<string>"


class ExportTable:
    """The table at ``path``/rows, loaded from export files, and its ledger at ``path``/ledger.

    ``schema`` holds the columns that every export should have, ``added`` those that only
    some have; other columns are reported and left out.  Columns that a file lacks are null in its rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, added: T.StructType | None = None):
        self.spark, self.rows_path, self.ledger_path = spark, f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/ledger"
        self.schema, self.columns = schema, T.StructType(schema.fields + (added.fields if added else []))

    def rows(self) -> DataFrame:
        """All rows loaded so far, with the name of their file in ``source_file``."""
        return self.spark.read.schema(T.StructType([*self.columns.fields, T.StructField("source_file", T.StringType())])).parquet(self.rows_path)

    def ledger(self) -> DataFrame:
        """Per loaded file its records, the columns that it lacks and those beyond the schema."""
        found = read_if_present(self.spark, self.ledger_path)
        return self.spark.createDataFrame([], LEDGER) if found is None else found

    def _header(self, path: str) -> tuple[str, ...]:
        first = self.spark.read.text(path).first()
        return tuple(clean_header(n) for n in next(csv.reader([first.value.removeprefix("\ufeff")])))

    def _read(self, header: tuple[str, ...], paths: list[str]) -> DataFrame:
        names = T.StructType([T.StructField(n, T.StringType()) for n in header])
        text = _reader(self.spark, paths, None).schema(names).csv(paths).select("*", F.col("_metadata.file_name").alias("_file"))
        text = text.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in header], "_file")
        return text.select(*[typed_column(f.name, f.dataType, f.name in header) for f in self.columns], F.col("_file").alias("source_file"))

    def load(self, folder: str) -> list[str]:
        """Load the folder's files that the ledger doesn't name yet; returns their names.

        Records whose field count differs from the header's are dropped.  Files of no bytes are
        left for a later run, which finds them filled or still empty.
        """
        known = self.ledger().select("source_file")
        files = csv_files(self.spark, folder).select("path", F.concat("table_name", F.lit(".csv")).alias("source_file"))
        new = files.join(known, "source_file", "left_anti").orderBy("source_file").collect()  # names only
        by_header: dict[tuple[str, ...], list] = {}
        for file in new:
            by_header.setdefault(self._header(file.path), []).append(file)
        expected, entries = self.schema.names, []
        for header, group in by_header.items():
            rows = self._read(header, [f.path for f in group])
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(self.rows_path)
            entries += [(f.source_file, [c for c in expected if c not in header], [c for c in header if c not in expected]) for f in group]
        if entries:
            listed = self.spark.createDataFrame(entries, "source_file string, missing_columns array<string>, further_columns array<string>")
            stored = read_if_present(self.spark, self.rows_path)
            counts = (self.rows() if stored is not None else listed.limit(0)).groupBy("source_file").agg(F.count("*").alias("records"))
            done = listed.join(counts, "source_file", "left").withColumn("records", F.coalesce("records", F.lit(0).cast("long")))
            done.select("source_file", "records", "missing_columns", "further_columns").coalesce(1).write.mode("append").parquet(self.ledger_path)
        return [f.source_file for f in new]
