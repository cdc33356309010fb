"""CSV exports: list a folder, load files as all-text or typed staging tables.

Files are read by Spark's CSV source with a header row and doubled quotes as the
escape, so quoted commas stay inside their field.  One large export is split over many
tasks: line by line, or by records where fields hold line breaks.  ``multiline=True`` has
a single task read the whole file instead.  Records with more or fewer fields than the
header are dropped (``DROPMALFORMED``).

Loaded tables are landed in Parquet before anything else reads them.  Landing parses
every column of every record, so the dropped records are the same however many
columns a later query reads (a line-mode CSV scan that parses only some columns can
let a ragged record through), and every later read is columnar.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

log = logging.getLogger(__name__)

_SEPARATORS = re.compile(r"[ \-.]")


def clean_header(name: str) -> str:
    """Trim a header name and turn each space, '-' and '.' into '_'; case is kept."""
    return _SEPARATORS.sub("_", name.strip())


def header_sanitize(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_header`; fails when two names collide."""
    names = [clean_header(c) for c in df.columns]
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"cleaned header names collide: {n!r}")
        seen.add(n)
    return df.toDF(*names)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files ending in ``.csv`` directly in ``folder`` (not sub-folders): path, name, size."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "length")
    )
    return listing.select("path", F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("table_name"), "length")


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the file holds a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _reader(spark: SparkSession, path: str, multiline: bool | None, mode: str = "DROPMALFORMED"):
    """Files are read line by line, in parallel, unless a field holds a line break (``multiline`` overrides)."""
    if multiline is None:
        multiline = has_quoted_breaks(spark, path)
    return spark.read.options(
        header=True,
        escape='"',
        multiLine=multiline,
        mode=mode,
        columnPruning=False,  # a record is checked in all its fields, whichever are read
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )


def _fields(spark: SparkSession, path: str, multiline: bool | None) -> DataFrame:
    """Fields of one CSV file as text, empty ones null, under the names of its header.

    A file with line breaks in fields is read by one task only if its quotes or line ends are irregular.
    """
    if multiline is None and has_quoted_breaks(spark, path):
        from .csv_records import regular_records, split_fields

        multiline = True
        records = regular_records(spark, path)
        if records is not None:
            return split_fields(records.where("NOT is_header"), _reader(spark, path, multiline).csv(path).columns)
    return _reader(spark, path, multiline).csv(path)


def read_text_csv(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """One CSV file as an all-text table: cleaned header names, empty fields as ''.

    Records whose field count differs from the header's are dropped.  Land the result
    (see :func:`ragged_row_drop`) before counting or projecting it.
    """
    df = header_sanitize(_fields(spark, path, multiline))
    return df.na.fill("")


def ragged_row_drop(spark: SparkSession, path: str, land_to: str | None = None, multiline: bool | None = None) -> DataFrame:
    """One CSV file without its ragged records, landed in Parquet (all text, '' for empty).

    Row counts, single-column counts and full rows of the result all agree.
    """
    return _land(read_text_csv(spark, path, multiline), land_to or scratch_path(spark, "csv_landing"), "table")


@dataclass
class LoadResult:
    tables: dict[str, DataFrame]
    report: DataFrame


def _land(df: DataFrame, land_to: str, name: str) -> DataFrame:
    path = f"{land_to.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_dir_ingest(
    spark: SparkSession,
    folder: str,
    register: bool = True,
    land_to: str | None = None,
    multiline: bool | None = None,
) -> LoadResult:
    """Load every ``*.csv`` file of ``folder`` as an all-text table named after its stem.

    Zero-byte files are skipped; a file that fails is logged and the others still load.
    Tables are landed under ``land_to`` (default: a fresh folder under the session's
    checkpoint folder).  The report has one row per loaded table: table_name,
    column_count, row_count.
    """
    land_to = land_to or scratch_path(spark, "csv_landing")
    # The listing is file metadata: one row per file.
    files = sorted((r.table_name, r.path, r.length) for r in csv_files(spark, folder).collect())
    tables: dict[str, DataFrame] = {}
    for name, path, length in files:
        if length == 0:
            log.info("skipping empty file %s", path)
            continue
        try:
            df = _land(read_text_csv(spark, path, multiline), land_to, name)
        except Exception as exc:
            log.warning("could not load %s: %s", path, str(exc).splitlines()[0])
            continue
        tables[name] = df
        if register:
            df.createOrReplaceTempView(name)
    report = _report(spark, tables)
    for r in report.collect():
        log.info("loaded %s: %d rows, %d columns", r.table_name, r.row_count, r.column_count)
    return LoadResult(tables, report)


def _report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, column_count int, row_count long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_column(name: str, dtype: T.DataType, present: bool):
    """Cast a text column to ``dtype``; blank or unparseable values become null."""
    if not present:
        return F.lit(None).cast(dtype).alias(name)
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c.alias(name)
    c = F.when(F.trim(c) != "", F.trim(c))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        # '225.0' is 225, but '225.7' is no whole number and becomes null.
        exact = F.when(c.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_replace(c, r"\.0*$", ""))
        return exact.try_cast(dtype).alias(name)
    return c.try_cast(dtype).alias(name)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool | None = None) -> DataFrame:
    """One CSV file bound to ``schema`` by header name (not position), with safe casts."""
    raw = header_sanitize(_fields(spark, path, multiline))
    present = set(raw.columns)
    return raw.select([typed_column(f.name, f.dataType, f.name in present) for f in schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is such a file; a file that can't be read is an error."""
    try:
        return not spark.read.format("binaryFile").load(path).select("length").isEmpty()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def csv_typed_ingest(
    spark: SparkSession,
    schemas: Mapping[str, T.StructType],
    folders: Iterable[str],
    loaded: dict[str, DataFrame] | None = None,
    register: bool = True,
    land_to: str | None = None,
    multiline: bool | None = None,
) -> LoadResult:
    """Load the required tables with declared types.

    Each ``NAME.csv`` is looked up in ``folders`` in order (a main folder, then
    fallbacks).  Tables already in ``loaded`` are skipped.  The report has one row
    per required table: table_name, status ('loaded', 'already_loaded' or 'missing')
    and row_count (null when missing).
    """
    loaded = {} if loaded is None else loaded
    land_to = land_to or scratch_path(spark, "csv_landing")
    folders = [f.rstrip("/") for f in folders]
    status: dict[str, str] = {}
    for name, schema in schemas.items():
        if name in loaded:
            status[name] = "already_loaded"
            continue
        path = next((f"{f}/{name}.csv" for f in folders if _exists(spark, f"{f}/{name}.csv")), None)
        if path is None:
            log.warning("no file for %s in %s", name, folders)
            status[name] = "missing"
            continue
        df = _land(read_typed_csv(spark, path, schema, multiline), land_to, name)
        loaded[name] = df
        status[name] = "loaded"
        if register:
            df.createOrReplaceTempView(name)
    parts = []
    for name, st in status.items():
        if st == "missing":
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(st).alias("status"), F.lit(None).cast("long").alias("row_count")
                )
            )
        else:
            parts.append(
                loaded[name].select(
                    F.lit(name).alias("table_name"), F.lit(st).alias("status"), F.count(F.lit(1)).alias("row_count")
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return LoadResult(dict(loaded), report)
