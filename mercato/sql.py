"""Ad-hoc SQL and SQL scripts on the loaded tables, in Spark's SQL dialect."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Make each DataFrame queryable by name as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run one statement; named parameters (``:name``) are bound from ``args``."""
    return spark.sql(sql, args=dict(args) if args else None)


def split_statements(script: str) -> list[str]:
    """Split a script at semicolons outside quotes and comments; drop empty statements."""
    out, buf = [], []
    i, n = 0, len(script)
    quote = None
    while i < n:
        ch = script[i]
        nxt = script[i + 1] if i + 1 < n else ""
        if quote:
            buf.append(ch)
            if ch == quote:
                if nxt == quote:
                    buf.append(nxt)
                    i += 1
                else:
                    quote = None
        elif ch in ("'", '"', "`"):
            quote = ch
            buf.append(ch)
        elif ch == "-" and nxt == "-":
            end = script.find("\n", i)
            i = n if end < 0 else end
            continue
        elif ch == "/" and nxt == "*":
            end = script.find("*/", i + 2)
            i = n if end < 0 else end + 2
            continue
        elif ch == ";":
            out.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    out.append("".join(buf))
    return [s.strip() for s in out if s.strip()]


@dataclass
class StatementResult:
    position: int
    statement: str
    status: str
    message: str | None
    result: DataFrame | None


def sql_batch(spark: SparkSession, statements: Iterable[str], on_error: str = "continue") -> list[StatementResult]:
    """Run statements in order.  With ``on_error='continue'`` a failing statement is
    logged and later ones still run; with ``'raise'`` the first failure stops the batch.

    Statements are planned eagerly (DDL and writes run at once); query results stay
    lazy DataFrames.
    """
    if on_error not in ("continue", "raise"):
        raise ValueError("on_error must be 'continue' or 'raise'")
    results = []
    for pos, stmt in enumerate(statements):
        try:
            df = spark.sql(stmt)
            results.append(StatementResult(pos, stmt, "ok", None, df))
        except Exception as exc:
            if on_error == "raise":
                raise
            log.warning("statement %d failed: %s", pos, exc)
            results.append(StatementResult(pos, stmt, "failed", str(exc).splitlines()[0], None))
    return results


def batch_summary(spark: SparkSession, results: list[StatementResult]) -> DataFrame:
    """One row per statement: position, status, message and the row count of its result.

    A result that fails while it is computed marks its statement as failed; the others go on.
    """
    counted = []
    for r in results:
        rows, status, message = None, r.status, r.message
        if r.result is not None and r.result.columns:
            try:
                rows = r.result.count()
            except Exception as exc:  # the statement fails on its data
                log.warning("statement %d failed: %s", r.position, exc)
                status, message = "failed", str(exc).splitlines()[0]
        counted.append((r.position, r.statement, status, message, rows))
    return spark.createDataFrame(
        counted, "position int, statement string, status string, message string, row_count long"
    )


def run_script(spark: SparkSession, statements: Iterable[str], on_error: str = "continue") -> DataFrame:
    """Run statements one after the other and log how each went.

    Every result is computed in full before the next statement starts, so a failure that only
    shows on the data counts, too.  After a failure, 'continue' goes on and 'stop' skips the
    rest.  Returns position (from 1), outcome ('done', 'failed' or 'skipped'), row_count (null
    for statements without a result) and message.
    """
    if on_error not in ("continue", "stop"):
        raise ValueError("on_error must be 'continue' or 'stop'")
    log_rows: list[tuple] = []
    for position, statement in enumerate(statements, 1):
        if on_error == "stop" and any(outcome == "failed" for _, outcome, *_ in log_rows):
            log_rows.append((position, "skipped", None, None))
            continue
        try:
            result, rows = spark.sql(statement), None
            if result.columns:
                seen = Observation()
                result.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
                rows = seen.get["rows"]
            log_rows.append((position, "done", rows, None))
        except Exception as exc:  # whatever is wrong with a statement belongs in the log
            message = str(exc).strip().splitlines()[0]
            log.warning("statement %d failed: %s", position, message)
            log_rows.append((position, "failed", None, message))
    return spark.createDataFrame(log_rows, "position int, outcome string, row_count long, message string")


def sql_script(spark: SparkSession, script: str) -> DataFrame:
    """Run a whole script as one Spark SQL compound statement (``BEGIN ... END``).

    Statements run in order and the first error stops the script; the result is the
    last statement's.  Use :func:`sql_batch` to carry on after a failing statement.
    """
    body = ";\n".join(split_statements(script))
    return spark.sql(f"BEGIN\n{body};\nEND")
