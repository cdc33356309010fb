"""End-to-end entry points: the daily dashboard refresh, the warehouse report script, the
quarterly revenue chart job and the CSV load-and-script runner."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sql as sqlmod
from ..plans import monitor, reports, star, warehouse
from ..plans.star import Warehouse
from ..schemas import STAGING, WAREHOUSE_INPUTS
from ..sources import csv as csvsrc
from ..sources.parquet import read_tables

log = logging.getLogger(__name__)

AS_OF = monitor.AS_OF


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebuild_star(tables: Mapping[str, DataFrame], path: str) -> Warehouse:
    """Rebuild the four star tables under ``path`` from staging tables; return the stored star."""
    wh = Warehouse.from_staging(
        tables["shop_orders"],
        tables["order_items"],
        tables["shoppers"],
        tables["products"],
        tables["category_names"],
    )
    warehouse.build_warehouse(wh, path).collect()
    return Warehouse.load(tables["shop_orders"].sparkSession, path)


def refresh_daily_dashboard(
    spark: SparkSession,
    csv_folder: str,
    out: str,
    as_of: dt.date = AS_OF,
    fallback_folder: str | None = None,
) -> DataFrame:
    """Load the five exports with declared types, rebuild the star, write every panel
    under ``out/panels`` and return the headline cards (one row)."""
    folders = [csv_folder] + ([fallback_folder] if fallback_folder else [])
    loaded = csvsrc.csv_typed_ingest(
        spark, {n: STAGING[n] for n in WAREHOUSE_INPUTS}, folders, register=False, land_to=f"{out}/staging"
    )
    missing = [n for n in WAREHOUSE_INPUTS if n not in loaded.tables]
    if missing:
        raise FileNotFoundError(f"missing exports: {missing}")
    wh = rebuild_star(loaded.tables, f"{out}/warehouse")
    fact = wh.fact_sales
    panels = {
        "daily_trend": monitor.daily_trend(fact, as_of),
        "stalled_orders": monitor.stalled_orders(fact, as_of),
        "hot_categories_by_units": monitor.hot_categories_by_units(fact, wh.dim_product, as_of),
        "hot_categories_by_revenue": monitor.hot_categories_by_revenue(fact, wh.dim_product, as_of),
        "status_distribution": monitor.status_distribution(fact, as_of),
    }
    for name, df in panels.items():
        _write(df, f"{out}/panels/{name}")
    kpis = monitor.headline_kpis(fact, as_of)
    action = monitor.action_required_count(fact, as_of).select("action_required_count")
    cards = kpis.withColumn("_k", F.lit(1)).join(action.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return _write(cards, f"{out}/panels/headline_cards")


REPORT_YEAR, REPORT_MONTH, REPORT_DAY = 2017, 9, dt.date(2017, 1, 9)


def script_reports(wh: Warehouse, as_of: dt.date = AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The warehouse script's ten reports, in script order, with its own parameters."""
    f = wh.fact_sales
    return {
        "quarterly_sales": lambda: reports.quarterly_sales(f),
        "yoy_growth": lambda: reports.yoy_growth(f),
        "drill_month": lambda: reports.drill_month(f, REPORT_YEAR),
        "drill_day": lambda: reports.drill_day(f, REPORT_YEAR, REPORT_MONTH),
        "drill_order_lines": lambda: reports.drill_order_lines(f, wh.dim_customer, REPORT_DAY),
        "rollup_quarter": lambda: reports.rollup_quarter(f),
        "weekday_order_value": lambda: reports.weekday_order_value(f),
        "daily_growth": lambda: monitor.daily_growth(f, as_of),
        "stalled_orders": lambda: monitor.stalled_orders(f, as_of),
        "hot_categories_by_units": lambda: monitor.hot_categories_by_units(f, wh.dim_product, as_of),
    }


def run_report_script(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Rebuild the star, then write each report; a failing report is logged and the
    rest still run.  Returns report_name and row_count per report (null when it failed)."""
    wh = rebuild_star(tables, f"{out}/warehouse")
    counts = []
    for name, build in script_reports(wh).items():
        try:
            stored = _write(build(), f"{out}/reports/{name}")
            counts.append(stored.select(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")))
        except Exception as exc:
            log.warning("report %s failed: %s", name, str(exc).splitlines()[0])
            counts.append(
                spark.range(1).select(F.lit(name).alias("report_name"), F.lit(None).cast("long").alias("row_count"))
            )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def report_script_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report script over the staging tables in ``folder``."""
    from ..session import scratch_path

    return run_report_script(spark, read_tables(spark, folder, WAREHOUSE_INPUTS), out or scratch_path(spark, "script"))


def quarterly_chart(spark: SparkSession, csv_folder: str, out: str) -> DataFrame:
    """Load the order and item exports, build the fact and write the quarterly series."""
    schemas = {n: STAGING[n] for n in ("shop_orders", "order_items")}
    loaded = csvsrc.csv_typed_ingest(spark, schemas, [csv_folder], register=False, land_to=f"{out}/staging")
    fact = star.fact_rows(loaded.tables["shop_orders"], loaded.tables["order_items"])
    return _write(reports.quarterly_series(fact), f"{out}/quarterly_series")


def load_csv_and_run_script(
    spark: SparkSession, csv_folder: str, script_path: str, statements: Iterable[str] = ()
) -> DataFrame:
    """Load every CSV of a folder as a text table, run a SQL script file, then further
    statements; a failing statement does not stop the rest.  Returns one row per
    statement with its status and result size."""
    csvsrc.csv_dir_ingest(spark, csv_folder, register=True)
    script = spark.read.text(script_path, wholetext=True).first()[0]
    results = sqlmod.sql_batch(spark, sqlmod.split_statements(script) + list(statements), on_error="continue")
    return sqlmod.batch_summary(spark, results)


def _report_script_sql() -> str:
    from ..plans import monitor as m
    from ..plans import reports as r

    sqls = {
        "quarterly_sales": r.QUARTERLY_SALES_SQL,
        "yoy_growth": r.YOY_GROWTH_SQL,
        "drill_month": r.drill_month_sql(REPORT_YEAR),
        "drill_day": r.drill_day_sql(REPORT_YEAR, REPORT_MONTH),
        "drill_order_lines": r.drill_order_lines_sql(REPORT_DAY),
        "rollup_quarter": r.ROLLUP_QUARTER_SQL,
        "weekday_order_value": r.WEEKDAY_ORDER_VALUE_SQL,
        "daily_growth": m.daily_growth_sql(AS_OF),
        "stalled_orders": m.stalled_orders_sql(AS_OF),
        "hot_categories_by_units": m.hot_categories_by_units_sql(AS_OF),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in sqls.items()
    )


# Row counts the report script must produce, per report.
REPORT_SCRIPT_RUN_SQL = _report_script_sql()
