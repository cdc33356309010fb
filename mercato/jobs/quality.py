"""Jobs for load validation, table management and ad-hoc SQL, over staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import sql as sqlmod
from ..plans import quality, star, warehouse
from ..plans.star import Warehouse
from ..schemas import STAGING
from ..session import scratch_path
from ..sources.parquet import read_table, read_tables


def _staging(spark, folder) -> dict[str, DataFrame]:
    return read_tables(spark, folder, STAGING.keys())


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_inventory(spark, _staging(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_preview(read_table(spark, folder, "shop_orders"), 10, order_by="order_id")


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.staging_quality_report(_staging(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(_staging(spark, folder))


def orders_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split the orders, write the clean and quarantine tables, return the quarantine."""
    target = target or scratch_path(spark, "orders_quarantine")
    clean, held = quality.split_orders(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers"))
    clean.write.mode("overwrite").parquet(f"{target}/clean_orders")
    held.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.from_staging(
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "category_names"),
        with_fact_id=True,
    )
    return quality.key_constraints(wh.dim_date, wh.dim_customer, wh.dim_product, wh.fact_sales)


def table_replace(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the fact partitioned by purchase month, replacing any earlier version, and read it back."""
    target = target or scratch_path(spark, "fact_sales")
    fact = star.fact_rows(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items"))
    warehouse.store_fact(warehouse.numbered_fact(fact), target, clustered=True)
    return warehouse.read_fact(spark, target)


def warehouse_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full refresh of the star under ``target``; one row per table with its row count."""
    target = target or scratch_path(spark, "warehouse")
    wh = Warehouse.from_staging(
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "category_names"),
    )
    return warehouse.build_warehouse(wh, target)


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """An ad-hoc statement over the loaded tables: order rows and distinct orders per status."""
    sqlmod.register_tables(_staging(spark, folder))
    return sqlmod.sql_query(
        spark,
        "SELECT order_status, count(*) AS order_rows, count(DISTINCT order_id) AS orders "
        "FROM shop_orders WHERE order_purchase_timestamp >= :since GROUP BY order_status",
        {"since": "2017-01-01"},
    )


# A warehouse script: DDL, a load, a failing statement and reports, run in order.
EXAMPLE_SCRIPT = """
-- sales lines of the staging tables
CREATE OR REPLACE TEMP VIEW sales_lines AS
SELECT o.order_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS day,
       i.product_id, i.price + i.freight_value AS revenue
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_purchase_timestamp IS NOT NULL;
SELECT year(day) AS year, quarter(day) AS quarter, sum(revenue) AS revenue,
       count(DISTINCT order_id) AS orders FROM sales_lines GROUP BY 1, 2 ORDER BY 1, 2;
SELECT no_such_column FROM sales_lines;
SELECT order_status, count(*) AS lines FROM sales_lines GROUP BY order_status;
"""


def sql_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example script in 'continue' mode and summarise each statement."""
    sqlmod.register_tables(_staging(spark, folder))
    results = sqlmod.sql_batch(spark, sqlmod.split_statements(EXAMPLE_SCRIPT), on_error="continue")
    return sqlmod.batch_summary(spark, results)
