"""Accounts for exported order lines: which reach the sales fact, how often, and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
NOT_LOADED = ("unknown_order", "no_purchase_time")

FACT_LOAD_AUDIT_SQL = """
WITH o AS (SELECT order_id, count(order_purchase_timestamp) AS copies FROM shop_orders GROUP BY 1),
i AS (SELECT price + freight_value AS revenue, coalesce(copies, 0) AS copies, CASE WHEN copies IS NULL THEN 'unknown_order' WHEN copies = 0 THEN 'no_purchase_time'
    WHEN copies = 1 THEN 'loaded_once' ELSE 'loaded_repeatedly' END AS outcome FROM order_items LEFT JOIN o USING (order_id))
SELECT outcome, count(*), sum(copies), coalesce(sum(revenue), 0), coalesce(sum(revenue * copies), 0) FROM i GROUP BY 1"""


def line_outcomes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines with the number of fact rows that each becomes (``copies``) and the ``outcome`` of its load."""
    dated = orders.groupBy("order_id").agg(F.count("order_purchase_timestamp").alias("copies"))
    outcome = F.when(F.col("copies").isNull(), "unknown_order").when(F.col("copies") == 0, "no_purchase_time").when(F.col("copies") == 1, "loaded_once").otherwise("loaded_repeatedly")
    return items.join(dated, "order_id", "left").withColumns({"outcome": outcome, "copies": F.coalesce("copies", F.lit(0))})


def fact_load_audit(lines: DataFrame) -> DataFrame:
    """Rows and revenue per outcome, as exported and as they count in the fact."""
    revenue, zero = F.col("price") + F.col("freight_value"), F.lit(0)
    return lines.groupBy("outcome").agg(
        F.count("*").alias("item_rows"),
        F.sum("copies").alias("fact_rows"),
        F.coalesce(F.sum(revenue), zero).cast(MONEY).alias("item_revenue"),
        F.coalesce(F.sum(revenue * F.col("copies").cast("decimal(10,0)")), zero).cast(MONEY).alias("fact_revenue"),
    )
