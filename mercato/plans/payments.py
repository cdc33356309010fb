"""What was paid against what was ordered, how buyers pay, and which lines the money belongs to.

Exact repeats of a row count once.  Tables are dealt by order first, so dropping repeats,
counting distinct orders and joining need no further shuffle of single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import percent
from ..operators.quantiles import exact_quantiles
from .sqlref import rounded

MONEY = "decimal(20,2)"

RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS ordered FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT order_id, ordered, paid, paid - ordered, CASE WHEN ordered IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'unpaid'
    WHEN paid = ordered THEN 'matched' WHEN paid > ordered THEN 'overpaid' ELSE 'underpaid' END
FROM i FULL JOIN p USING (order_id)"""

PAYMENT_MIX_SQL = f"""
WITH placed AS (SELECT order_id, strftime(min(order_purchase_timestamp), '%Y%m') AS month FROM shop_orders GROUP BY 1 HAVING month IS NOT NULL),
mix AS (SELECT month, payment_type, count(*) AS n, count(DISTINCT order_id) AS orders, sum(payment_value) AS total
    FROM (SELECT DISTINCT * FROM order_payments) JOIN placed USING (order_id) GROUP BY 1, 2)
SELECT month, payment_type, n, orders, total, {rounded("total", "sum(total) OVER (PARTITION BY month)", 100)} FROM mix"""

INSTALMENT_REPORT_SQL = f"""
WITH plans AS (SELECT payment_type, payment_installments, count(*) AS n, count(DISTINCT order_id) AS orders, sum(payment_value) AS total,
    list_sort(list(payment_value))[((count(*) + 1) // 2)::INT] AS median FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2)
SELECT payment_type, payment_installments, n, orders, total, median, {rounded("total", "sum(total) OVER (PARTITION BY payment_type)", 100)} FROM plans"""

ALLOCATION_SQL = """
WITH i AS (SELECT *, ((price + coalesce(freight_value, 0)) * 100)::HUGEINT AS cents FROM (SELECT DISTINCT * FROM order_items)),
shares AS (SELECT *, sum(cents) OVER (PARTITION BY order_id ORDER BY order_item_id) AS upto, sum(cents) OVER (PARTITION BY order_id) AS whole FROM i),
p AS (SELECT order_id, payment_type, (sum(payment_value) * 100)::HUGEINT AS total FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2),
spread AS (SELECT p.order_id, payment_type, order_item_id, product_id, seller_id, total, CASE WHEN s.order_id IS NULL THEN total ELSE total * upto // whole END AS paid
    FROM p LEFT JOIN shares s ON s.order_id = p.order_id AND whole > 0)
SELECT order_id, payment_type, order_item_id, product_id, seller_id,
    (paid - coalesce(lag(paid) OVER (PARTITION BY order_id, payment_type ORDER BY order_item_id), 0))::DECIMAL(20,2) / 100
FROM spread"""


def _once(table: DataFrame) -> DataFrame:
    return table.repartition("order_id").distinct()


def _line_value():
    return F.col("price") + F.coalesce("freight_value", F.lit(0))


def reconcile(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's value, what was paid for it, and how the two compare to the cent.

    Orders without lines are ``no_lines``, those without payments ``unpaid``.
    """
    ordered = _once(items).groupBy("order_id").agg(F.sum(_line_value()).cast(MONEY).alias("ordered_value"))
    paid = _once(payments).groupBy("order_id").agg(F.sum("payment_value").cast(MONEY).alias("paid_value"))
    both = ordered.join(paid, "order_id", "full").withColumn("difference", (F.col("paid_value") - F.col("ordered_value")).cast(MONEY))
    outcome = (
        F.when(F.col("ordered_value").isNull(), "no_lines")
        .when(F.col("paid_value").isNull(), "unpaid")
        .when(F.col("difference") == 0, "matched")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return both.withColumn("outcome", outcome)


def _per_order(payments: DataFrame, *groups: str) -> DataFrame:
    """Payments and value per group and order, so that orders can be counted without a distinct count."""
    return payments.groupBy(*groups, "order_id").agg(F.count("*").alias("n"), F.sum("payment_value").alias("value"))


def _totals(per_order: DataFrame, *groups: str) -> DataFrame:
    return per_order.groupBy(*groups).agg(F.sum("n").alias("payments"), F.count("*").alias("orders"), F.sum("value").cast(MONEY).alias("total_value"))


def _share(*whole: str):
    """Percentage of the total value over the groups that agree in ``whole``; there is one row per group."""
    return percent("total_value", F.sum("total_value").over(Window.partitionBy(*whole))).cast("double").alias("share_percent")


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, orders and value per month and payment type, with the type's share of the month's value.

    An order belongs to the month of its earliest purchase time; orders without one are left out.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at")).where("at IS NOT NULL")
    dated = _once(payments).join(placed.select("order_id", cal.yyyymm(F.to_date("at")).alias("yyyymm")), "order_id")
    return _totals(_per_order(dated, "yyyymm", "payment_type"), "yyyymm", "payment_type").select("*", _share("yyyymm"))


def instalment_report(payments: DataFrame) -> DataFrame:
    """Use of instalment plans: payments, orders, total and median value per payment type and number of instalments.

    The median is exact: the smallest amount that at least half of the payments don't exceed.
    An unknown number of instalments is a group of its own.
    """
    plan = ["payment_type", "payment_installments"]
    once = _once(payments)
    names = {"payment_type": "_type", "payment_installments": "_instalments"}
    medians = exact_quantiles(once, plan, "payment_value", [0.5], ["median_value"]).drop("n", "max").withColumnsRenamed(names)
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in names.items()]
    joined = _totals(_per_order(once, *plan), *plan).join(medians, same)
    return joined.select(*plan, "payments", "orders", "total_value", "median_value", _share("payment_type"))


def allocate(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Spread what was paid per order and payment type over the order's lines, by their value.

    The lines up to and including one get their share of the total cut to whole cents, so
    amounts add up exactly.  Where there is nothing to spread over (no lines, or lines worth
    nothing), one row without a line holds the total.
    """
    order = Window.partitionBy("order_id")
    lines = _once(items).select("order_id", "order_item_id", "product_id", "seller_id", (_line_value() * 100).cast("decimal(18,0)").alias("cents"))
    upto = F.sum("cents").over(order.orderBy("order_item_id").rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(18,0)")
    shares = lines.select("*", upto.alias("upto"), F.sum("cents").over(order).cast("decimal(18,0)").alias("whole")).where("whole > 0")
    paid = _once(payments).groupBy("order_id", "payment_type").agg((F.sum("payment_value") * 100).cast("decimal(18,0)").alias("total"))
    cents = F.expr("total * upto div whole - total * (upto - cents) div whole")
    amount = F.coalesce(cents.cast("decimal(20,0)"), F.col("total")) / 100
    return paid.join(shares, "order_id", "left").select("order_id", "payment_type", "order_item_id", "product_id", "seller_id", amount.cast(MONEY).alias("paid_value"))
