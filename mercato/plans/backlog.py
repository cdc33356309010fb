"""Orders waiting at the end of each day, by the step they wait for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .orders import current_orders

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit", "stalled")

ORDER_BACKLOG_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) DESC NULLS LAST,
            customer_id, order_status, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
            order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST) AS k FROM shop_orders),
o AS (SELECT order_purchase_timestamp::DATE AS p, order_approved_at::DATE AS a, order_delivered_carrier_date::DATE AS c, order_delivered_customer_date::DATE AS e
    FROM ranked WHERE k = 1 AND p IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND (order_status <> 'delivered' OR e IS NOT NULL)),
steps AS (SELECT p, a, c, e, count(*) AS n FROM o GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(p)::TIMESTAMP, max(p)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM o),
open AS (SELECT d, n, p, CASE WHEN c <= d THEN 3 WHEN a <= d THEN 2 ELSE 1 END AS stage FROM days LEFT JOIN steps ON p <= d AND (e IS NULL OR e > d))
SELECT d, coalesce(sum(n) FILTER (stage = 1), 0), coalesce(sum(n) FILTER (stage = 2), 0), coalesce(sum(n) FILTER (stage = 3), 0), coalesce(sum(n) FILTER (d - p > 10), 0)
FROM open GROUP BY 1"""


def order_backlog(orders: DataFrame, stalled_after: int = 10) -> DataFrame:
    """Open orders per calendar day and stage, and those open for more than ``stalled_after`` days.

    An order enters and leaves each stage on one day.  These changes are summed up per day and
    then over days, so no order is repeated for the days it waits.  Cancelled and unavailable
    orders, and delivered ones without a delivery time, have no known end and don't count.
    """
    known = F.col("order_purchase_timestamp").isNotNull() & ~F.col("order_status").isin("canceled", "unavailable")
    ended = (F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNotNull()
    never = F.to_date(F.lit("9999-12-31"))
    times = {"bought": "order_purchase_timestamp", "approved": "order_approved_at", "shipped": "order_delivered_carrier_date", "delivered": "order_delivered_customer_date"}
    days = current_orders(orders).where(known & ended).select(*[F.coalesce(F.to_date(c), never).alias(n) for n, c in times.items()])

    def stage(name: str, start: Column, end: Column) -> list[Column]:
        stays = start < end
        return [F.struct(day.alias("day"), *[F.when(stays, F.lit(by if s == name else 0)).otherwise(0).cast("long").alias(s) for s in STAGES]) for day, by in ((start, 1), (end, -1))]

    bought, approved, shipped, delivered = map(F.col, times)
    changes = F.array(
        *stage("awaiting_approval", bought, F.least(approved, shipped, delivered)),
        *stage("awaiting_carrier", F.greatest(bought, approved), F.least(shipped, delivered)),
        *stage("in_transit", F.greatest(bought, shipped), delivered),
        *stage("stalled", F.date_add(bought, stalled_after + 1), delivered),
    )
    moved = days.select(F.inline(changes)).groupBy("day").agg(*[F.sum(s).alias(s) for s in STAGES])
    calendar = days.agg(F.sequence(F.min("bought"), F.max("bought")).alias("days")).select(F.explode("days").alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar day
    return calendar.join(moved, "day", "left").select(F.col("day").alias("full_date"), *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STAGES])
