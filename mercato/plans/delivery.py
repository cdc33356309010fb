"""Fulfilment analytics: delivery times, late deliveries, dispatch delays, freight share
and category translation gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import percent
from ..operators.joins import hot_key_join
from ..operators.quantiles import exact_quantiles
from .sqlref import DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE, LINES_CTE, rounded, with_ctes


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with a purchase and a delivery time, with ``delivery_days`` and ``late``.

    Exact repeats count once.  Late means delivered on a later date than the promised one.
    """
    rows = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).distinct()
    delivered = F.to_date("order_delivered_customer_date")
    return rows.withColumns(
        {
            "purchase_date": F.to_date("order_purchase_timestamp"),
            "delivery_days": F.datediff(delivered, F.to_date("order_purchase_timestamp")).cast("int"),
            "late": F.coalesce(delivered > F.to_date("order_estimated_delivery_date"), F.lit(False)),
        }
    )


_DELIVERED_CTE = """d AS (SELECT DISTINCT * FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
dd AS (SELECT *, CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INT)
         AS delivery_days,
       coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), false) AS late
  FROM d)"""


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery time and late share per buyer state."""
    joined = delivered_orders(orders).join(
        customers.select(F.col("customer_key").alias("customer_id"), "customer_state"), "customer_id"
    )
    per = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.max("delivery_days").cast("int").alias("max_delivery_days"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
    )
    return per.withColumn("late_share_percent", percent("late_orders", "delivered_orders").cast("double"))


DELIVERY_DAYS_BY_STATE_SQL = with_ctes(DIM_CUSTOMER_CTE, _DELIVERED_CTE) + f"""
SELECT customer_state, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       max(delivery_days) AS max_delivery_days, count(*) FILTER (WHERE late) AS late_orders,
       {rounded('count(*) FILTER (WHERE late)', 'count(*)', 100)} AS late_share_percent
FROM dd JOIN dim_customer c ON dd.customer_id = c.customer_key GROUP BY 1"""


def late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per purchase month."""
    per = delivered_orders(orders).groupBy(cal.yyyymm("purchase_date").alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
    )
    return per.select(
        "yyyymm",
        "delivered_orders",
        "late_orders",
        percent("late_orders", "delivered_orders").cast("double").alias("late_share_percent"),
        "avg_delivery_days",
    ).orderBy("yyyymm")


LATE_DELIVERY_RATE_SQL = with_ctes(_DELIVERED_CTE) + f"""
SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m') AS yyyymm, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders,
       {rounded('count(*) FILTER (WHERE late)', 'count(*)', 100)} AS late_share_percent,
       avg(delivery_days) AS avg_delivery_days
FROM dd GROUP BY 1 ORDER BY 1"""


def seller_dispatch_delays(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, how many after the shipping deadline, and the share."""
    rows = lines.where(F.col("order_delivered_carrier_date").isNotNull())
    per = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), 1)).alias("late_lines"),
    )
    states = sellers.select("seller_id", "seller_state")
    return per.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "lines",
        "late_lines",
        percent("late_lines", "lines").cast("double").alias("late_percent"),
    )


SELLER_DISPATCH_DELAYS_SQL = with_ctes(
    LINES_CTE,
    """s AS (SELECT seller_id, count(*) AS lines,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_lines
  FROM lines WHERE order_delivered_carrier_date IS NOT NULL GROUP BY 1)""",
) + f"""
SELECT s.seller_id, m.seller_state, s.lines, s.late_lines,
       {rounded('s.late_lines', 's.lines', 100)} AS late_percent
FROM s LEFT JOIN merchants m ON s.seller_id = m.seller_id"""


def freight_share_by_category(lines: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Freight as a percentage of price per English category (untranslated ones as null)."""
    names = products.select(F.col("product_key").alias("product_id"), "category_name_english")
    rows = hot_key_join(
        lines.where(F.col("freight_value").isNotNull()), names, "product_id", "inner", hot_products, spread_by=["order_id"]
    )
    per = rows.groupBy("category_name_english").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"),
        F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
    )
    return per.withColumn("freight_share_percent", percent("total_freight", "total_price").cast("double"))


FREIGHT_SHARE_BY_CATEGORY_SQL = with_ctes(
    LINES_CTE,
    DIM_PRODUCT_CTE,
    """s AS (SELECT p.category_name_english, count(*) AS lines, sum(l.price) AS total_price,
       sum(l.freight_value) AS total_freight
  FROM lines l JOIN dim_product p ON l.product_id = p.product_key
  WHERE l.freight_value IS NOT NULL GROUP BY 1)""",
) + f"SELECT *, {rounded('total_freight', 'total_price', 100)} AS freight_share_percent FROM s"


def category_translation_gaps(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Categories without an English name, with their products and sold lines.

    Lines are counted per product first, so the join to the product dimension runs on
    one row per sold product.
    """
    sold = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("_lines"))
    gaps = products.where(F.col("category_name_english").isNull()).select("product_key", "category_name")
    joined = gaps.join(sold, "product_key", "left")
    return joined.groupBy("category_name").agg(
        F.countDistinct("product_key").alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
    )


CATEGORY_TRANSLATION_GAPS_SQL = with_ctes(
    LINES_CTE, DIM_PRODUCT_CTE, "s AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1)"
) + """
SELECT p.category_name, count(DISTINCT p.product_key) AS products, coalesce(sum(s.n), 0) AS lines
FROM dim_product p LEFT JOIN s ON p.product_key = s.product_id
WHERE p.category_name_english IS NULL GROUP BY 1"""


_STEPS = (
    ("approve", "order_purchase_timestamp", "order_approved_at"),
    ("carrier", "order_approved_at", "order_delivered_carrier_date"),
    ("customer", "order_delivered_carrier_date", "order_delivered_customer_date"),
)


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, how many were approved, handed to the carrier and
    delivered, and the exact median hours of each step (purchase to approval, approval
    to carrier, carrier to buyer).

    Distinct order rows count once.  Step durations are stacked into one
    (month, step, hours) table, so one distributed quantile pass serves all steps.
    """
    rows = orders.where(F.col("order_purchase_timestamp").isNotNull()).distinct()
    month = cal.yyyymm(F.to_date("order_purchase_timestamp")).alias("yyyymm")
    counts = rows.groupBy(month).agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("order_approved_at").isNotNull(), F.col("order_id"))).alias("approved"),
        F.countDistinct(F.when(F.col("order_delivered_carrier_date").isNotNull(), F.col("order_id"))).alias("shipped"),
        F.countDistinct(F.when(F.col("order_delivered_customer_date").isNotNull(), F.col("order_id"))).alias("delivered"),
    )

    def hours(a: str, b: str):
        return (F.unix_timestamp(F.col(b)) - F.unix_timestamp(F.col(a))).cast("double") / 3600.0

    steps = rows.select(
        month,
        F.explode(F.array(*[F.struct(F.lit(n).alias("step"), hours(a, b).alias("hours")) for n, a, b in _STEPS])).alias("s"),
    ).select("yyyymm", "s.step", "s.hours")
    medians = exact_quantiles(steps, ["yyyymm", "step"], "hours", [0.5], ["median"])
    wide = medians.groupBy("yyyymm").agg(
        *[F.max(F.when(F.col("step") == n, F.col("median"))).alias(f"median_hours_to_{n}") for n, _, _ in _STEPS]
    )
    return counts.join(wide, "yyyymm", "left").orderBy("yyyymm")


def _funnel_sql() -> str:
    def hours(a, b):
        return f"(epoch({b}) - epoch({a})) / 3600.0"

    step_rows = "\nUNION ALL\n".join(
        f"SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m') AS yyyymm, '{n}' AS step, {hours(a, b)} AS hours FROM d"
        for n, a, b in _STEPS
    )
    return f"""WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m') AS yyyymm, count(DISTINCT order_id) AS orders,
         count(DISTINCT order_id) FILTER (WHERE order_approved_at IS NOT NULL) AS approved,
         count(DISTINCT order_id) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS shipped,
         count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered
      FROM d GROUP BY 1),
s AS (SELECT * FROM ({step_rows}) WHERE hours IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY yyyymm, step ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY yyyymm, step) AS n FROM s),
m AS (SELECT yyyymm, step, min(hours) FILTER (WHERE rn >= greatest(1, ceil(n * 0.5))) AS median FROM r GROUP BY 1, 2)
SELECT c.*,
  (SELECT median FROM m WHERE m.yyyymm = c.yyyymm AND step = 'approve') AS median_hours_to_approve,
  (SELECT median FROM m WHERE m.yyyymm = c.yyyymm AND step = 'carrier') AS median_hours_to_carrier,
  (SELECT median FROM m WHERE m.yyyymm = c.yyyymm AND step = 'customer') AS median_hours_to_customer
FROM c ORDER BY 1"""


ORDER_STATUS_FUNNEL_SQL = _funnel_sql()
