"""Daily operations monitor: the last week's trend, stalled orders, hot categories,
status mix and the headline cards.

"The window" is ``as_of - days`` through ``as_of`` with both ends included, so the
default ``days=7`` spans eight calendar days.  Window filters are written on
``date_key`` and reach the scan.  Windows over days (``lag``) run after aggregation on
at most ``days + 1`` rows, so their single partition is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import growth_percent, percent
from .reports import between_days
from .sqlref import DIM_PRODUCT_CTE, LINES_CTE, rounded, with_ctes

AS_OF = dt.date(2018, 5, 1)
STALLED_STATUSES = ("processing", "invoiced", "shipped")


def _d(x) -> dt.date:
    return dt.date.fromisoformat(x) if isinstance(x, str) else x


def window_rows(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    as_of = _d(as_of)
    return between_days(fact, as_of - dt.timedelta(days=days), as_of)


def daily_totals(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Per window day with lines: revenue, distinct orders and the previous row's revenue."""
    daily = (
        window_rows(fact, as_of, days)
        .groupBy("date_key")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("daily_revenue"), F.countDistinct("order_id").alias("total_orders"))
        .withColumn("full_date", cal.date_from_key("date_key"))
    )
    prior = Window.orderBy("full_date")
    return daily.withColumn("previous_day_revenue", F.lag("daily_revenue", 1).over(prior)).drop("date_key")


def daily_growth(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Daily revenue and orders in the window against the previous day with sales, newest first."""
    return daily_totals(fact, as_of, days).select(
        "full_date",
        "daily_revenue",
        "total_orders",
        "previous_day_revenue",
        growth_percent("daily_revenue", "previous_day_revenue").cast("double").alias("daily_growth_percent"),
    ).orderBy(F.col("full_date").desc())


def _window_sql(as_of: dt.date, days: int) -> str:
    lo = (as_of - dt.timedelta(days=days)).isoformat()
    return f"day BETWEEN DATE '{lo}' AND DATE '{as_of.isoformat()}'"


def daily_growth_sql(as_of: dt.date = AS_OF, days: int = 7) -> str:
    return with_ctes(
        LINES_CTE,
        f"""d AS (SELECT day AS full_date, sum(revenue) AS daily_revenue,
       count(DISTINCT order_id) AS total_orders FROM lines WHERE {_window_sql(as_of, days)} GROUP BY 1),
p AS (SELECT *, lag(daily_revenue) OVER (ORDER BY full_date) AS previous_day_revenue FROM d)""",
    ) + f"""
SELECT full_date, daily_revenue, total_orders, previous_day_revenue,
       {rounded('daily_revenue - previous_day_revenue', 'previous_day_revenue', 100)} AS daily_growth_percent
FROM p ORDER BY full_date DESC"""


def daily_trend(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """The dashboard's trend: window days, oldest first, with the previous row's revenue."""
    return daily_totals(fact, as_of, days).select(
        "full_date", "daily_revenue", "total_orders", "previous_day_revenue"
    ).orderBy("full_date")


def daily_trend_sql(as_of: dt.date = AS_OF, days: int = 7) -> str:
    return with_ctes(
        LINES_CTE,
        f"""d AS (SELECT day AS full_date, sum(revenue) AS daily_revenue,
       count(DISTINCT order_id) AS total_orders FROM lines WHERE {_window_sql(as_of, days)} GROUP BY 1)""",
    ) + """
SELECT full_date, daily_revenue, total_orders,
       lag(daily_revenue) OVER (ORDER BY full_date) AS previous_day_revenue
FROM d ORDER BY full_date"""


def stalled_lines(
    fact: DataFrame, as_of: dt.date = AS_OF, min_days: int = 10, statuses=STALLED_STATUSES
) -> DataFrame:
    """Lines still in an unfinished status more than ``min_days`` after purchase.

    The status is the line's own, so an order exported twice can be stalled by its
    older copy.  Columns: the fact's plus ``order_date`` and ``days_pending``.
    """
    as_of = _d(as_of)
    newest = as_of - dt.timedelta(days=min_days + 1)
    rows = between_days(fact, None, newest).where(F.col("order_status").isin(*statuses))
    order_date = cal.date_from_key("date_key")
    return rows.withColumns(
        {"order_date": order_date, "days_pending": F.datediff(F.lit(as_of), order_date).cast("int")}
    )


def stalled_orders(
    fact: DataFrame, as_of: dt.date = AS_OF, min_days: int = 10, k: int = 20, statuses=STALLED_STATUSES
) -> DataFrame:
    """The ``k`` oldest stalled lines, one row per line, oldest first."""
    rows = stalled_lines(fact, as_of, min_days, statuses).select("order_id", "order_date", "order_status", "days_pending")
    return rows.orderBy(
        F.col("days_pending").desc(),
        F.col("order_id").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
        F.col("order_status").asc_nulls_last(),
    ).limit(k)


def _stalled_sql(as_of: dt.date, min_days: int) -> str:
    return f"""s AS (SELECT order_id, customer_id, order_status, day AS order_date,
       CAST(DATE '{as_of.isoformat()}' - day AS INT) AS days_pending FROM lines
  WHERE order_status IN ('processing', 'invoiced', 'shipped')
    AND DATE '{as_of.isoformat()}' - day > {min_days})"""


def stalled_orders_sql(as_of: dt.date = AS_OF, min_days: int = 10, k: int = 20) -> str:
    return with_ctes(LINES_CTE, _stalled_sql(as_of, min_days)) + f"""
SELECT order_id, order_date, order_status, days_pending FROM s
ORDER BY days_pending DESC, order_id, order_date, order_status LIMIT {k}"""


def stalled_orders_with_customer(
    fact: DataFrame, as_of: dt.date = AS_OF, min_days: int = 10, statuses=STALLED_STATUSES
) -> DataFrame:
    """The full follow-up list: one row per stalled (order, status, buyer, day), no cap."""
    rows = stalled_lines(fact, as_of, min_days, statuses)
    return (
        rows.groupBy("order_id", "customer_key", "order_date", "order_status", "days_pending")
        .agg(F.count(F.lit(1)).alias("stalled_lines"))
        .orderBy(F.col("days_pending").desc(), "order_id", "order_status", "customer_key")
    )


def stalled_orders_with_customer_sql(as_of: dt.date = AS_OF, min_days: int = 10) -> str:
    return with_ctes(LINES_CTE, _stalled_sql(as_of, min_days)) + """
SELECT order_id, customer_id AS customer_key, order_date, order_status, days_pending,
       count(*) AS stalled_lines
FROM s GROUP BY 1, 2, 3, 4, 5 ORDER BY days_pending DESC, order_id"""


def _window_categories(fact: DataFrame, products: DataFrame, as_of, days) -> DataFrame:
    # Summed up per product first: a bestseller is one row when it meets its category.
    sold = window_rows(fact, as_of, days).groupBy("product_key").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    joined = sold.join(products.select("product_key", "category_name"), "product_key")
    return joined.groupBy("category_name").agg(
        F.sum("quantity").cast("long").alias("units_sold_this_week"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue_this_week"),
    )


def hot_categories_by_units(
    fact: DataFrame, products: DataFrame, as_of: dt.date = AS_OF, days: int = 7, k: int = 10
) -> DataFrame:
    """The window's ``k`` best-selling categories by units, with their revenue."""
    return _window_categories(fact, products, as_of, days).orderBy(
        F.col("units_sold_this_week").desc(),
        F.col("category_name").asc_nulls_last(),
        F.col("revenue_this_week").asc_nulls_last(),
    ).limit(k)


def _categories_sql(as_of: dt.date, days: int) -> str:
    return f"""w AS (SELECT p.category_name, count(*) AS units_sold_this_week,
       sum(l.revenue) AS revenue_this_week
  FROM lines l JOIN dim_product p ON l.product_id = p.product_key
  WHERE {_window_sql(as_of, days)} GROUP BY 1)"""


def hot_categories_by_units_sql(as_of: dt.date = AS_OF, days: int = 7, k: int = 10) -> str:
    return with_ctes(LINES_CTE, DIM_PRODUCT_CTE, _categories_sql(as_of, days)) + f"""
SELECT * FROM w ORDER BY units_sold_this_week DESC, category_name ASC NULLS LAST,
  revenue_this_week ASC NULLS LAST LIMIT {k}"""


def hot_categories_by_revenue(
    fact: DataFrame, products: DataFrame, as_of: dt.date = AS_OF, days: int = 7, k: int = 10
) -> DataFrame:
    """The window's ``k`` categories with the highest revenue (null revenue last)."""
    return (
        _window_categories(fact, products, as_of, days)
        .select("category_name", "revenue_this_week")
        .orderBy(F.col("revenue_this_week").desc_nulls_last(), F.col("category_name").asc_nulls_last())
        .limit(k)
    )


def hot_categories_by_revenue_sql(as_of: dt.date = AS_OF, days: int = 7, k: int = 10) -> str:
    return with_ctes(LINES_CTE, DIM_PRODUCT_CTE, _categories_sql(as_of, days)) + f"""
SELECT category_name, revenue_this_week FROM w
ORDER BY revenue_this_week DESC NULLS LAST, category_name ASC NULLS LAST LIMIT {k}"""


def status_distribution(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Distinct orders per status in the window, with each status's share of the total."""
    counts = window_rows(fact, as_of, days).groupBy("order_status").agg(
        F.countDistinct("order_id").alias("order_count")
    )
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.withColumn("share_percent", percent("order_count", total).cast("double")).orderBy(
        F.col("order_count").desc(), "order_status"
    )


def status_distribution_sql(as_of: dt.date = AS_OF, days: int = 7) -> str:
    return with_ctes(
        LINES_CTE,
        f"""c AS (SELECT order_status, count(DISTINCT order_id) AS order_count FROM lines
  WHERE {_window_sql(as_of, days)} GROUP BY 1)""",
    ) + f"""
SELECT order_status, order_count,
       {rounded('order_count', '(SELECT sum(order_count) FROM c)', 100)} AS share_percent
FROM c ORDER BY order_count DESC, order_status"""


def headline_kpis(fact: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Always one row: the last window day with sales, its orders, and growth on the day before.

    Growth is 0 when there is no earlier day with sales or its revenue is 0; an empty
    window gives 0, 0, 0.
    """
    daily = daily_totals(fact, as_of, days)
    last = daily.agg(
        F.max_by(F.struct("daily_revenue", "total_orders", "previous_day_revenue"), "full_date").alias("y")
    )
    return last.select(
        F.coalesce(F.col("y.daily_revenue"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue_yesterday"),
        F.coalesce(F.col("y.total_orders"), F.lit(0)).cast("long").alias("orders_yesterday"),
        F.coalesce(growth_percent("y.daily_revenue", "y.previous_day_revenue").cast("double"), F.lit(0.0)).alias(
            "growth_pct"
        ),
    )


def headline_kpis_sql(as_of: dt.date = AS_OF, days: int = 7) -> str:
    return with_ctes(
        LINES_CTE,
        f"""d AS (SELECT day AS full_date, sum(revenue) AS daily_revenue,
       count(DISTINCT order_id) AS total_orders FROM lines WHERE {_window_sql(as_of, days)} GROUP BY 1),
p AS (SELECT *, lag(daily_revenue) OVER (ORDER BY full_date) AS prev FROM d),
y AS (SELECT * FROM p ORDER BY full_date DESC LIMIT 1)""",
    ) + f"""
SELECT coalesce((SELECT daily_revenue FROM y), 0) AS revenue_yesterday,
       coalesce((SELECT total_orders FROM y), 0) AS orders_yesterday,
       coalesce((SELECT {rounded('daily_revenue - prev', 'prev', 100)} FROM y), 0.0) AS growth_pct"""


def action_required_count(
    fact: DataFrame, as_of: dt.date = AS_OF, min_days: int = 10, cap: int = 20, statuses=STALLED_STATUSES
) -> DataFrame:
    """The 'orders needing action' card: stalled lines capped at ``cap``, plus uncapped counts."""
    rows = stalled_lines(fact, as_of, min_days, statuses)
    return rows.agg(
        F.least(F.count(F.lit(1)), F.lit(cap).cast("long")).alias("action_required_count"),
        F.count(F.lit(1)).alias("stalled_lines"),
        F.countDistinct("order_id").alias("stalled_orders"),
    )


def action_required_count_sql(as_of: dt.date = AS_OF, min_days: int = 10, cap: int = 20) -> str:
    return with_ctes(LINES_CTE, _stalled_sql(as_of, min_days)) + f"""
SELECT least(count(*), {cap}) AS action_required_count, count(*) AS stalled_lines,
       count(DISTINCT order_id) AS stalled_orders FROM s"""
