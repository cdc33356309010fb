"""OLAP reports on the sales fact: quarters, year over year, drill-down and roll-up.

Reports read the fact table.  Calendar attributes (year, quarter, month, weekday) are
pure functions of ``date_key``, so they are computed in-line instead of joining the
date dimension: the dimension holds exactly the days of the fact's date keys, and an
expression is cheaper than a join.  Day filters are written on ``date_key`` so they
reach the Parquet scan.  Every report is a partial-then-final aggregate: a hot day,
state or category is pre-aggregated on each partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import growth_percent, percent_text, ratio
from .star import FACT_DATE
from .sqlref import DIM_CUSTOMER_CTE, LINES_CTE, rounded, with_ctes


def with_calendar(fact: DataFrame) -> DataFrame:
    """The fact with ``full_date``, ``year``, ``quarter``, ``month`` and weekday columns."""
    d = cal.date_from_key("date_key")
    return fact.withColumns(
        {
            "full_date": d,
            "year": F.year(d).cast("int"),
            "quarter": cal.quarter_label(d),
            "month": F.month(d).cast("int"),
            "month_name": cal.month_name(d),
            "day": F.dayofmonth(d).cast("int"),
            "day_of_week": cal.weekday_name(d),
            "is_weekend": cal.is_weekend(d),
        }
    )


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def between_days(fact: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Fact rows whose day lies in ``[first, last]`` (either end may be open).

    The filter is on ``date_key``, which Parquet pushes down to row-group statistics;
    a stored fact's month partition column gets the matching predicate, which prunes
    whole month folders.  A fact read from staging has the purchase date instead, whose
    bounds Spark turns into bounds on the order table's purchase time.
    """
    cond = F.lit(True)
    if FACT_DATE in fact.columns:
        if first is not None:
            cond = cond & (F.col(FACT_DATE) >= F.lit(first))
        if last is not None:
            cond = cond & (F.col(FACT_DATE) <= F.lit(last))
    if first is not None:
        cond = cond & (F.col("date_key") >= F.lit(_key(first)))
    if last is not None:
        cond = cond & (F.col("date_key") <= F.lit(_key(last)))
    if "yyyymm" in fact.columns:
        if first is not None:
            cond = cond & (F.col("yyyymm") >= F.lit(_key(first) // 100))
        if last is not None:
            cond = cond & (F.col("yyyymm") <= F.lit(_key(last) // 100))
    return fact.where(cond)


def _sum(c: str):
    return F.sum(c).cast("decimal(20,2)")


def quarterly_sales(fact: DataFrame) -> DataFrame:
    """Sales without freight, revenue with freight and distinct orders per quarter."""
    return (
        with_calendar(fact)
        .groupBy("year", "quarter")
        .agg(
            _sum("unit_price").alias("total_sales_amount"),
            _sum("revenue").alias("total_revenue"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .orderBy("year", "quarter")
    )


QUARTERLY_SALES_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter,
       sum(price) AS total_sales_amount, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM lines GROUP BY 1, 2 ORDER BY 1, 2"""


def quarterly_sales_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Quarterly sales per buyer state; lines of unknown buyers drop out."""
    lines = with_calendar(fact).join(customers.select("customer_key", "customer_state"), "customer_key")
    return (
        lines.groupBy("year", "quarter", "customer_state")
        .agg(
            _sum("unit_price").alias("total_sales_amount"),
            _sum("revenue").alias("total_revenue"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .orderBy("year", "quarter", F.col("customer_state").asc_nulls_last())
    )


QUARTERLY_SALES_BY_STATE_SQL = with_ctes(LINES_CTE, DIM_CUSTOMER_CTE) + """
SELECT CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter, c.customer_state,
       sum(price) AS total_sales_amount, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM lines l JOIN dim_customer c ON l.customer_id = c.customer_key
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month (year, month, quarter, revenue)."""
    return (
        with_calendar(fact)
        .groupBy("year", "month")
        .agg(F.first("quarter").alias("quarter"), _sum("revenue").alias("revenue"))
    )


def yoy_growth(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the same calendar month a year earlier.

    One aggregate, no self-join: every line counts for its own month and, shifted by a
    year, as "last year" for the same month of the next year.  Months are matched by
    calendar, so a missing earlier month gives null, not the previous row.
    """
    d = cal.date_from_key("date_key")
    roles = F.explode(
        F.array(
            F.struct(F.year(d).cast("int").alias("year"), F.lit(True).alias("own")),
            F.struct((F.year(d) + 1).cast("int").alias("year"), F.lit(False).alias("own")),
        )
    ).alias("r")
    rows = fact.select(F.month(d).cast("int").alias("month"), "revenue", roles)
    months = rows.groupBy(F.col("r.year").alias("year"), "month").agg(
        F.count(F.when(F.col("r.own"), 1)).alias("_lines"),
        _sum(F.when(F.col("r.own"), F.col("revenue"))).alias("revenue_this_year"),
        F.count(F.when(~F.col("r.own"), 1)).alias("_before"),
        _sum(F.when(~F.col("r.own"), F.col("revenue"))).alias("_last"),
    )
    last = F.when(F.col("_before") > 0, F.col("_last"))
    return (
        months.where(F.col("_lines") > 0)
        .select(
            "year",
            "month",
            F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string")).alias("quarter"),
            "revenue_this_year",
            last.alias("revenue_last_year"),
            percent_text(growth_percent("revenue_this_year", last)).alias("yoy_growth_percent"),
        )
        .orderBy("year", "month")
    )


YOY_GROWTH_SQL = with_ctes(
    LINES_CTE,
    """m AS (SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       'Q' || quarter(day) AS quarter, sum(revenue) AS revenue FROM lines GROUP BY 1, 2, 3)""",
) + f"""
SELECT cur.year, cur.month, cur.quarter, cur.revenue AS revenue_this_year,
       prev.revenue AS revenue_last_year,
       CASE WHEN prev.revenue IS NULL OR prev.revenue = 0 THEN NULL
            ELSE printf('%.2f%%', {rounded('cur.revenue - prev.revenue', 'prev.revenue', 100)}) END
         AS yoy_growth_percent
FROM m cur LEFT JOIN m prev ON cur.year = prev.year + 1 AND cur.month = prev.month
ORDER BY 1, 2"""


def drill_month(fact: DataFrame, year: int = 2017) -> DataFrame:
    """Months of one year: revenue and the number of lines (not distinct orders)."""
    rows = between_days(fact, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return (
        with_calendar(rows)
        .groupBy("month", "month_name")
        .agg(_sum("revenue").alias("monthly_revenue"), F.count(F.lit(1)).alias("total_orders"))
        .orderBy("month")
    )


def drill_month_sql(year: int = 2017) -> str:
    return with_ctes(LINES_CTE) + f"""
SELECT CAST(month(day) AS INT) AS month, strftime(day, '%B') AS month_name,
       sum(revenue) AS monthly_revenue, count(*) AS total_orders
FROM lines WHERE year(day) = {year} GROUP BY 1, 2 ORDER BY 1"""


def drill_day(fact: DataFrame, year: int = 2017, month: int = 9) -> DataFrame:
    """Days of one month: revenue per day."""
    first = dt.date(year, month, 1)
    last = (dt.date(year + (month == 12), month % 12 + 1, 1)) - dt.timedelta(days=1)
    return (
        with_calendar(between_days(fact, first, last))
        .groupBy("full_date", "day")
        .agg(_sum("revenue").alias("daily_revenue"))
        .orderBy("full_date")
    )


def drill_day_sql(year: int = 2017, month: int = 9) -> str:
    return with_ctes(LINES_CTE) + f"""
SELECT day AS full_date, CAST(dayofmonth(day) AS INT) AS day, sum(revenue) AS daily_revenue
FROM lines WHERE year(day) = {year} AND month(day) = {month} GROUP BY 1, 2 ORDER BY 1"""


def drill_order_lines(fact: DataFrame, customers: DataFrame, day: dt.date = dt.date(2017, 1, 9)) -> DataFrame:
    """The order lines of one day with the buyer's city; unknown buyers are kept."""
    rows = between_days(fact, day, day).select("order_id", "product_key", "revenue", "quantity", "customer_key")
    return rows.join(customers.select("customer_key", "customer_city"), "customer_key", "left").select(
        "order_id", "product_key", "revenue", "quantity", "customer_city"
    )


def drill_order_lines_sql(day: dt.date = dt.date(2017, 1, 9)) -> str:
    return with_ctes(LINES_CTE, DIM_CUSTOMER_CTE) + f"""
SELECT l.order_id, l.product_id AS product_key, l.revenue, 1 AS quantity, c.customer_city
FROM lines l LEFT JOIN dim_customer c ON l.customer_id = c.customer_key
WHERE l.day = DATE '{day.isoformat()}'"""


def rollup_quarter(fact: DataFrame) -> DataFrame:
    """Lines rolled up to quarters: revenue and distinct orders, no subtotal rows."""
    return (
        with_calendar(fact)
        .groupBy("year", "quarter")
        .agg(_sum("revenue").alias("total_revenue"), F.countDistinct("order_id").alias("total_orders"))
        .orderBy("year", "quarter")
    )


ROLLUP_QUARTER_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter,
       sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM lines GROUP BY 1, 2 ORDER BY 1, 2"""


def weekday_order_value(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and average order value per weekday, highest revenue first."""
    agg = (
        with_calendar(fact)
        .groupBy("day_of_week", "is_weekend")
        .agg(F.countDistinct("order_id").alias("total_orders"), _sum("revenue").alias("total_revenue"))
    )
    return agg.withColumn(
        "avg_order_value", ratio("total_revenue", "total_orders").cast("decimal(20,2)")
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "day_of_week")


WEEKDAY_ORDER_VALUE_SQL = with_ctes(LINES_CTE) + f"""
SELECT day_of_week, is_weekend, total_orders, total_revenue,
       {rounded('total_revenue', 'total_orders')} AS avg_order_value
FROM (SELECT strftime(day, '%A') AS day_of_week, isodow(day) >= 6 AS is_weekend,
             count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue
      FROM lines GROUP BY 1, 2)
ORDER BY total_revenue DESC"""


class NoSalesLines(ValueError):
    """Raised by the chart series when there is nothing to chart."""


def quarterly_series(fact: DataFrame, check_empty: bool = True) -> DataFrame:
    """The revenue chart's series: quarters with a '2017-Q3' style period label.

    Stops with :class:`NoSalesLines` when the fact has no rows.
    """
    if check_empty and fact.isEmpty():
        raise NoSalesLines("no sales lines: there is no quarterly series to chart")
    return rollup_quarter(fact).select(
        "year",
        "quarter",
        F.concat_ws("-", F.col("year").cast("string"), "quarter").alias("period"),
        "total_revenue",
        "total_orders",
    ).orderBy("year", "quarter")


QUARTERLY_SERIES_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter,
       CAST(year(day) AS VARCHAR) || '-Q' || quarter(day) AS period,
       sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM lines GROUP BY 1, 2, 3 ORDER BY 1, 2"""


def _top(df: DataFrame, k: int, metric: str, others: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties broken by ``others`` ascending, nulls last."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others]).limit(k)


def customers_by_state(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most buyer records (every row counted)."""
    counts = customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("customer_count"))
    return _top(counts, k, "customer_count", ["customer_state"])


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(*) AS customer_count FROM shoppers
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""


def sellers_by_city(sellers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (city, state) pairs with the most sellers, spelled exactly as written."""
    counts = sellers.groupBy("seller_city", "seller_state").agg(F.count(F.lit(1)).alias("seller_count"))
    return _top(counts, k, "seller_count", ["seller_city", "seller_state"])


SELLERS_BY_CITY_SQL = """
SELECT seller_city, seller_state, count(*) AS seller_count FROM merchants
GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 5"""


def category_listing(translation: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` category translations in key order."""
    return translation.select("product_category_name", "product_category_name_english").orderBy(
        "product_category_name"
    ).limit(n)
