"""Sales analytics over the order lines: hierarchies and cubes, time series, order-value
distributions and sketches.

Inputs are the wide sales lines of :func:`mercato.plans.star.sales_lines` and the
dimensions.  Distinct-order counts over several grouping levels are computed on lines
pre-aggregated to one row per (group, order), so the roll-up's row expansion runs on
orders rather than lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import growth_percent, percent
from ..operators.joins import hot_key_join
from ..operators.quantiles import exact_quantiles
from .sqlref import DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE, LINES_CTE, rounded, with_ctes

AS_OF = dt.date(2018, 5, 1)


def _money_sum(c):
    return F.sum(c).cast("decimal(20,2)")


# Hierarchies and cubes -----------------------------------------------------------------

_LEVELS = {0: "day", 1: "month", 3: "quarter", 7: "year", 15: "total"}


def rollup_hierarchy(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines at day, month, quarter, year and total level."""
    d = F.col("day")
    per_order = lines.groupBy(
        F.year(d).cast("int").alias("year"),
        cal.quarter_label(d).alias("quarter"),
        F.month(d).cast("int").alias("month"),
        d.alias("full_date"),
        "order_id",
    ).agg(F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    rolled = per_order.rollup("year", "quarter", "month", "full_date").agg(
        F.grouping_id().alias("_gid"),
        _money_sum("_rev").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("_lines").cast("long").alias("lines"),
    )
    level = F.create_map(*[x for k, v in _LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    return rolled.select(level.alias("level"), "year", "quarter", "month", "full_date", "revenue", "orders", "lines")


ROLLUP_HIERARCHY_SQL = with_ctes(LINES_CTE) + """
SELECT CASE grouping(year(day), quarter(day), month(day), day)
         WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total' END AS level,
       CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter, CAST(month(day) AS INT) AS month,
       day AS full_date, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM lines GROUP BY ROLLUP (year(day), quarter(day), month(day), day)"""


def _with_category(lines: DataFrame, products: DataFrame, hot_products: DataFrame | None, col: str = "category_name"):
    """Lines joined to their product's category; a bestselling product is spread over many tasks."""
    names = products.select(F.col("product_key").alias("product_id"), col)
    return hot_key_join(lines, names, "product_id", "inner", hot_products, spread_by=["order_id"])


def category_state_cube(
    lines: DataFrame, customers: DataFrame, products: DataFrame, hot_products: DataFrame | None = None
) -> DataFrame:
    """Revenue, lines and distinct orders by category and buyer state with all subtotals."""
    joined = _with_category(lines, products, hot_products).join(
        customers.select(F.col("customer_key").alias("customer_id"), "customer_state"), "customer_id"
    )
    per_order = joined.groupBy("category_name", "customer_state", "order_id").agg(
        F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    cubed = per_order.cube("category_name", "customer_state").agg(
        F.grouping("category_name").alias("_gc"),
        F.grouping("customer_state").alias("_gs"),
        _money_sum("_rev").alias("revenue"),
        F.sum("_lines").cast("long").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )
    return cubed.select(
        (F.col("_gc") == 0).alias("by_category"),
        (F.col("_gs") == 0).alias("by_state"),
        "category_name",
        "customer_state",
        "revenue",
        "lines",
        "orders",
    )


CATEGORY_STATE_CUBE_SQL = with_ctes(LINES_CTE, DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE) + """
SELECT grouping(p.category_name) = 0 AS by_category, grouping(c.customer_state) = 0 AS by_state,
       p.category_name, c.customer_state, sum(l.revenue) AS revenue, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders
FROM lines l JOIN dim_product p ON l.product_id = p.product_key
JOIN dim_customer c ON l.customer_id = c.customer_key
GROUP BY CUBE (p.category_name, c.customer_state)"""


def monthly_category_revenue(lines: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Revenue, units and orders per month and category, with the category's share of the month."""
    joined = _with_category(lines, products, hot_products)
    per = joined.groupBy(cal.yyyymm("day").alias("yyyymm"), "category_name").agg(
        _money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    # The month's total is a window over one month's categories: a bounded group.
    month_total = F.sum("revenue").over(Window.partitionBy("yyyymm"))
    return per.withColumn("share_percent", percent("revenue", month_total).cast("double"))


MONTHLY_CATEGORY_REVENUE_SQL = with_ctes(
    LINES_CTE,
    DIM_PRODUCT_CTE,
    """m AS (SELECT strftime(l.day, '%Y%m') AS yyyymm, p.category_name, sum(l.revenue) AS revenue,
       count(*) AS units, count(DISTINCT l.order_id) AS orders
  FROM lines l JOIN dim_product p ON l.product_id = p.product_key GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY yyyymm) AS month_revenue FROM m)""",
) + f"""
SELECT yyyymm, category_name, revenue, units, orders,
       {rounded('revenue', 'month_revenue', 100)} AS share_percent FROM t"""


# Time series ---------------------------------------------------------------------------


def daily_revenue_moving_average(lines: DataFrame, days: int = 7) -> DataFrame:
    """Gap-free daily revenue from the first to the last day with lines, with a trailing
    ``days``-day total and average (days before the first count as 0)."""
    daily = lines.groupBy(F.col("day").alias("full_date")).agg(F.sum("revenue").alias("_rev"))
    span = daily.agg(F.min("full_date").alias("_a"), F.max("full_date").alias("_b"))
    calendar = span.select(F.explode(F.sequence("_a", "_b")).alias("full_date"))
    series = calendar.join(daily, "full_date", "left").select(
        "full_date", F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(20,2)").alias("daily_revenue")
    )
    # One row per calendar day: the window runs over the (small) calendar, not the lines.
    trailing = Window.orderBy("full_date").rowsBetween(-(days - 1), 0)
    total = F.sum("daily_revenue").over(trailing).cast("decimal(20,2)")
    return series.select(
        "full_date", "daily_revenue", total.alias("revenue_7d"), (total.cast("double") / days).alias("avg_7d")
    ).orderBy("full_date")


DAILY_REVENUE_MOVING_AVERAGE_SQL = with_ctes(
    LINES_CTE,
    """d AS (SELECT day, sum(revenue) AS rev FROM lines GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS full_date),
g AS (SELECT s.full_date, coalesce(d.rev, 0) AS daily_revenue FROM s LEFT JOIN d ON s.full_date = d.day)""",
) + """
SELECT full_date, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d,
       CAST(sum(daily_revenue) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM g ORDER BY full_date"""


def _month_start(d: dt.date, back: int) -> dt.date:
    m = d.year * 12 + d.month - 1 - back
    return dt.date(m // 12, m % 12 + 1, 1)


def _month_days(first: dt.date) -> int:
    nxt = _month_start(first, -1)
    return (nxt - first).days


def month_to_date_periods(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """The month-to-date period and the same days of the previous month and year."""
    d = as_of.day
    this = (_month_start(as_of, 0), as_of)
    pm = _month_start(as_of, 1)
    prev_month = (pm, pm + dt.timedelta(days=min(d, _month_days(pm)) - 1))
    py = _month_start(as_of, 12)
    prev_year = (py, py + dt.timedelta(days=min(d, _month_days(py)) - 1))
    return {"this": this, "prev_month": prev_month, "prev_year": prev_year}


def month_to_date_comparison(lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-to-date revenue and orders against the same days of the previous month and year."""
    p = month_to_date_periods(as_of)

    def inside(name):
        a, b = p[name]
        return F.col("day").between(F.lit(a), F.lit(b))

    lo = min(a for a, _ in p.values())
    rows = lines.where(F.col("day").between(F.lit(lo), F.lit(as_of)))
    zero = F.lit(0).cast("decimal(20,2)")
    sums = rows.agg(
        F.coalesce(F.sum(F.when(inside("this"), F.col("revenue"))), zero).cast("decimal(20,2)").alias("mtd_revenue"),
        F.countDistinct(F.when(inside("this"), F.col("order_id"))).alias("mtd_orders"),
        F.coalesce(F.sum(F.when(inside("prev_month"), F.col("revenue"))), zero).cast("decimal(20,2)").alias("prev_month_revenue"),
        F.coalesce(F.sum(F.when(inside("prev_year"), F.col("revenue"))), zero).cast("decimal(20,2)").alias("prev_year_revenue"),
    )
    return sums.withColumns(
        {
            "vs_prev_month_pct": growth_percent("mtd_revenue", "prev_month_revenue").cast("double"),
            "vs_prev_year_pct": growth_percent("mtd_revenue", "prev_year_revenue").cast("double"),
        }
    )


def month_to_date_comparison_sql(as_of: dt.date = AS_OF) -> str:
    p = month_to_date_periods(as_of)

    def between(name):
        a, b = p[name]
        return f"day BETWEEN DATE '{a}' AND DATE '{b}'"

    return with_ctes(
        LINES_CTE,
        f"""s AS (SELECT coalesce(sum(revenue) FILTER (WHERE {between('this')}), 0) AS mtd_revenue,
       count(DISTINCT order_id) FILTER (WHERE {between('this')}) AS mtd_orders,
       coalesce(sum(revenue) FILTER (WHERE {between('prev_month')}), 0) AS prev_month_revenue,
       coalesce(sum(revenue) FILTER (WHERE {between('prev_year')}), 0) AS prev_year_revenue FROM lines)""",
    ) + f"""
SELECT *, {rounded('mtd_revenue - prev_month_revenue', 'prev_month_revenue', 100)} AS vs_prev_month_pct,
       {rounded('mtd_revenue - prev_year_revenue', 'prev_year_revenue', 100)} AS vs_prev_year_pct FROM s"""


def weekday_hour_heatmap(lines: DataFrame) -> DataFrame:
    """Distinct orders, lines and revenue by weekday and hour of purchase."""
    return lines.groupBy(
        cal.weekday_name("day").alias("day_of_week"), F.hour("order_purchase_timestamp").cast("int").alias("hour")
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _money_sum("revenue").alias("revenue"),
    )


WEEKDAY_HOUR_HEATMAP_SQL = with_ctes(LINES_CTE) + """
SELECT strftime(day, '%A') AS day_of_week, CAST(hour(ts) AS INT) AS hour,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(revenue) AS revenue
FROM lines GROUP BY 1, 2"""


# Order values ---------------------------------------------------------------------------


def order_values_by_quarter(lines: DataFrame) -> DataFrame:
    """Each order's value within each quarter of its lines' days (null values left out)."""
    return (
        lines.groupBy(
            F.year("day").cast("int").alias("year"), cal.quarter_label("day").alias("quarter"), "order_id"
        )
        .agg(_money_sum("revenue").alias("value"))
        .where(F.col("value").isNotNull())
    )


def order_value_percentiles(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile and maximum of order value per quarter."""
    q = exact_quantiles(
        order_values_by_quarter(lines), ["year", "quarter"], "value", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )
    return q.select(
        "year",
        "quarter",
        F.col("n").alias("orders"),
        F.col("p50").cast("decimal(20,2)").alias("p50"),
        F.col("p90").cast("decimal(20,2)").alias("p90"),
        F.col("p99").cast("decimal(20,2)").alias("p99"),
        F.col("max").cast("decimal(20,2)").alias("max_value"),
    ).orderBy("year", "quarter")


ORDER_VALUE_PERCENTILES_SQL = with_ctes(
    LINES_CTE,
    """v AS (SELECT CAST(year(day) AS INT) AS year, 'Q' || quarter(day) AS quarter, order_id,
       sum(revenue) AS value FROM lines GROUP BY 1, 2, 3 HAVING sum(revenue) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY value) AS rn,
       count(*) OVER (PARTITION BY year, quarter) AS n FROM v)""",
) + """
SELECT year, quarter, max(n) AS orders,
       min(value) FILTER (WHERE rn >= greatest(1, ceil(n * 0.5))) AS p50,
       min(value) FILTER (WHERE rn >= greatest(1, ceil(n * 0.9))) AS p90,
       min(value) FILTER (WHERE rn >= greatest(1, ceil(n * 0.99))) AS p99,
       max(value) AS max_value
FROM r GROUP BY 1, 2 ORDER BY 1, 2"""


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... lines, with their revenue."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("revenue").alias("_rev"))
    return (
        per_order.groupBy("line_count")
        .agg(F.count(F.lit(1)).alias("orders"), _money_sum("_rev").alias("revenue"))
        .orderBy("line_count")
    )


BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(
    LINES_CTE, "o AS (SELECT order_id, count(*) AS line_count, sum(revenue) AS rev FROM lines GROUP BY 1)"
) + "SELECT line_count, count(*) AS orders, sum(rev) AS revenue FROM o GROUP BY 1 ORDER BY 1"


# Sketches and samples --------------------------------------------------------------------


def approx_distinct_buyers_by_month(lines: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per purchase month (HyperLogLog++, ``rsd`` relative error)."""
    joined = lines.join(
        customers.select(F.col("customer_key").alias("customer_id"), "customer_unique_id"), "customer_id"
    )
    return joined.groupBy(cal.yyyymm("day").alias("yyyymm")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate")
    )


def order_values(lines: DataFrame) -> DataFrame:
    """Each order's value over all its lines (null values left out)."""
    return lines.groupBy("order_id").agg(_money_sum("revenue").alias("value")).where(F.col("value").isNotNull())


def approx_order_value_quantiles(lines: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order value (rank error about ``1/accuracy``)."""
    q = order_values(lines).agg(F.percentile_approx(F.col("value").cast("double"), list(probs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("v").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("value").cast("double"))


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all lines, with their line counts.

    Counting per product is a partial aggregate, so the heavy hitters are found from
    per-partition counts in one pass; the estimate is exact.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    # The total as a scalar subquery over the per-product counts, whose exchange Spark reuses.
    total = counts.select(F.sum("_c")).scalar()
    return counts.where(F.col("_c") >= total * F.lit(min_share)).select(
        "product_id", F.col("_c").cast("double").alias("lines_estimate")
    )


def stratified_order_sample(
    lines: DataFrame, customers: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A Bernoulli sample of orders, drawn independently per order, stratified by buyer state.

    The draw is a hash of the order id and ``seed``, so a rerun or a retried task draws
    the same orders, and every state is sampled at the same rate.
    """
    orders = (
        lines.join(customers.select(F.col("customer_key").alias("customer_id"), "customer_state"), "customer_id")
        .groupBy("order_id")
        .agg(F.min("customer_state").alias("customer_state"))  # an order exported for two buyers counts once
    )
    u = F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return orders.where(u < fraction)


# Upper edges of the price bands, in the shop's currency; the last band is open.
PRICE_BAND_EDGES = (50, 100, 200, 500)


def price_band(price, edges=PRICE_BAND_EDGES):
    """The band label of a unit price: '0-50', '50-100', ..., '500+'."""
    p = F.col(price) if isinstance(price, str) else price
    labels = [f"{lo}-{hi}" for lo, hi in zip((0, *edges[:-1]), edges)]
    expr = F.when(p.isNull(), F.lit(None).cast("string"))
    for hi, label in zip(edges, labels):
        expr = expr.when(p < hi, F.lit(label))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def price_band_mix(lines: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Lines and revenue per product category and unit-price band, with the band's
    share of the category's revenue."""
    joined = _with_category(lines, products, hot_products)
    per = joined.groupBy("category_name", price_band("price").alias("price_band")).agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("revenue").alias("revenue")
    )
    # The category's total is a window over that category's bands: a bounded group.
    category_total = F.sum("revenue").over(Window.partitionBy("category_name"))
    return per.withColumn("share_percent", percent("revenue", category_total).cast("double"))


def _price_band_sql() -> str:
    cases = " ".join(
        f"WHEN l.price < {hi} THEN '{lo}-{hi}'" for lo, hi in zip((0, *PRICE_BAND_EDGES[:-1]), PRICE_BAND_EDGES)
    )
    return with_ctes(
        LINES_CTE,
        DIM_PRODUCT_CTE,
        f"""m AS (SELECT p.category_name,
       CASE WHEN l.price IS NULL THEN NULL {cases} ELSE '{PRICE_BAND_EDGES[-1]}+' END AS price_band,
       count(*) AS lines, sum(l.revenue) AS revenue
  FROM lines l JOIN dim_product p ON l.product_id = p.product_key GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY category_name) AS category_revenue FROM m)""",
    ) + f"""
SELECT category_name, price_band, lines, revenue, {rounded('revenue', 'category_revenue', 100)} AS share_percent FROM t"""


PRICE_BAND_MIX_SQL = _price_band_sql()
