"""Where revenue comes from and when it arrives: product classes, unusual days, instalments due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.running import running_totals
from .sqlref import LINES_CTE, with_ctes

MONEY = "decimal(20,2)"
#: Days whose mean and spread say what is normal, and how many deviations from it are not.
NORMAL_DAYS, UNUSUAL = 28, 3

PRODUCT_CLASSES_SQL = with_ctes(LINES_CTE, """
sold AS (SELECT product_id, sum(revenue) AS revenue FROM lines GROUP BY 1 HAVING sum(revenue) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))""") + """
SELECT product_id, revenue, revenue_rank, cumulative_revenue,
    CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A' WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM ranked"""

REVENUE_ALERTS_SQL = with_ctes(LINES_CTE, """
days AS (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM lines),
series AS (SELECT d.day, coalesce(sum(revenue), 0) AS revenue FROM days d LEFT JOIN lines l ON l.day = d.day GROUP BY 1),
spread AS (SELECT *, count(*) OVER w AS n, avg(revenue) OVER w AS mean, stddev_samp(revenue) OVER w AS s
    FROM series WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))""") + """
SELECT day, revenue, mean, (revenue - mean) / s, CASE WHEN revenue < mean THEN 'drop' ELSE 'rise' END
FROM spread WHERE n = 28 AND s > 0 AND abs((revenue - mean) / s) > 3"""

RECEIVABLES_SQL = """
WITH paid AS (SELECT DISTINCT * FROM order_payments),
placed AS (SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS month FROM shop_orders GROUP BY 1 HAVING month IS NOT NULL),
split AS (SELECT *, greatest(coalesce(payment_installments, 1), 1) AS n, (payment_value * 100)::BIGINT AS cents FROM paid JOIN placed USING (order_id)),
due AS (SELECT *, unnest(generate_series(1, n)) AS k FROM split)
SELECT strftime(month + to_months((k - 1)::INT), '%Y%m'), payment_type, count(*), sum(CASE WHEN k < n THEN cents // n ELSE cents - (n - 1) * (cents // n) END)::DECIMAL(20,2) / 100
FROM due GROUP BY 1, 2"""


def product_classes(lines: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Products by revenue with rank, running total and class.

    A product is in class A while those that sell better bring less than ``a`` percent of all
    revenue, in B below ``b`` percent, else in C.  Ranks and totals are summed up over ranges
    of the order, so no task sees all products.
    """
    sold = lines.groupBy("product_id").agg(F.sum("revenue").cast(MONEY).alias("revenue")).where("revenue IS NOT NULL")
    ranked = running_totals(sold, [F.desc("revenue"), F.asc("product_id")], "revenue", "revenue_rank", "cumulative_revenue")
    total = F.broadcast(ranked.agg(F.sum("revenue").alias("total")))  # one row
    better = F.col("cumulative_revenue") - F.col("revenue")
    abc = F.when(better * 100 < F.col("total") * a, "A").when(better * 100 < F.col("total") * b, "B").otherwise("C")
    return ranked.join(total).select("product_id", "revenue", "revenue_rank", F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"), abc.alias("abc_class"))


def revenue_alerts(lines: DataFrame) -> DataFrame:
    """Days whose revenue lies far from that of the four weeks before; days without sales count as 0."""
    daily = lines.groupBy("day").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    every = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    series = every.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"))
    before = Window.orderBy("day").rowsBetween(-NORMAL_DAYS, -1)  # a row per calendar day
    spread = series.select("day", "revenue", F.count("*").over(before).alias("n"), F.avg("revenue").over(before).cast("double").alias("mean"), F.stddev_samp("revenue").over(before).alias("s"))
    deviation = (F.col("revenue") - F.col("mean")) / F.col("s")
    unusual = spread.where((F.col("n") == NORMAL_DAYS) & (F.col("s") > 0)).withColumn("deviation", deviation).where(F.abs("deviation") > UNUSUAL)
    return unusual.select(F.col("day").alias("full_date"), F.col("revenue").alias("daily_revenue"), F.col("mean").alias("expected_revenue"), "deviation", F.when(F.col("deviation") < 0, "drop").otherwise("rise").alias("direction"))


def receivables(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Instalments and amounts that fall due per month and payment type; exact repeats of a payment count once.

    All instalments but the last are cut to whole cents, and the last takes the rest.  Payments
    are summed up by month, type and plan before they are spread over months.
    """
    month = orders.groupBy("order_id").agg(F.trunc(F.min("order_purchase_timestamp"), "month").alias("month")).where("month IS NOT NULL")
    n = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("n")
    paid = payments.repartition("order_id").distinct().join(month, "order_id").select("month", "payment_type", n, (F.col("payment_value") * 100).cast("long").alias("cents"))
    plans = paid.groupBy("month", "payment_type", "n").agg(F.count("*").alias("payments"), F.sum(F.expr("cents div n")).alias("each"), F.sum("cents").alias("cents"))
    due = plans.withColumn("k", F.explode(F.sequence(F.lit(1), "n")))
    amount = F.when(F.col("k") < F.col("n"), F.col("each")).otherwise(F.col("cents") - (F.col("n") - 1) * F.col("each"))
    months = F.date_format(F.add_months("month", F.col("k") - 1), "yyyyMM").alias("due_month")
    return due.groupBy(months, "payment_type").agg(F.sum("payments").alias("instalments"), (F.sum(amount).cast("decimal(20,0)") / 100).cast(MONEY).alias("amount_due"))
