"""How sellers and deliveries do in the eyes of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from .reviews import current_reviews
from .sqlref import LINES_CTE, with_ctes

MONEY = "decimal(20,2)"

_REVIEWS_CTE = """reviews AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answered_at DESC,
    order_id, review_score, review_comment NULLS FIRST, review_created_at) AS k FROM order_reviews) WHERE k = 1)"""

SELLER_SCORECARD_SQL = with_ctes(LINES_CTE, _REVIEWS_CTE, """
sales AS (SELECT seller_id, strftime(day, '%Y%m') AS month, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late, count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled
    FROM lines GROUP BY 1, 2),
seen AS (SELECT seller_id, month, count(*) AS reviews, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, strftime(day, '%Y%m') AS month, order_id FROM lines) JOIN reviews USING (order_id) GROUP BY 1, 2)""") + """
SELECT seller_id, month, lines, orders, revenue, late, canceled, coalesce(reviews, 0), score FROM sales LEFT JOIN seen USING (seller_id, month)"""

SCORE_BY_DELAY_SQL = with_ctes(_REVIEWS_CTE, """
late AS (SELECT order_id, min(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE) AS days FROM shop_orders GROUP BY 1 HAVING days IS NOT NULL)""") + """
SELECT days, count(*), avg(review_score) FROM reviews JOIN late USING (order_id) GROUP BY 1"""


def seller_scorecard(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, late hand-overs, cancelled orders and reviews per seller and month of purchase.

    Lines are summed per seller, month and order first: orders are then counted as rows, a
    review counts once for each seller of its order, and a large seller is spread by order.
    """
    late = F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))
    sold = lines.groupBy("seller_id", cal.yyyymm("day").alias("yyyymm"), "order_id").agg(
        F.count("*").alias("lines"), F.sum("revenue").alias("revenue"), late.alias("late"), F.max((F.col("order_status") == "canceled").cast("int")).alias("canceled")
    )
    scores = current_reviews(reviews).groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    return sold.join(scores, "order_id", "left").groupBy("seller_id", "yyyymm").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("late").alias("late_lines"),
        F.sum("canceled").alias("canceled_orders"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        (F.sum("score") / F.sum("reviews")).alias("avg_score"),
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number and mean score of reviews by how many days after the promised day the order arrived.

    Negative days are early.  Where exports of an order differ, the smallest delay counts.
    """
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    late = orders.groupBy("order_id").agg(F.min(days).alias("days_late")).where("days_late IS NOT NULL")
    return current_reviews(reviews).join(late, "order_id").groupBy("days_late").agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score"))
