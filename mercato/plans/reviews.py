"""Reviews: the current version of each, and the fact table of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.dedup import latest_row_per_key

REVIEW_FACT_SQL = """
SELECT review_id, order_id, strftime(review_created_at, '%Y%m%d')::INT, review_score, nullif(review_comment, '')
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answered_at DESC, order_id, review_score, nullif(review_comment, '') NULLS FIRST, review_created_at) AS k
    FROM order_reviews) WHERE k = 1"""


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review: the one answered last."""
    return latest_row_per_key(reviews, "review_id", ["review_answered_at"])


def review_fact(reviews: DataFrame) -> DataFrame:
    """The fact of reviews, one row each, by the day the survey was sent."""
    day = cal.date_key(F.to_date("review_created_at")).alias("date_key")
    return current_reviews(reviews).select("review_id", "order_id", day, "review_score", "review_comment")
