"""Removal of personal data of buyers who have been inactive for long; sales figures stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .orders import EVENTS

PERSON = "customer_unique_id"
PERSONAL = (PERSON, "customer_zip_code_prefix", "customer_city")

ERASED_BUYERS_SQL = """
WITH persons AS (SELECT customer_unique_id AS person FROM shoppers JOIN shop_orders USING (customer_id) GROUP BY 1
    HAVING max(greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)) < TIMESTAMP '2017-05-01')
SELECT customer_id, CASE WHEN person IS NULL THEN customer_unique_id END, CASE WHEN person IS NULL THEN customer_zip_code_prefix END,
    CASE WHEN person IS NULL THEN customer_city END, customer_state
FROM shoppers LEFT JOIN persons ON person = customer_unique_id"""


def inactive_persons(shoppers: DataFrame, orders: DataFrame, before: str) -> DataFrame:
    """Persons whose last event in any order, over all their buyer records, was before a time.

    Persons without any event are not among them.
    """
    latest = orders.select("customer_id", F.greatest(*EVENTS).alias("at")).where("at IS NOT NULL")
    records = shoppers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON).distinct()
    return records.join(latest, "customer_id").groupBy(PERSON).agg(F.max("at").alias("at")).where(F.col("at") < F.lit(before).cast("timestamp_ntz")).select(PERSON)


def _cleared(table: DataFrame, keys: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Set columns to null in the rows whose key is among ``keys``, which are unique."""
    found = keys.select(F.col(key).alias("_key"), F.lit(True).alias("_found"))
    joined = table.join(found, F.col(key) == F.col("_key"), "left")
    return joined.select(*[F.when(F.col("_found").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])


def erase_buyers(shoppers: DataFrame, persons: DataFrame) -> DataFrame:
    """Buyer records, or the customer dimension, without the personal data of ``persons``; no row is lost."""
    return _cleared(shoppers, persons, PERSON, PERSONAL)


def erased_orders(shoppers: DataFrame, orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Ids of all orders of ``persons``."""
    return orders.join(shoppers.join(persons, PERSON, "left_semi"), "customer_id", "left_semi").select("order_id").distinct()


def erase_comments(reviews: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Reviews without the comments on the given orders; scores and dates stay."""
    return _cleared(reviews, order_ids, "order_id", ("review_comment",))
