"""Addresses of persons over time, and one clean name for every spelling of a city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")

ADDRESS_HISTORY_SQL = """
WITH dim AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS FIRST,
        customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS k FROM shoppers) WHERE k = 1
),
shown AS (
    SELECT customer_unique_id, order_purchase_timestamp::DATE AS day, customer_zip_code_prefix AS z, customer_city AS c, customer_state AS s,
        row_number() OVER (PARTITION BY customer_unique_id, order_purchase_timestamp::DATE ORDER BY z NULLS FIRST, c NULLS FIRST, s NULLS FIRST) AS k
    FROM shop_orders JOIN dim USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
),
steps AS (
    SELECT *, lag(day) OVER w IS NULL OR lag(z) OVER w IS DISTINCT FROM z OR lag(c) OVER w IS DISTINCT FROM c OR lag(s) OVER w IS DISTINCT FROM s AS fresh
    FROM shown WHERE k = 1 WINDOW w AS (PARTITION BY customer_unique_id ORDER BY day)
)
SELECT customer_unique_id, row_number() OVER w AS version, z, c, s, day AS valid_from, lead(day) OVER w - 1 AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM steps WHERE fresh WINDOW w AS (PARTITION BY customer_unique_id ORDER BY day)
"""


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Versions of each person's address with the days from and to which they hold.

    ``customers`` is the customer dimension.  Orders show where a person lived on a day; a run
    of days with equal addresses is one version.  Days are summed up before anything is
    ordered, so a person has one row per day at most, however much they buy.
    """
    seen = orders.where("order_purchase_timestamp IS NOT NULL").select(F.col("customer_id").alias("customer_key"), F.to_date("order_purchase_timestamp").alias("day"))
    days = seen.join(customers, "customer_key").groupBy("customer_unique_id", "day").agg(F.min(F.struct(*ADDRESS)).alias("address"))
    in_time = Window.partitionBy("customer_unique_id").orderBy("day")
    # Parts are compared one by one, as null equals null here.
    same = [F.col(f"address.{c}").eqNullSafe(F.lag(f"address.{c}").over(in_time)) for c in ADDRESS]
    fresh = F.row_number().over(in_time) == 1
    for part in same:
        fresh = fresh | ~part
    versions = days.withColumn("fresh", fresh).where("fresh")
    ends = F.date_sub(F.lead("day").over(in_time), 1)
    return versions.select(
        "customer_unique_id", F.row_number().over(in_time).alias("version"), "address.*",
        F.col("day").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"),
    )


@F.pandas_udf(StringType())
def plain_letters(text: pd.Series) -> pd.Series:
    """Lower-case text without accents, with single blanks between words."""

    def plain(value: str | None) -> str | None:
        if value is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", value) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return text.map(plain)


def city_directory(shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every spelling of a city per state, with its clean name and how many buyers and sellers use it.

    Spark has no function for Unicode decomposition, so names are cleaned in Python, once per
    distinct spelling.  A state written after the city is taken off.
    """
    def spelled(table: DataFrame, of: str, buyer: int) -> DataFrame:
        return table.select(F.col(f"{of}_city").alias("city"), F.col(f"{of}_state").alias("state"), F.lit(buyer).alias("buyer"))

    rows = spelled(shoppers, "customer", 1).unionByName(spelled(merchants, "seller", 0)).where("city IS NOT NULL")
    used = rows.groupBy("city", "state").agg(F.sum("buyer").alias("buyer_rows"), F.sum(1 - F.col("buyer")).alias("seller_rows"))
    name, state = F.col("plain"), F.lower("state")
    with_state = F.endswith(name, F.concat(F.lit(" / "), state)) | F.endswith(name, F.concat(F.lit(" - "), state))
    clean = F.when(with_state, F.left(name, F.char_length(name) - F.char_length(state) - 3)).otherwise(name)
    return used.withColumn("plain", plain_letters("city")).select("city", "state", clean.alias("clean_city"), "buyer_rows", "seller_rows")
