"""Current state of orders: one row per order, and the stored fact brought up to date with it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.dedup import latest_row_per_key
from ..session import scratch_path
from ..sources.parquet import read_if_present
from .star import FACT_PARTITION

EVENTS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")

ORDER_SNAPSHOT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM order_payments),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions, row_number() OVER (
        PARTITION BY order_id
        ORDER BY greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) DESC NULLS LAST,
            customer_id NULLS FIRST, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
            order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST
    ) AS k
    FROM o
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, versions,
    coalesce((SELECT count(*) FROM i WHERE i.order_id = r.order_id), 0) AS lines,
    coalesce((SELECT sum(price + coalesce(freight_value, 0)) FROM i WHERE i.order_id = r.order_id), 0) AS order_value,
    coalesce((SELECT sum(payment_value) FROM p WHERE p.order_id = r.order_id), 0) AS paid_value
FROM ranked r WHERE k = 1
"""


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order: the one with the latest event."""
    return latest_row_per_key(orders, "order_id", EVENTS)


def order_snapshot(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Current status and milestones of each order, with its lines, value and payments.

    Exact repeats count once.  All three tables are dealt by order once; dropping repeats,
    summing and joining then need no further shuffle.
    """
    orders, items, payments = (t.repartition("order_id").distinct() for t in (orders, items, payments))
    money = "decimal(20,2)"
    value = F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).cast(money)
    sold = items.groupBy("order_id").agg(F.count("*").alias("lines"), value.alias("order_value"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(money).alias("paid_value"))
    versions = orders.groupBy("order_id").agg(F.count("*").alias("versions"))
    joined = current_orders(orders).join(versions, "order_id").join(sold, "order_id", "left").join(paid, "order_id", "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(0).cast(t)) for c, t in (("lines", "long"), ("order_value", money), ("paid_value", money))})


class FactUpdates:
    """Updates of a stored, month-partitioned fact that can stop at any point.

    An update first stores the new content of the months that it changes, then replaces
    those months.  ``log`` is a folder that says how far each update came: one that was
    stored but not finished is finished by the next run, so no month is ever lost.
    """

    def __init__(self, spark: SparkSession, fact: str, log: str):
        self.spark, self.fact, self.log = spark, fact, log

    def _record(self, update: str, months: str, step: str) -> None:
        self.spark.createDataFrame([(update, months, step)], "update string, months string, step string").write.mode("append").parquet(self.log)

    def _replace(self, update: str, months: str) -> None:
        new = self.spark.read.parquet(months)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FACT_PARTITION).parquet(self.fact)
        self._record(update, months, "finished")

    def finish(self) -> int:
        """Finish the updates that were stored but perhaps not put in place; returns their number."""
        log = read_if_present(self.spark, self.log)
        if log is None:
            return 0
        open_ones = log.groupBy("update", "months").agg(F.max(F.col("step") == "finished").alias("done")).where("NOT done").orderBy("update").collect()
        for r in open_ones:
            self._replace(r.update, r.months)
        return len(open_ones)

    def apply(self, orders: DataFrame) -> list[int]:
        """Give every stored line its order's current status and delivery day; returns the months rewritten.

        Lines of orders that ``orders`` doesn't hold stay as they are.  Months without a
        change are not written, so a repeated run writes nothing.
        """
        self.finish()
        current = scratch_path(self.spark, "current-orders")
        delivered = cal.date_key(F.to_date("order_delivered_customer_date")).cast("int")
        current_orders(orders).select("order_id", F.struct(F.col("order_status").alias("status"), delivered.alias("day")).alias("now")).write.parquet(current)
        stored = self.spark.read.parquet(self.fact)
        matched = stored.join(self.spark.read.parquet(current), "order_id", "left")
        stale = F.col("now").isNotNull() & ~(F.col("order_status").eqNullSafe(F.col("now.status")) & F.col("delivered_date_key").eqNullSafe(F.col("now.day")))
        months = sorted(r[0] for r in matched.where(stale).select(FACT_PARTITION).distinct().collect())  # one value per month
        if months:
            new = {c: F.when(F.col("now").isNotNull(), F.col(f"now.{n}")).otherwise(F.col(c)) for c, n in (("order_status", "status"), ("delivered_date_key", "day"))}
            path, update = scratch_path(self.spark, "updated-months"), uuid.uuid4().hex
            touched = matched.where(F.col(FACT_PARTITION).isin(months)).withColumns(new).select(*stored.columns)
            touched.repartitionByRange("date_key", "order_id").sortWithinPartitions("date_key").write.parquet(path)
            self._record(update, path, "stored")
            self._replace(update, path)
        return months
