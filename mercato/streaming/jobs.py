"""Streaming jobs: fact append, daily revenue and hot categories with late data, status
counts, de-duplication and late-row quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans import star
from ..schemas import ORDER_ITEMS, SHOP_ORDERS
from ..sources.parquet import read_if_present


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_present(spark, path) is not None


# Fact append: stream-static join into the exactly-once file sink --------------------------


def start_fact_append(
    items: DataFrame, orders: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the fact rows of streamed order lines, joined to the (static) order table.

    The file sink records each committed micro-batch in its log under ``target``, and
    the checkpoint records the source offsets, so a restart neither loses nor repeats
    lines.
    """
    fact = star.fact_columns(star.sales_lines(orders, items))
    writer = fact.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(target)


# Daily line aggregates from two streams, late data included ------------------------------

_KIND = "kind"
LEDGER_SCHEMA = T.StructType(
    [T.StructField(_KIND, T.StringType())]
    + list(SHOP_ORDERS.fields)
    + [f for f in ORDER_ITEMS.fields if f.name != "order_id"]
)


def tagged_union(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and lines as one stream with a ``kind`` column and the union of their columns."""

    def pad(df: DataFrame, kind: str) -> DataFrame:
        cols = [F.lit(kind).alias(_KIND)]
        for f in LEDGER_SCHEMA.fields[1:]:
            cols.append(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return pad(orders, "order").unionByName(pad(items, "item"))


class DailyLineLedger:
    """Keeps per-day aggregates of sales lines current while orders and lines stream in.

    Each micro-batch lands its rows under ``base/landing/<kind>/batch=<id>`` and joins
    only what is new: its order rows with all lines landed so far, and the orders
    landed before it with its new lines.  The new sales lines are appended under
    ``base/lines/batch=<id>``, range-partitioned and sorted by day, so each file covers
    a narrow range of days.  The days they touch are then recomputed from the stored
    lines of those days (the day filter skips row groups by their statistics), and the
    recomputed rows are written as the batch's snapshot ``base/<view>/batch=<id>``.  The
    current value of a day is its rows in the latest snapshot that touched it.  Late
    rows simply touch an older day.  A replayed batch rewrites its own folders, so
    results stay exact across restarts.

    ``views`` maps an output name to a function from the lines of the touched days to
    a DataFrame with a ``full_date`` column.
    """

    def __init__(self, spark: SparkSession, base: str, views: dict[str, Callable[[DataFrame], DataFrame]]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.views = views

    def _landed(self, kind: str, schema: T.StructType, before: int) -> DataFrame:
        path = f"{self.base}/landing/{kind}"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(path).where(F.col("batch") < before)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def output(self, name: str) -> DataFrame:
        """The current rows of a view: each day from the latest snapshot that touched it."""
        snapshots = self.spark.read.parquet(f"{self.base}/{name}")
        latest = snapshots.groupBy("full_date").agg(F.max("batch").alias("batch"))
        return snapshots.join(latest, ["full_date", "batch"]).drop("batch")

    def lines(self) -> DataFrame:
        """All sales lines assembled so far."""
        return self.spark.read.parquet(f"{self.base}/lines").drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_orders = batch.where(F.col(_KIND) == "order").select(*SHOP_ORDERS.fieldNames())
            new_items = batch.where(F.col(_KIND) == "item").select(*ORDER_ITEMS.fieldNames())
            new_orders.write.mode("overwrite").parquet(f"{self.base}/landing/order/batch={batch_id}")
            new_items.write.mode("overwrite").parquet(f"{self.base}/landing/item/batch={batch_id}")
            old_orders = self._landed("order", SHOP_ORDERS, batch_id)
            old_items = self._landed("item", ORDER_ITEMS, batch_id)
            fresh = star.sales_lines(new_orders, old_items.unionByName(new_items)).unionByName(
                star.sales_lines(old_orders, new_items)
            )
            target = f"{self.base}/lines/batch={batch_id}"
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            fresh.repartitionByRange(n, "day").sortWithinPartitions("day").write.mode("overwrite").parquet(target)
            # A bounded list: the calendar days this batch touched.
            days = [r.day for r in self.spark.read.parquet(target).select("day").distinct().collect()]
            if not days:
                return
            touched = self.lines().where(F.col("day").isin(days))
            for name, view in self.views.items():
                view(touched).write.mode("overwrite").parquet(f"{self.base}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    def start(self, orders: DataFrame, items: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = tagged_union(orders, items).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint
        )
        return _trigger(writer, available_now).start()


def daily_revenue_view(lines: DataFrame) -> DataFrame:
    """Per day: revenue, lines and distinct orders."""
    return lines.groupBy(F.col("day").alias("full_date")).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("daily_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def daily_revenue(ledger: DailyLineLedger) -> DataFrame:
    """The current daily revenue table of a ledger with a ``daily_revenue`` view."""
    return ledger.output("daily_revenue").select(
        F.col("full_date").cast("date"), "daily_revenue", "lines", "orders"
    )


def category_day_view(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per day and category: lines and revenue (lines of unknown products drop out)."""
    names = products.select(F.col("product_key").alias("product_id"), "category_name")

    def view(lines: DataFrame) -> DataFrame:
        return (
            lines.join(names, "product_id")
            .groupBy(F.col("day").alias("full_date"), "category_name")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        )

    return view


def sliding_top_categories(per_day: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """For every day E with lines, the ``k`` categories with most lines over E-days..E.

    Each (day, category) row is credited to the ``days + 1`` windows that contain it,
    which turns the range condition into an equi-join with the days that have lines.
    """
    per_day = per_day.select(F.col("full_date").cast("date").alias("full_date"), "category_name", "units", "revenue")
    ends = per_day.select(F.col("full_date").alias("window_end")).distinct()
    credited = per_day.withColumn(
        "window_end", F.explode(F.sequence("full_date", F.date_add("full_date", days)))
    ).join(ends, "window_end")
    sums = credited.groupBy("window_end", "category_name").agg(
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    order = Window.partitionBy("window_end").orderBy(
        F.col("units").desc(), F.col("category_name").asc_nulls_last(), F.col("revenue").asc_nulls_last()
    )
    return sums.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


# Status counts, de-duplication, late rows ----------------------------------------------------


def _complete_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return write


def start_status_counts(orders: DataFrame, base: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two running aggregates: rows per status, and distinct orders per status.

    Streaming state holds one row per status, plus the distinct (status, order) pairs
    for the distinct count; each trigger rewrites the small complete result.
    """
    rows = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
    distinct = orders.dropDuplicates(["order_status", "order_id"]).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    queries = []
    for name, agg in (("rows", rows), ("orders", distinct)):
        writer = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(_complete_writer(f"{base}/{name}"))
            .option("checkpointLocation", f"{base}/_checkpoints/{name}")
        )
        queries.append(_trigger(writer, available_now).start())
    return queries


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = spark.read.parquet(f"{base}/rows")
    orders = spark.read.parquet(f"{base}/orders")
    return rows.join(orders, rows["order_status"].eqNullSafe(orders["order_status"]), "full").select(
        F.coalesce(rows["order_status"], orders["order_status"]).alias("order_status"),
        F.coalesce(rows["rows"], F.lit(0)).cast("long").alias("rows"),
        F.coalesce(orders["orders"], F.lit(0)).cast("long").alias("orders"),
    )


def start_order_dedup(orders: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass order rows on with exact repeats removed (all columns compared, nulls equal)."""
    writer = orders.dropDuplicates().writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now).start(target)


class LateRowSplitter:
    """Sets aside order rows whose purchase time is already behind the event-time watermark.

    The watermark when a batch arrives is the latest purchase time of all earlier
    batches minus ``delay``.  Rows older than it go to ``late`` with the watermark they
    missed; the rest go to ``on_time``.  Each batch's maximum is recorded under its
    batch id, so a replayed batch sees the same watermark and rewrites the same output.
    """

    def __init__(self, spark: SparkSession, base: str, delay: dt.timedelta = dt.timedelta(days=7)):
        self.spark = spark
        self.base = base.rstrip("/")
        self.delay = delay

    def _watermark(self, batch_id: int):
        path = f"{self.base}/_marks"
        if not _exists(self.spark, path):
            return None
        prior = self.spark.read.parquet(path).where(F.col("batch_id") < batch_id)
        latest = prior.agg(F.max("max_time")).first()[0]
        return None if latest is None else latest - self.delay

    def process(self, batch: DataFrame, batch_id: int) -> None:
        mark = self._watermark(batch_id)
        ts = F.col("order_purchase_timestamp")
        late = F.lit(False) if mark is None else (ts.isNotNull() & (ts < F.lit(str(mark)).cast("timestamp_ntz")))
        tagged = batch.withColumn("_late", late)
        (
            tagged.where("_late")
            .drop("_late")
            .withColumn("watermark", F.lit(None if mark is None else str(mark)).cast("timestamp_ntz"))
            .write.mode("overwrite")
            .parquet(f"{self.base}/late/batch={batch_id}")
        )
        tagged.where(~F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            f"{self.base}/on_time/batch={batch_id}"
        )
        batch.agg(F.max(ts).alias("max_time")).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.base}/_marks/batch={batch_id}"
        )

    def start(self, orders: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = orders.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, available_now).start()

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/late")

    def on_time_rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/on_time")
