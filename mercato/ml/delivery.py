"""Delivery models: which new orders will arrive late, and how many days they will take.

Features are only what is known when the order is placed: the buyer's state, the
order's lines (count, price, freight, product weight and size), the sellers' states,
the purchase calendar and the promised delivery date.  Later timestamps of the scored
orders are never read.  Models are gradient-boosted trees trained with Spark ML, so
training and scoring are distributed like any other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import smallest_row_per_key
from ..operators.joins import hot_key_join, hot_keys
from ..session import scratch_path

CUTOFF = dt.datetime(2018, 1, 1)

_NUMERIC = [
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "n_lines",
    "n_sellers",
    "total_price",
    "total_freight",
    "freight_share",
    "total_weight",
    "max_volume",
    "same_state",
]
_CATEGORICAL = ["customer_state", "seller_state"]


def order_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """One row per order id with a purchase time: the purchase-time features.

    ``customers`` and ``products`` are the customer and product dimensions.
    """
    one = smallest_row_per_key(
        orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
            "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"
        ),
        ["order_id"],
    )
    sizes = products.select(
        F.col("product_key").alias("product_id"),
        F.col("weight_g").cast("double").alias("_w"),
        (F.col("length_cm") * F.col("height_cm") * F.col("width_cm")).cast("double").alias("_v"),
    )
    # A bestselling product and a marketplace's biggest seller each hold a large share
    # of the lines: their lookups are salted over many tasks.
    lines = items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    lines = hot_key_join(lines, sizes, "product_id", "left", hot_keys(items, "product_id"), spread_by=["order_id"])
    lines = hot_key_join(
        lines,
        sellers.select("seller_id", "seller_state"),
        "seller_id",
        "left",
        hot_keys(items, "seller_id"),
        spread_by=["order_id"],
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.sum("_w").alias("total_weight"),
        F.max("_v").alias("max_volume"),
        F.min("seller_state").alias("seller_state"),
    )
    ts = F.col("order_purchase_timestamp")
    feats = (
        one.join(per_order, "order_id", "left")
        .join(customers.select(F.col("customer_key").alias("customer_id"), "customer_state"), "customer_id", "left")
        .select(
            "order_id",
            ts.alias("purchased_at"),
            F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(ts)).cast("double").alias("promised_days"),
            F.month(ts).cast("double").alias("purchase_month"),
            F.weekday(ts).cast("double").alias("purchase_weekday"),
            F.hour(ts).cast("double").alias("purchase_hour"),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
            F.coalesce(F.col("n_sellers"), F.lit(0)).cast("double").alias("n_sellers"),
            "total_price",
            "total_freight",
            F.try_divide(F.col("total_freight"), F.col("total_price")).alias("freight_share"),
            "total_weight",
            "max_volume",
            (F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"),
            F.coalesce(F.col("customer_state"), F.lit("?")).alias("customer_state"),
            F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_state"),
        )
        .na.fill(-1.0, subset=_NUMERIC)
    )
    return feats


def delivery_outcomes(orders: DataFrame) -> DataFrame:
    """Per delivered order id: late (any delivered row late) and the smallest delivery_days."""
    rows = orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    delivered = F.to_date("order_delivered_customer_date")
    return rows.groupBy("order_id").agg(
        F.max(F.coalesce(delivered > F.to_date("order_estimated_delivery_date"), F.lit(False)).cast("int")).alias("late"),
        F.min(F.datediff(delivered, F.to_date("order_purchase_timestamp"))).cast("double").alias("delivery_days"),
    )


def _stages(model):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in _CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORICAL], outputCols=[f"{c}_oh" for c in _CATEGORICAL])
    assembler = VectorAssembler(
        inputCols=_NUMERIC + [f"{c}_oh" for c in _CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _split(features: DataFrame, outcomes: DataFrame, label: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Delivered orders placed before ``cutoff``, with their label, and those from then on, without it.

    Training reads its rows many times, so they are joined once and stored.
    """
    path = scratch_path(features.sparkSession, "delivered-orders")
    features.join(outcomes.select("order_id", F.col(label).cast("double").alias("label")), "order_id").write.parquet(path)
    stored = features.sparkSession.read.parquet(path)
    # A zoneless literal, as the column is: the session's time zone doesn't matter.
    before = F.col("purchased_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return stored.where(before), stored.where(~before).drop("label")


def late_delivery_model(features: DataFrame, outcomes: DataFrame, cutoff: dt.datetime = CUTOFF, seed: int = 7) -> DataFrame:
    """Probability of arriving after the promised date for every delivered order placed from ``cutoff`` on."""
    past, new = _split(features, outcomes, "late", cutoff)
    model = _stages(GBTClassifier(labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)).fit(past)
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def delivery_days_model(features: DataFrame, outcomes: DataFrame, cutoff: dt.datetime = CUTOFF, seed: int = 7) -> DataFrame:
    """Predicted delivery days for every delivered order placed from ``cutoff`` on (absolute-error loss)."""
    past, new = _split(features, outcomes, "delivery_days", cutoff)
    model = _stages(
        GBTRegressor(labelCol="label", lossType="absolute", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    ).fit(past)
    return model.transform(new).select("order_id", F.col("prediction").cast("double").alias("predicted_days"))
