"""Forecasts: weekly revenue and next week's units per category, and RFM segments.

Series are aggregated by Spark first (one row per week, or per category and week), so
the forecasts themselves run on small tables.  A week runs Monday to Sunday and is
named by its Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

CUTOFF = dt.date(2018, 5, 7)


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def weekly_revenue(lines: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Revenue per week for the weeks that end before ``cutoff``."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    last_start = _monday(cutoff) - dt.timedelta(days=7)
    return (
        lines.where(F.col("day") < F.lit(_monday(cutoff)))
        .groupBy(week.alias("week_start"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
        .where(F.col("week_start") <= F.lit(last_start))
    )


def _decayed(weeks: DataFrame, value: str, first: dt.date, decay: float) -> tuple[Column, Column]:
    """Weighted sum of weekly values, and the sum of all weeks' weights up to the earliest week of ``weeks``.

    Week ``i`` before ``first`` weighs ``decay ** (i - 1)``.  All weeks count, the recent ones most.
    """
    age = (F.datediff(F.lit(first), F.col("week_start")) / 7).cast("int")
    earliest = weeks.agg(F.max(age)).first()[0] or 1
    return F.sum(F.pow(F.lit(decay), age - 1) * F.col(value)), F.lit(sum(decay**i for i in range(earliest)))


def weekly_revenue_forecast(lines: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = 8, decay: float = 0.85) -> DataFrame:
    """Forecast revenue for the ``horizon`` weeks from ``cutoff``'s week.

    The level is an exponentially weighted mean of all complete weeks before the cut-off,
    which follows a plateau without carrying a past growth spurt forward.
    """
    first = _monday(cutoff)
    weeks = weekly_revenue(lines, cutoff)
    total, weights = _decayed(weeks, "revenue", first, decay)
    starts = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=7 * (horizon - 1))), F.expr("INTERVAL 7 DAYS"))
    return weeks.agg((total / weights).alias("forecast")).select(F.explode(starts).alias("week_start"), "forecast").orderBy("week_start")


def category_demand_forecast(lines: DataFrame, products: DataFrame, cutoff: dt.date = CUTOFF, decay: float = 0.7) -> DataFrame:
    """Next week's units per category ever sold, an exponentially weighted mean of all weeks before.

    A week without sales counts as 0.  Lines are summed up per product and week before they
    meet the products, so a bestseller is no hot key.
    """
    first = _monday(cutoff)
    week = F.date_trunc("week", F.col("day")).cast("date")
    sold = lines.where(F.col("day") < F.lit(first)).groupBy("product_id", week.alias("week_start")).agg(F.count(F.lit(1)).alias("units"))
    per = sold.join(products.select(F.col("product_key").alias("product_id"), "category_name"), "product_id")
    total, weights = _decayed(sold, "units", first, decay)
    last_week = F.sum(F.when(F.col("week_start") == F.lit(first - dt.timedelta(days=7)), F.col("units")).otherwise(0))
    return per.groupBy("category_name").agg((total / weights).alias("forecast_units"), last_week.cast("long").alias("last_week_units")).select(
        F.lit(first).alias("week_start"), "category_name", "forecast_units", "last_week_units"
    ).orderBy(F.col("forecast_units").desc(), F.col("category_name").asc_nulls_last())


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means segments of persons on log-scaled, standardised recency, frequency and value.

    ``rfm`` has the columns of :func:`mercato.plans.customers.customer_rfm`.  It is stored
    first, since scaling, clustering and the result each read it.
    """
    path = scratch_path(rfm.sparkSession, "customer-values")
    rfm.select("customer_unique_id", "recency_days", "frequency", "monetary").write.parquet(path)
    feats = rfm.sparkSession.read.parquet(path).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )
