"""Jobs for the delivery models, forecasts and customer segments, over staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..ml import complaints, delivery, forecast
from ..plans import customers, star
from ..sources.parquet import read_table

AS_OF = customers.AS_OF


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _features(spark, folder) -> DataFrame:
    return delivery.order_features(
        _t(spark, folder, "shop_orders"),
        _t(spark, folder, "order_items"),
        star.dim_customer(_t(spark, folder, "shoppers")),
        star.dim_product(_t(spark, folder, "products"), _t(spark, folder, "category_names")),
        _t(spark, folder, "merchants"),
    )


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_delivery_model(_features(spark, folder), delivery.delivery_outcomes(_t(spark, folder, "shop_orders")))


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_days_model(_features(spark, folder), delivery.delivery_outcomes(_t(spark, folder, "shop_orders")))


def _lines(spark, folder) -> DataFrame:
    return star.sales_lines(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


def weekly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_revenue_forecast(_lines(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    products = star.dim_product(_t(spark, folder, "products"), _t(spark, folder, "category_names"))
    return forecast.category_demand_forecast(_lines(spark, folder), products)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    rfm = customers.customer_rfm(_lines(spark, folder), star.dim_customer(_t(spark, folder, "shoppers")), AS_OF)
    return forecast.customer_segments(rfm)


def complaint_model(spark: SparkSession, folder: str) -> DataFrame:
    return complaints.complaint_model(_t(spark, folder, "order_reviews"))
