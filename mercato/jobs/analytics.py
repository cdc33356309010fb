"""Jobs for the sales, customer and fulfilment analytics, over staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.joins import hot_keys
from ..plans import analytics, customers, delivery, star
from ..sources.parquet import read_table

AS_OF = analytics.AS_OF


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _lines(spark, folder) -> DataFrame:
    return star.sales_lines(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


def _customers(spark, folder) -> DataFrame:
    return star.dim_customer(_t(spark, folder, "shoppers"))


def _products(spark, folder) -> DataFrame:
    return star.dim_product(_t(spark, folder, "products"), _t(spark, folder, "category_names"))


def _hot_products(spark, folder) -> DataFrame:
    """Products on at least 1% of order lines (at most 100 values), found on one column of the items."""
    return hot_keys(_t(spark, folder, "order_items"), "product_id", 0.01)


def rollup_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rollup_hierarchy(_lines(spark, folder))


def category_state_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_state_cube(
        _lines(spark, folder), _customers(spark, folder), _products(spark, folder), _hot_products(spark, folder)
    )


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_category_revenue(_lines(spark, folder), _products(spark, folder), _hot_products(spark, folder))


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_moving_average(_lines(spark, folder))


def month_to_date_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.month_to_date_comparison(_lines(spark, folder), AS_OF)


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_hour_heatmap(_lines(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_value_percentiles(_lines(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.basket_size_distribution(_lines(spark, folder))


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_buyers_by_month(_lines(spark, folder), _customers(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(_lines(spark, folder))


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stratified_order_sample(_lines(spark, folder), _customers(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customers(_lines(spark, folder), _customers(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(_lines(spark, folder), _customers(spark, folder), AS_OF)


def seller_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return customers.seller_revenue_ranking(_lines(spark, folder), _t(spark, folder, "merchants"))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return customers.product_pairs(_lines(spark, folder))


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.freight_share_by_category(_lines(spark, folder), _products(spark, folder), _hot_products(spark, folder))


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_days_by_state(_t(spark, folder, "shop_orders"), _customers(spark, folder))


def late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_delivery_rate(_t(spark, folder, "shop_orders"))


def category_translation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    fact = star.fact_rows(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))
    return delivery.category_translation_gaps(fact, _products(spark, folder))


def seller_dispatch_delays(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.seller_dispatch_delays(_lines(spark, folder), _t(spark, folder, "merchants"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_lines(spark, folder), _customers(spark, folder))


def seller_buyer_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    return customers.seller_buyer_state_flows(_lines(spark, folder), _customers(spark, folder), _t(spark, folder, "merchants"))


def seller_cohort_growth(spark: SparkSession, folder: str) -> DataFrame:
    return customers.seller_cohort_growth(_lines(spark, folder))


def customer_reorder_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_reorder_interval(_lines(spark, folder), _customers(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.order_status_funnel(_t(spark, folder, "shop_orders"))


def price_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_band_mix(_lines(spark, folder), _products(spark, folder), _hot_products(spark, folder))
