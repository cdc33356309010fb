"""Jobs for the star schema, its OLAP reports and the daily monitor, over staging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import monitor, reports, star
from ..plans.star import Warehouse
from ..sources.parquet import read_table

# The reporting parameters of the warehouse's own scripts.
REPORT_YEAR = 2017
REPORT_MONTH = 9
REPORT_DAY = dt.date(2017, 1, 9)
AS_OF = monitor.AS_OF


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def staged_warehouse(spark: SparkSession, folder: str, with_fact_id: bool = False) -> Warehouse:
    """A lazily evaluated star over the staging tables in ``folder``."""
    return Warehouse.from_staging(
        _t(spark, folder, "shop_orders"),
        _t(spark, folder, "order_items"),
        _t(spark, folder, "shoppers"),
        _t(spark, folder, "products"),
        _t(spark, folder, "category_names"),
        with_fact_id=with_fact_id,
    )


def _fact(spark, folder) -> DataFrame:
    return star.fact_rows(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"), keep_date=True)


# Star schema -------------------------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(_t(spark, folder, "shop_orders"))


def week_number(spark: SparkSession, folder: str) -> DataFrame:
    return star.week_numbers(_t(spark, folder, "shop_orders"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(_t(spark, folder, "shoppers"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(_t(spark, folder, "products"), _t(spark, folder, "category_names"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_sales(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    return star.surrogate_key(_fact(spark, folder))


# OLAP reports ------------------------------------------------------------------------


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales(_fact(spark, folder))


def quarterly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales_by_state(_fact(spark, folder), star.dim_customer(_t(spark, folder, "shoppers")))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yoy_growth(_fact(spark, folder))


def drill_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drill_month(_fact(spark, folder), REPORT_YEAR)


def drill_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drill_day(_fact(spark, folder), REPORT_YEAR, REPORT_MONTH)


def drill_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drill_order_lines(
        _fact(spark, folder), star.dim_customer(_t(spark, folder, "shoppers")), REPORT_DAY
    )


def rollup_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rollup_quarter(_fact(spark, folder))


def weekday_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_order_value(_fact(spark, folder))


def quarterly_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_series(_fact(spark, folder))


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_state(_t(spark, folder, "shoppers"))


def sellers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sellers_by_city(_t(spark, folder, "merchants"))


def category_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_listing(_t(spark, folder, "category_names"))


# Daily monitor -----------------------------------------------------------------------


def daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.daily_growth(_fact(spark, folder), AS_OF)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.daily_trend(_fact(spark, folder), AS_OF)


def stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.stalled_orders(_fact(spark, folder), AS_OF)


def stalled_orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.stalled_orders_with_customer(_fact(spark, folder), AS_OF)


def _products(spark, folder) -> DataFrame:
    return star.dim_product(_t(spark, folder, "products"), _t(spark, folder, "category_names"))


def hot_categories_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.hot_categories_by_units(_fact(spark, folder), _products(spark, folder), AS_OF)


def hot_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.hot_categories_by_revenue(_fact(spark, folder), _products(spark, folder), AS_OF)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.status_distribution(_fact(spark, folder), AS_OF)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.headline_kpis(_fact(spark, folder), AS_OF)


def action_required_count(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.action_required_count(_fact(spark, folder), AS_OF)
