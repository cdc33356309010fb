"""Star reports and the daily monitor against their reference SQL, on the sf0.01 tables
and on the small table copy with nulls, repeated rows and repeated keys."""

import datetime as dt

import pytest
from compare import data_dir, duck, rows_of_spark, rows_of_sql, same_rows

from mercato.jobs import reports as jobs
from mercato.plans import monitor, reports, star

CASES = [
    # name, job, reference SQL, whether row order is part of the result
    ("quarterly_sales", jobs.quarterly_sales, reports.QUARTERLY_SALES_SQL, True),
    ("quarterly_sales_by_state", jobs.quarterly_sales_by_state, reports.QUARTERLY_SALES_BY_STATE_SQL, False),
    ("yoy_growth", jobs.yoy_growth, reports.YOY_GROWTH_SQL, True),
    ("drill_month", jobs.drill_month, reports.drill_month_sql(2017), True),
    ("drill_day", jobs.drill_day, reports.drill_day_sql(2017, 9), True),
    ("drill_order_lines", jobs.drill_order_lines, reports.drill_order_lines_sql(), False),
    ("rollup_quarter", jobs.rollup_quarter, reports.ROLLUP_QUARTER_SQL, True),
    ("weekday_order_value", jobs.weekday_order_value, reports.WEEKDAY_ORDER_VALUE_SQL, True),
    ("quarterly_series", jobs.quarterly_series, reports.QUARTERLY_SERIES_SQL, True),
    ("customers_by_state", jobs.customers_by_state, reports.CUSTOMERS_BY_STATE_SQL, True),
    ("sellers_by_city", jobs.sellers_by_city, reports.SELLERS_BY_CITY_SQL, True),
    ("daily_growth", jobs.daily_growth, monitor.daily_growth_sql(), True),
    ("daily_trend", jobs.daily_trend, monitor.daily_trend_sql(), True),
    ("stalled_orders", jobs.stalled_orders, monitor.stalled_orders_sql(), True),
    ("stalled_orders_with_customer", jobs.stalled_orders_with_customer, monitor.stalled_orders_with_customer_sql(), False),
    ("hot_categories_by_units", jobs.hot_categories_by_units, monitor.hot_categories_by_units_sql(), True),
    ("hot_categories_by_revenue", jobs.hot_categories_by_revenue, monitor.hot_categories_by_revenue_sql(), True),
    ("status_distribution", jobs.status_distribution, monitor.status_distribution_sql(), False),
    ("headline_kpis", jobs.headline_kpis, monitor.headline_kpis_sql(), True),
    ("action_required_count", jobs.action_required_count, monitor.action_required_count_sql(), True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql, ordered):
    folder = data_dir(scale)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert got, f"{name} returned no rows on {scale}"
    problem = same_rows(got, want, ordered=ordered)
    assert problem is None, f"{name} on {scale}: {problem}"


def test_quarterly_series_stops_without_lines(spark):
    folder = data_dir("odd")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").where("order_purchase_timestamp IS NULL")
    fact = star.fact_rows(orders, spark.read.parquet(f"{folder}/order_items.parquet"))
    with pytest.raises(reports.NoSalesLines):
        reports.quarterly_series(fact)


def test_headline_kpis_of_an_empty_window(spark):
    folder = data_dir("odd")
    fact = star.fact_rows(
        spark.read.parquet(f"{folder}/shop_orders.parquet"), spark.read.parquet(f"{folder}/order_items.parquet")
    )
    row = monitor.headline_kpis(fact, dt.date(2030, 1, 1)).collect()
    assert len(row) == 1 and (float(row[0][0]), row[0][1], row[0][2]) == (0.0, 0, 0.0)
