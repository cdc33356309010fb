"""Physical-plan checks: filters reach the scan, month folders are pruned, no Python
UDF runs, and levels of the calendar hierarchy add up."""

import contextlib
import io
import re

import pytest
from compare import data_dir

from mercato.jobs import analytics as analytics_jobs
from mercato.jobs import reports as report_jobs
from mercato.plans import monitor, reports, warehouse
from mercato.plans.star import Warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = data_dir("sf0.01")
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("shop_orders", "order_items", "shoppers", "products", "category_names")}
    path = str(tmp_path_factory.mktemp("star"))
    warehouse.build_warehouse(Warehouse.from_staging(*t.values()), path).collect()
    return Warehouse.load(spark, path)


def test_day_filters_prune_months_and_row_groups(stored):
    p = plan(reports.drill_day(stored.fact_sales, 2017, 9))
    assert "PartitionFilters: [isnotnull(yyyymm" in p and "(yyyymm#" in p
    assert "GreaterThanOrEqual(date_key,20170901)" in p and "LessThanOrEqual(date_key,20170930)" in p
    assert "ReadSchema: struct<date_key:int,revenue:decimal(10,2)>" in p


def test_window_reports_read_only_the_window(stored):
    p = plan(monitor.hot_categories_by_units(stored.fact_sales, stored.dim_product))
    assert "GreaterThanOrEqual(date_key,20180424)" in p and "LessThanOrEqual(date_key,20180501)" in p


def test_staged_scans_read_only_needed_columns(spark):
    p = plan(report_jobs.quarterly_sales(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in p
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2),freight_value:decimal(10,2)>" in p


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.quarterly_sales,
        report_jobs.yoy_growth,
        report_jobs.daily_growth,
        report_jobs.hot_categories_by_units,
        analytics_jobs.category_state_cube,
        analytics_jobs.order_value_percentiles,
        analytics_jobs.rollup_hierarchy,
        analytics_jobs.seller_cohort_growth,
        analytics_jobs.customer_reorder_interval,
    ],
)
def test_no_python_udfs(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_yoy_growth_scans_the_fact_once(stored):
    p = plan(reports.yoy_growth(stored.fact_sales))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, flags=re.M)) == 1


def test_hierarchy_levels_add_up(spark):
    rows = analytics_jobs.rollup_hierarchy(spark, data_dir("sf0.01")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.level, []).append(r)
    total = by["total"][0]
    for level in ("day", "month", "quarter", "year"):
        assert sum(r.lines for r in by[level]) == total.lines
        assert sum(r.revenue for r in by[level]) == total.revenue
    months = {(r.year, r.month): r.lines for r in by["month"]}
    days = {}
    for r in by["day"]:
        days[(r.year, r.month)] = days.get((r.year, r.month), 0) + r.lines
    assert days == months


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.quarterly_sales,
        analytics_jobs.order_value_percentiles,
        analytics_jobs.category_state_cube,
        analytics_jobs.seller_cohort_growth,
        analytics_jobs.customer_reorder_interval,
    ],
)
def test_results_do_not_depend_on_partition_count(spark, job):
    from compare import rows_of_spark, same_rows

    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(a, b) is None


def test_seller_ranking_keeps_top_k_before_the_shuffle(spark):
    p = plan(analytics_jobs.seller_revenue_ranking(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_seller_cohorts_sum_per_seller_month_before_the_shuffle(spark):
    p = plan(analytics_jobs.seller_cohort_growth(spark, data_dir("sf0.01")))
    blocks = dict(re.findall(r"^\((\d+)\) (.*?)(?=^\(\d+\) |\Z)", p, flags=re.M | re.S))
    first = min(int(n) for n, b in blocks.items() if b.startswith("Exchange") and "hashpartitioning(seller_id" in b)
    below = blocks[str(first - 1)]
    assert below.startswith("HashAggregate") and "partial_count" in below and "partial_sum" in below


@pytest.mark.parametrize("job", ["drill_month", "drill_day", "drill_order_lines", "daily_growth", "daily_trend", "stalled_orders", "stalled_orders_with_customer",
                                 "hot_categories_by_units", "hot_categories_by_revenue", "status_distribution", "headline_kpis", "action_required_count"])
def test_day_filters_reach_the_order_scan(spark, job):
    text = plan(getattr(report_jobs, job)(spark, data_dir("sf0.001")))
    pushed = [p for p in re.findall(r"PushedFilters: .*", text) if "order_purchase_timestamp" in p]
    bounds = ["Less"] if job in ("stalled_orders", "stalled_orders_with_customer", "action_required_count") else ["Greater", "Less"]  # stalled orders may be of any age
    assert pushed and all(re.search(rf"{b}Than(OrEqual)?\(order_purchase", p) for p in pushed for b in bounds)
