"""The star tables against their reference SQL, plus the hand-checked calendar cases."""

import datetime as dt

import pytest
from compare import data_dir, duck, rows_of_spark, rows_of_sql, same_rows
from pyspark.sql import functions as F

from mercato.functions import calendar as cal
from mercato.jobs import reports as jobs
from mercato.plans import star

CASES = [
    ("dim_date", jobs.dim_date, star.DIM_DATE_SQL),
    ("week_number", jobs.week_number, star.WEEK_NUMBER_SQL),
    ("dim_customer", jobs.dim_customer, star.DIM_CUSTOMER_SQL),
    ("dim_product", jobs.dim_product, star.DIM_PRODUCT_SQL),
    ("surrogate_key", jobs.surrogate_key, star.SURROGATE_KEY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_star_table_matches_reference(spark, scale, name, job, sql):
    folder = data_dir(scale)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert same_rows(got, want) is None, f"{name} on {scale}: {same_rows(got, want)}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_sales_rows_and_ids(spark, scale):
    folder = data_dir(scale)
    fact = jobs.fact_sales(spark, folder)
    ids = fact.agg(F.min("fact_id"), F.max("fact_id"), F.countDistinct("fact_id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[3] and ids[2] == ids[3]
    got = rows_of_spark(fact.drop("fact_id"))
    want = rows_of_sql(duck(folder), star.FACT_ROWS_SQL)
    assert same_rows(got, want) is None


def test_surrogate_key_ignores_partitioning(spark):
    folder = data_dir("odd")
    fact = star.fact_rows(
        spark.read.parquet(f"{folder}/shop_orders.parquet"), spark.read.parquet(f"{folder}/order_items.parquet")
    )
    a = rows_of_spark(star.surrogate_key(fact.repartition(3)))
    b = rows_of_spark(star.surrogate_key(fact.repartition(11, "product_key")))
    assert same_rows(a, b) is None


@pytest.mark.parametrize(
    "day,monday,first4,iso",
    [
        ("2016-01-01", 0, 0, 53),
        ("2017-01-01", 0, 0, 52),
        ("2017-08-01", 31, 31, 31),
        ("2018-12-31", 53, 53, 1),
        ("2019-01-01", 0, 1, 1),
        ("2019-12-30", 52, 53, 1),
    ],
)
def test_week_numbers(spark, day, monday, first4, iso):
    d = F.lit(dt.date.fromisoformat(day))
    row = spark.range(1).select(
        cal.week_number(d, "monday"), cal.week_number(d, "first4"), cal.week_number(d, "iso")
    ).first()
    assert tuple(row) == (monday, first4, iso)


def test_calendar_attributes_of_example_day(spark):
    d = F.lit(dt.date(2017, 8, 1))
    row = spark.range(1).select(*[c.alias(n) for n, c in cal.calendar_columns(d).items()]).first()
    assert row.date_key == 20170801 and row.quarter == "Q3" and row.month_name == "August"
    assert row.week_no == 31 and row.day_of_week == "Tuesday" and row.is_weekend is False
    assert row.yyyymm == "201708" and row.mtd_flag is True


def test_week_mode_aliases(spark):
    d = F.lit(dt.date(2019, 1, 1))
    row = spark.range(1).select(
        cal.week_number(d, "sqlite"), cal.week_number(d, "mysql"), cal.week_number(d, "tsql")
    ).first()
    assert tuple(row) == (0, 1, 1)
