"""Hand-checked cases on a made-up warehouse of eight orders, with as_of = 2018-05-01."""

import datetime as dt
from decimal import Decimal as D

import pytest

from mercato.plans import monitor, reports, star
from mercato.schemas import ORDER_ITEMS, SHOP_ORDERS

AS_OF = dt.date(2018, 5, 1)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up orders: (id, status, purchase time); lines as (price, freight).
    orders = [
        ("o1", "delivered", "2017-04-10 10:00:00", [(90, 10)]),
        ("o2", "shipped", "2018-04-20 09:00:00", [(20, 5), (20, 5)]),
        ("o3", "processing", "2018-04-21 12:00:00", [(10, 0)]),
        ("o4", "delivered", "2018-04-23 08:00:00", [(15, 0)]),
        ("o5", "canceled", "2018-04-24 08:00:00", [(45, 5)]),
        ("o6", "invoiced", "2018-05-01 23:59:59", [(70, 5)]),
        ("o7", "delivered", None, [(99, 1)]),
        ("o8", "delivered", "2018-04-30 10:00:00", []),
    ]
    order_rows = [(o, f"c{o}", st, ts(t), None, None, None, None) for o, st, t, _ in orders]
    item_rows = [
        (o, n + 1, "p1", "s1", ts("2018-06-01 00:00:00"), D(p), D(f))
        for o, _, _, lines in orders
        for n, (p, f) in enumerate(lines)
    ]
    return spark.createDataFrame(order_rows, SHOP_ORDERS), spark.createDataFrame(item_rows, ORDER_ITEMS)


@pytest.fixture(scope="module")
def fact(tables):
    return star.fact_rows(*tables)


def test_star_sizes(tables, fact):
    assert star.dim_date(tables[0]).count() == 7
    assert fact.count() == 7


def test_quarterly_sales(fact):
    rows = [tuple(r) for r in reports.quarterly_sales(fact).collect()]
    assert rows == [(2017, "Q2", D("90.00"), D("100.00"), 1), (2018, "Q2", D("180.00"), D("200.00"), 5)]


def test_yoy_growth(fact):
    rows = {(r.year, r.month): (r.revenue_this_year, r.revenue_last_year, r.yoy_growth_percent) for r in reports.yoy_growth(fact).collect()}
    assert rows[(2018, 4)] == (D("125.00"), D("100.00"), "25.00%")
    assert rows[(2017, 4)][1:] == (None, None)
    assert rows[(2018, 5)][1:] == (None, None)


def test_month_drill_counts_lines(fact):
    april = [r for r in reports.drill_month(fact, 2018).collect() if r.month == 4][0]
    assert april.total_orders == 5 and april.month_name == "April"


def test_daily_growth_window(fact):
    rows = [tuple(r) for r in monitor.daily_growth(fact, AS_OF).collect()]
    assert rows == [
        (dt.date(2018, 5, 1), D("75.00"), 1, D("50.00"), 50.0),
        (dt.date(2018, 4, 24), D("50.00"), 1, None, None),
    ]


def test_headline_cards(fact):
    assert tuple(monitor.headline_kpis(fact, AS_OF).first()) == (D("75.00"), 1, 50.0)
    assert tuple(monitor.headline_kpis(fact, dt.date(2018, 4, 19)).first()) == (D("0.00"), 0, 0.0)


def test_stalled_lines(fact):
    rows = [tuple(r) for r in monitor.stalled_orders(fact, AS_OF).collect()]
    assert rows == [("o2", dt.date(2018, 4, 20), "shipped", 11)] * 2
    assert tuple(monitor.action_required_count(fact, AS_OF).first()) == (2, 2, 1)


def test_saturday_is_weekend(fact):
    days = {r.day_of_week: r.is_weekend for r in reports.weekday_order_value(fact).collect()}
    assert days["Saturday"] is True and days["Friday"] is False
