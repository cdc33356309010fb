"""Models on held-out data: later orders are scored by models trained on earlier ones."""

import datetime as dt

import pytest
from compare import data_dir, duck
from pyspark.sql import functions as F

from mercato.jobs import models
from mercato.ml import delivery
from mercato.ml.complaints import complaint_model
from mercato.plans.reviews import current_reviews
from mercato.plans.sqlref import DIM_PRODUCT_CTE, LINES_CTE, with_ctes
from mercato.sources.parquet import read_table

OUTCOMES_SQL = """
SELECT order_id,
       max(CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS INT)) AS late,
       min(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE)) AS days,
       min(order_purchase_timestamp) AS purchased
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL GROUP BY 1"""


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.1")


def test_late_delivery_model_ranks_late_orders(spark, sf01):
    scored = {r.order_id: r.late_probability for r in models.late_delivery_model(spark, sf01).collect()}
    truth = {o: l for o, l, _, p in duck(sf01).execute(OUTCOMES_SQL).fetchall() if p >= dt.datetime(2018, 1, 1)}
    assert all(0.0 <= v <= 1.0 for v in scored.values())
    pairs = [(scored[o], y) for o, y in truth.items() if o in scored]
    assert len(pairs) >= 5000
    assert _auc(pairs) >= 0.62


def test_delivery_days_model_beats_the_median(spark, sf01):
    con = duck(sf01)
    rows = con.execute(OUTCOMES_SQL).fetchall()
    train = sorted(d for _, _, d, p in rows if p < dt.datetime(2018, 1, 1))
    median = train[len(train) // 2]
    truth = {o: d for o, _, d, p in rows if p >= dt.datetime(2018, 1, 1)}
    pred = {r.order_id: r.predicted_days for r in models.delivery_days_model(spark, sf01).collect()}
    common = [o for o in truth if o in pred]
    assert len(common) >= 5000
    mae = sum(abs(pred[o] - truth[o]) for o in common) / len(common)
    base = sum(abs(median - truth[o]) for o in common) / len(common)
    assert mae <= 0.95 * base


@pytest.mark.parametrize("label", ["late", "delivery_days"])
def test_delivery_models_read_stored_rows(spark, sf001, label):
    orders = read_table(spark, sf001, "shop_orders")
    features = orders.select("order_id", F.col("order_purchase_timestamp").alias("purchased_at")).dropna().distinct()
    past, new = delivery._split(features, delivery.delivery_outcomes(orders), label, delivery.CUTOFF)
    assert all("delivered-orders" in f for df in (past, new) for f in df.inputFiles())
    assert past.columns == ["order_id", "purchased_at", "label"] and new.columns == ["order_id", "purchased_at"]
    assert past.count() + new.count() == features.join(delivery.delivery_outcomes(orders), "order_id").count()


def test_segments_read_stored_rows(spark, sf001):
    assert all("customer-values" in f for f in models.customer_segments_kmeans(spark, sf001).inputFiles())


def test_weekly_forecast_error(spark, sf01):
    got = {r.week_start: r.forecast for r in models.weekly_revenue_forecast(spark, sf01).collect()}
    weeks = [dt.date(2018, 5, 7) + dt.timedelta(days=7 * i) for i in range(8)]
    assert sorted(got) == weeks
    actual = dict(
        duck(sf01)
        .execute(
            with_ctes(LINES_CTE)
            + "SELECT CAST(date_trunc('week', day) AS DATE), CAST(sum(revenue) AS DOUBLE) FROM lines GROUP BY 1"
        )
        .fetchall()
    )
    errors = [abs(got[w] - actual[w]) / actual[w] for w in weeks]
    assert sum(errors) / len(errors) <= 0.15


def test_segments_and_demand(spark):
    folder = data_dir("sf0.01")
    seg = models.customer_segments_kmeans(spark, folder)
    assert seg.select("segment").distinct().count() == 4
    demand = models.category_demand_forecast(spark, folder).collect()
    assert all(r.forecast_units > 0 for r in demand)
    sold = duck(folder).execute(with_ctes(LINES_CTE, DIM_PRODUCT_CTE) + """SELECT DISTINCT p.category_name
        FROM lines l JOIN dim_product p ON l.product_id = p.product_key WHERE l.day < DATE '2018-05-07'""").fetchall()
    assert {r.category_name for r in demand} == {c for (c,) in sold}


def test_category_demand_forecast_on_held_out_week(spark, sf01):
    got = {r.category_name: r.forecast_units for r in models.category_demand_forecast(spark, sf01).collect()}
    actual = dict(
        duck(sf01)
        .execute(
            with_ctes(LINES_CTE, DIM_PRODUCT_CTE)
            + """SELECT p.category_name, count(*) FROM lines l JOIN dim_product p ON l.product_id = p.product_key
                 WHERE l.day BETWEEN DATE '2018-05-07' AND DATE '2018-05-13' GROUP BY 1"""
        )
        .fetchall()
    )
    busy = [c for c, n in actual.items() if n >= 40]
    assert busy
    errors = [abs(got.get(c, 0.0) - actual[c]) / actual[c] for c in busy]
    assert sum(errors) / len(errors) <= 0.35


def test_complaints_are_recognised_by_their_text(spark, sf01):
    reviews = read_table(spark, sf01, "order_reviews")
    found = {r.review_id: r.complaint_probability for r in models.complaint_model(spark, sf01).collect()}
    new = {r.review_id: r.review_score <= 2 for r in current_reviews(reviews).where("review_comment IS NOT NULL AND review_created_at >= '2018-01-01'").collect()}
    assert found.keys() == new.keys() and all(0 <= p <= 1 for p in found.values())
    ranked = [new[i] for i in sorted(found, key=found.get)]
    good, above = 0, 0
    for complaint in ranked:
        good += not complaint
        above += good * complaint
    assert above / (sum(ranked) * good) >= 0.85  # area under the ROC curve
    # Case and accents don't matter, however they are written.
    rows = [("a", "Péssimo, NÃO chegou"), ("b", "pe\u0301ssimo, não chegou"), ("c", "Pessimo, nao chegou")]
    late = spark.createDataFrame([(i, "o", 5, t) for i, t in rows], "review_id string, order_id string, review_score int, review_comment string")
    days = [F.lit("2018-02-01 00:00:00").cast("timestamp_ntz").alias(c) for c in ("review_created_at", "review_answered_at")]
    scored = complaint_model(reviews.where("review_created_at < '2018-01-01'").union(late.select("*", *days)))
    assert len({r.complaint_probability for r in scored.collect()}) == 1
    assert {r.complaint_probability for r in complaint_model(late.select("*", *days)).collect()} == {0.5}


def test_delivery_outcomes_are_shuffled_once(spark):
    at = F.expr("TIMESTAMP_NTZ'2017-05-01 10:00:00'")
    days = {"purchase_timestamp": 0, "delivered_customer_date": 4, "estimated_delivery_date": 3}
    # Every made-up order has two equal rows.
    orders = spark.range(20).select((F.col("id") % 10).cast("string").alias("order_id"), *((at + F.expr(f"INTERVAL {d} DAY")).alias(f"order_{c}") for c, d in days.items()))
    outcomes = delivery.delivery_outcomes(orders)
    assert outcomes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, outcomes.collect())) == [(str(i), 1, 4.0) for i in range(10)]
