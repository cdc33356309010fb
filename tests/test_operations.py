"""Order follow-up, cash flow and reference data against reference SQL and brute force."""

import unicodedata
from collections import Counter

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from mercato.jobs import operations as jobs
from mercato.operators.dedup import latest_row_per_key
from mercato.operators.running import running_totals
from mercato.plans import audit, orders, payments, revenue, sellers
from mercato.session import scratch_path
from mercato.sources.parquet import read_table


def test_running_totals_do_not_depend_on_ranges(spark):
    rows = spark.range(1000).selectExpr("id", "(id * 37) % 101 AS v").repartition(7)
    found = running_totals(rows, [F.desc("v"), F.asc("id")], "v").orderBy("rank").collect()
    total = 0
    for k, (i, v) in enumerate(sorted(((i, i * 37 % 101) for i in range(1000)), key=lambda r: (-r[1], r[0]))):
        total += v
        assert tuple(found[k]) == (i, v, k + 1, total)
    assert running_totals(rows.limit(0), [F.desc("v")], "v").count() == 0


def test_latest_row_and_its_ties(spark):
    rows = [("a", "2020-01-01 00:00:00", None, "x"), ("a", None, "2020-01-02 00:00:00", "z"), ("a", None, "2020-01-02 00:00:00", None), ("b", None, None, "y"), ("b", "1960-01-01 00:00:00", None, "y")]
    table = spark.createDataFrame(rows, "k string, t string, u string, v string").selectExpr("k", "CAST(t AS timestamp_ntz) t", "CAST(u AS timestamp_ntz) u", "v")
    found = {r.k: (r.t and str(r.t), r.v) for r in latest_row_per_key(table, "k", ["t", "u"]).collect()}
    assert found == {"a": (None, None), "b": ("1960-01-01 00:00:00", "y")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_directory_equals_brute_force(spark, scale):
    buyers, sellers = (Counter(map(tuple, read_table(spark, data_dir(scale), t).select(f"{of}_city", f"{of}_state").collect())) for t, of in (("shoppers", "customer"), ("merchants", "seller")))

    def clean(city, state):
        name = " ".join("".join(c for c in unicodedata.normalize("NFD", city) if unicodedata.category(c)[0] != "M").lower().split())
        for end in (f" / {state}".lower(), f" - {state}".lower()):
            if state is not None and name.endswith(end):
                return name[: -len(end)]
        return name

    want = {(c, s, clean(c, s), buyers[c, s], sellers[c, s]) for c, s in buyers | sellers if c is not None}
    assert set(map(tuple, jobs.city_directory(spark, data_dir(scale)).collect())) == want


def test_fact_updates_touch_changed_months_and_survive_a_stop(spark, monkeypatch):
    fact = spark.createDataFrame([(20200105, None, "a", "created"), (20200106, None, "b", "created"), (20200203, 20200207, "c", "delivered"), (20200301, None, "d", "created")],
                                 "date_key int, delivered_date_key int, order_id string, order_status string")
    base = scratch_path(spark, "test")
    fact.selectExpr("*", "date_key div 100 AS yyyymm").write.partitionBy("yyyymm").parquet(f"{base}/fact")
    new = [("a", "shipped", None), ("c", "delivered", "2020-02-07 10:00:00"), ("d", "delivered", "2020-03-04 00:00:00"), ("x", "created", None)]
    times = [f"CAST({'t' if c == orders.EVENTS[-1] else 'NULL'} AS timestamp_ntz) AS {c}" for c in orders.EVENTS]
    export = spark.createDataFrame(new, "order_id string, order_status string, t string").selectExpr("order_id", "order_status", *times)
    want = {(20200105, None, "a", "shipped"), (20200106, None, "b", "created"), (20200203, 20200207, "c", "delivered"), (20200301, 20200304, "d", "delivered")}

    def stored():
        return set(map(tuple, spark.read.parquet(f"{base}/fact").select(*fact.columns).collect()))

    updates = orders.FactUpdates(spark, f"{base}/fact", f"{base}/log")
    with monkeypatch.context() as m:  # stops after the new months are stored
        m.setattr(orders.FactUpdates, "_replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            updates.apply(export)
    assert stored() == set(map(tuple, fact.collect()))
    assert updates.finish() == 1 and stored() == want
    assert updates.apply(export) == [] and updates.finish() == 0
    assert updates.apply(export.where("order_id = 'a'").withColumn("order_status", F.lit("canceled"))) == [202001]
    assert stored() == want - {(20200105, None, "a", "shipped")} | {(20200105, None, "a", "canceled")}


def test_allocation_adds_up_to_the_cent(spark):
    items = spark.createDataFrame([("a", k, f"p{k}", "s", "1.00", None) for k in (1, 2, 3)] + [("free", 1, "p", "s", "0.00", "0.00")], "order_id string, order_item_id int, product_id string, seller_id string, price string, freight_value string")
    items = items.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("price", "freight_value")})
    paid = spark.createDataFrame([("a", 1, "card", "1.00"), ("a", 1, "card", "1.00"), ("a", 2, "voucher", "0.02"), ("free", 1, "card", "5.00"), ("gone", 1, "card", "7.00")], "order_id string, payment_sequential int, payment_type string, payment_value string")
    found = payments.allocate(items.unionAll(items), paid.withColumn("payment_value", F.col("payment_value").cast("decimal(10,2)")))
    cents = {(r.order_id, r.payment_type, r.order_item_id): int(r.paid_value * 100) for r in found.collect()}
    assert cents == {("a", "card", 1): 33, ("a", "card", 2): 33, ("a", "card", 3): 34, ("a", "voucher", 1): 0, ("a", "voucher", 2): 1, ("a", "voucher", 3): 1,
                     ("free", "card", None): 500, ("gone", "card", None): 700}


def test_erasure_clears_comments_and_the_dimension_and_repeats_without_change(spark, tmp_path):
    folder, first, second = data_dir("sf0.01"), str(tmp_path / "first"), str(tmp_path / "second")
    before = read_table(spark, folder, "order_reviews")
    jobs.inactive_buyer_erasure(spark, folder, target=first)
    report = dict(map(tuple, read_table(spark, first, "erasure_report").collect()))
    after = read_table(spark, first, "order_reviews")
    comments = [t.where("review_comment IS NOT NULL").count() for t in (before, after)]
    assert after.count() == before.count() and comments[0] - comments[1] == report["order_reviews"] > 0
    assert after.drop("review_comment").exceptAll(before.drop("review_comment")).isEmpty()
    assert read_table(spark, first, "dim_customer").where("customer_unique_id IS NULL").count() == report["dim_customer"] > 0

    read_table(spark, folder, "shop_orders").write.parquet(f"{first}/shop_orders.parquet")
    again = jobs.inactive_buyer_erasure(spark, first, target=second)
    assert {r.rows_changed for r in read_table(spark, second, "erasure_report").collect()} == {0}
    assert again.exceptAll(read_table(spark, first, "shoppers")).isEmpty()


def test_unloaded_lines_and_discrepancies_are_written(spark, tmp_path):
    folder = data_dir("odd")
    report = {r.outcome: r.item_rows for r in jobs.fact_load_audit(spark, folder, str(tmp_path / "lines")).collect()}
    assert sum(report.values()) == read_table(spark, folder, "order_items").count()
    stored = spark.read.parquet(str(tmp_path / "lines")).groupBy("outcome").count().collect()
    assert dict(map(tuple, stored)) == {k: v for k, v in report.items() if k in audit.NOT_LOADED}
    compared = jobs.payment_reconciliation(spark, folder, str(tmp_path / "discrepancies"))
    assert spark.read.parquet(str(tmp_path / "discrepancies")).count() == compared.where("outcome <> 'matched'").count() > 0


def test_reports_on_empty_tables(spark, tmp_path):
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews", "shoppers", "products"):
        read_table(spark, data_dir("odd"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.payment_reconciliation, jobs.payment_mix, jobs.instalment_report, jobs.payment_allocation, jobs.seller_scorecard, jobs.review_score_by_delay,
                jobs.fact_load_audit, jobs.daily_order_backlog, jobs.revenue_change_drivers, jobs.inactive_buyer_erasure):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__
