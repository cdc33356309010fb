"""Load validation and table management against reference SQL and hand checks."""

import pytest
from compare import data_dir, duck, rows_of_spark, rows_of_sql, same_rows

from mercato.jobs import quality as jobs
from mercato.plans import quality, star
from mercato.schemas import FACT_SALES

CASES = [
    ("staging_quality_report", jobs.staging_quality_report, quality.STAGING_QUALITY_REPORT_SQL),
    ("duplicate_rows_report", jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    ("orders_quarantine", jobs.orders_quarantine, quality.ORDERS_QUARANTINE_SQL),
    ("key_constraints", jobs.key_constraints, quality.KEY_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    folder = data_dir(scale)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    problem = same_rows(got, want)
    assert problem is None, f"{name} on {scale}: {problem}"


def test_table_inventory_lists_every_column(spark):
    folder = data_dir("odd")
    rows = jobs.table_inventory(spark, folder).collect()
    con = duck(folder)
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"shop_orders", "order_items", "shoppers", "products", "merchants", "category_names"}
    for t, cols in by_table.items():
        n = con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        assert [c.position for c in cols] == list(range(len(cols)))
        assert all(c.row_count == n for c in cols)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("order_items", "price")] == "decimal(10,2)"
    assert types[("shop_orders", "order_purchase_timestamp")] == "timestamp_ntz"
    assert types[("order_items", "order_item_id")] == "int"


def test_table_preview_takes_smallest_ids(spark):
    folder = data_dir("odd")
    got = sorted(r.order_id for r in jobs.table_preview(spark, folder).collect())
    want = [r[0] for r in duck(folder).execute("SELECT order_id FROM shop_orders ORDER BY order_id LIMIT 10").fetchall()]
    assert got == want


def test_quarantine_and_clean_partition_the_input(spark):
    folder = data_dir("odd")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    clean, held = quality.split_orders(orders, spark.read.parquet(f"{folder}/shoppers.parquet"))
    assert same_rows(rows_of_spark(clean.unionByName(held.drop("reason"))), rows_of_spark(orders)) is None


def test_table_replace_twice_keeps_one_copy(spark, tmp_path):
    folder = data_dir("odd")
    target = str(tmp_path / "fact")
    first = rows_of_spark(jobs.table_replace(spark, folder, target))
    second = jobs.table_replace(spark, folder, target)
    assert same_rows(first, rows_of_spark(second)) is None
    assert second.columns == [f.name for f in FACT_SALES.fields]
    n = second.count()
    assert sorted(r.fact_id for r in second.select("fact_id").collect()) == list(range(1, n + 1))
    want = rows_of_sql(duck(folder), star.FACT_ROWS_SQL)
    assert same_rows(rows_of_spark(second.drop("fact_id")), want) is None
    assert any(p.name.startswith("yyyymm=") for p in (tmp_path / "fact").iterdir())


def test_warehouse_build_is_repeatable(spark, tmp_path):
    folder = data_dir("odd")
    target = str(tmp_path / "wh")
    a = sorted(rows_of_spark(jobs.warehouse_build(spark, folder, target)))
    b = sorted(rows_of_spark(jobs.warehouse_build(spark, folder, target)))
    assert a == b and len(a) == 4
    counts = dict(a)
    con = duck(folder)
    assert counts["fact_sales"] == len(rows_of_sql(con, star.FACT_ROWS_SQL))
    assert counts["dim_customer"] == len(rows_of_sql(con, star.DIM_CUSTOMER_SQL))


def test_sql_batch_continues_after_a_failure(spark):
    rows = jobs.sql_batch(spark, data_dir("odd")).orderBy("position").collect()
    assert [r.status for r in rows] == ["ok", "ok", "failed", "ok"]
    assert rows[1].row_count > 0 and rows[3].row_count > 0


def test_sql_query_binds_parameters(spark):
    rows = jobs.sql_query(spark, data_dir("odd")).collect()
    assert rows and all(r.orders <= r.order_rows for r in rows)


def test_sql_script_runs_as_one_compound_statement(spark):
    from mercato import sql as sqlmod

    sqlmod.register_tables({"shop_orders": spark.read.parquet(f"{data_dir('odd')}/shop_orders.parquet")})
    script = """
    -- a view, then a report on it; the statement separator inside the text stays intact
    CREATE OR REPLACE TEMP VIEW s AS SELECT order_status, 'a;b' AS tag FROM shop_orders;
    SELECT order_status, count(*) AS n, max(tag) AS tag FROM s GROUP BY order_status;
    """
    rows = sqlmod.sql_script(spark, script).collect()
    assert rows and all(r.tag == "a;b" for r in rows)
