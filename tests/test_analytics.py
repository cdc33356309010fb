"""Analytics against reference SQL, and the approximate ones against exact answers."""

import pytest
from compare import data_dir, duck, rows_of_spark, rows_of_sql

from mercato.jobs import analytics as jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_buyers_within_five_percent(spark, scale):
    from mercato.plans.sqlref import DIM_CUSTOMER_CTE, LINES_CTE, with_ctes

    folder = data_dir(scale)
    got = dict(rows_of_spark(jobs.approx_distinct_buyers_by_month(spark, folder)))
    exact = dict(
        rows_of_sql(
            duck(folder),
            with_ctes(LINES_CTE, DIM_CUSTOMER_CTE)
            + """SELECT strftime(day, '%Y%m'), count(DISTINCT customer_unique_id)
                 FROM lines l JOIN dim_customer c ON l.customer_id = c.customer_key GROUP BY 1""",
        )
    )
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    from mercato.plans.sqlref import LINES_CTE, with_ctes

    folder = data_dir(scale)
    values = sorted(
        v
        for (v,) in rows_of_sql(
            duck(folder),
            with_ctes(LINES_CTE) + "SELECT sum(revenue) FROM lines GROUP BY order_id HAVING sum(revenue) IS NOT NULL",
        )
    )
    n = len(values)
    for q, v in rows_of_spark(jobs.approx_order_value_quantiles(spark, folder)):
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_are_the_heavy_hitters(spark, scale):
    from mercato.plans.sqlref import LINES_CTE, with_ctes

    folder = data_dir(scale)
    counts = dict(rows_of_sql(duck(folder), with_ctes(LINES_CTE) + "SELECT product_id, count(*) FROM lines GROUP BY 1"))
    n = sum(counts.values())
    got = dict(rows_of_spark(jobs.approx_top_products(spark, folder)))
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert p not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample_sizes(spark, scale):
    from mercato.plans.sqlref import DIM_CUSTOMER_CTE, LINES_CTE, with_ctes

    folder = data_dir(scale)
    population = dict(
        rows_of_sql(
            duck(folder),
            with_ctes(LINES_CTE, DIM_CUSTOMER_CTE)
            + """SELECT customer_state, count(DISTINCT order_id)
                 FROM lines l JOIN dim_customer c ON l.customer_id = c.customer_key GROUP BY 1""",
        )
    )
    sample = rows_of_spark(jobs.stratified_order_sample(spark, folder))
    ids = [o for o, _ in sample]
    assert len(ids) == len(set(ids))
    for state, n in population.items():
        k = sum(1 for _, s in sample if s == state)
        assert abs(k - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1
