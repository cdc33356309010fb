"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare plans with.

Views are the staging tables under their own names.  Exact rounding is written in
integer cents, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

# Sales lines: order lines joined to order rows with a purchase time.
LINES_CTE = """lines AS (
  SELECT o.order_id, o.customer_id, o.order_status,
         o.order_purchase_timestamp AS ts,
         CAST(o.order_purchase_timestamp AS DATE) AS day,
         o.order_approved_at, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
         i.price, i.freight_value, i.price + i.freight_value AS revenue
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL)"""

DIM_CUSTOMER_CTE = """dim_customer AS (
  SELECT customer_id AS customer_key, customer_unique_id, customer_zip_code_prefix,
         customer_city, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
          customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST,
          customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
        FROM shoppers)
  WHERE rn = 1)"""

DIM_PRODUCT_CTE = """dim_product AS (
  SELECT p.product_id AS product_key, p.product_category_name AS category_name,
         c.product_category_name_english AS category_name_english,
         p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
         p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_category_name NULLS FIRST, product_weight_g NULLS FIRST,
          product_length_cm NULLS FIRST, product_height_cm NULLS FIRST,
          product_width_cm NULLS FIRST) AS rn
        FROM products) p
  LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
  WHERE p.rn = 1)"""


def rounded(num: str, den: str, times: int = 1) -> str:
    """SQL for ``num * times / den`` rounded half away from zero to 2 places, as a double.

    ``num`` and ``den`` are decimals with at most two places, or integers.  Null when
    ``den`` is 0 or either side is null.
    """
    n = f"CAST(ROUND(({num}) * 100) AS HUGEINT)"
    d = f"CAST(ROUND(({den}) * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {times * 100} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
