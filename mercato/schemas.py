"""Declared schemas of the staging tables and of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Staging tables, as the loading jobs receive them.
SHOP_ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

SHOPPERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

MERCHANTS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment", _S),
    ("review_created_at", _TS),
    ("review_answered_at", _TS),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

STAGING = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "merchants": MERCHANTS,
    "category_names": CATEGORY_NAMES,
}

# The five exports the warehouse is built from.
WAREHOUSE_INPUTS = ("shop_orders", "order_items", "shoppers", "products", "category_names")

# Star schema.
DIM_DATE = T.StructType(
    [
        T.StructField("date_key", _I, True),
        T.StructField("full_date", T.DateType(), True),
        T.StructField("year", _I, True),
        T.StructField("quarter", _S, True),
        T.StructField("month", _I, True),
        T.StructField("month_name", _S, True),
        T.StructField("day", _I, True),
        T.StructField("week_no", _I, True),
        T.StructField("yyyymm", _S, True),
        T.StructField("mtd_flag", T.BooleanType(), True),
        T.StructField("day_of_week", _S, True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

DIM_CUSTOMER = _struct(
    ("customer_key", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

DIM_PRODUCT = _struct(
    ("product_key", _S),
    ("category_name", _S),
    ("category_name_english", _S),
    ("weight_g", _I),
    ("length_cm", _I),
    ("height_cm", _I),
    ("width_cm", _I),
)

FACT_ROW = _struct(
    ("date_key", _I),
    ("delivered_date_key", _I),
    ("order_id", _S),
    ("order_status", _S),
    ("product_key", _S),
    ("quantity", _I),
    ("unit_price", _MONEY),
    ("revenue", _MONEY),
    ("customer_key", _S),
)

FACT_SALES = T.StructType([T.StructField("fact_id", _L, True), *FACT_ROW.fields])

STAR = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}


def cast_to(df, schema: T.StructType):
    """Select the schema's columns by name, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
