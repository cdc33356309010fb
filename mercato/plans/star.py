"""The star schema: date, customer and product dimensions around an order-line fact.

Sales lines are every pair of an order-line row and an order row with the same
``order_id`` and a purchase time.  Exports are not de-duplicated: an order exported
twice (for instance once as ``shipped`` and once as ``delivered``) gives each of its
lines twice, once per status, exactly as the source tables say.

The orders-to-lines join is the one large-to-large join of the warehouse; it shuffles
both sides on ``order_id``, a key no single value dominates (each order has only its
own lines).  Dimension builds are partial aggregates.  Nothing here collects data to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import calendar as cal
from ..operators.dedup import smallest_row_per_key
from ..operators.ids import consecutive_ids
from ..operators.joins import bounded_broadcast
from ..schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_ROW, FACT_SALES, cast_to
from .sqlref import DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE, LINES_CTE, with_ctes

# Fact order used for the surrogate key.
FACT_ID_ORDER = (
    "date_key",
    "order_id",
    "product_key",
    "order_status",
    "unit_price",
    "revenue",
    "delivered_date_key",
    "customer_key",
)

# Purchase day as a date, kept beside the fact's own columns where it is read from staging.
FACT_DATE = "purchase_date"

# The category translation table is a fixed lookup list; it is broadcast only after
# this bound is proven.
TRANSLATION_MAX_ROWS = 100_000


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines joined to their order rows, with the line's day and revenue.

    Columns: every order column, the item columns, ``day`` (calendar date of the
    purchase time, as written, no time zone) and ``revenue`` = price + freight
    (null when either is null).  Catalyst prunes the columns a report does not read.
    """
    o = orders.where(F.col("order_purchase_timestamp").isNotNull())
    i = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )
    return o.join(i, "order_id").withColumns(
        {
            "day": F.to_date("order_purchase_timestamp"),
            "revenue": (F.col("price") + F.col("freight_value")).cast("decimal(10,2)"),
        }
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Distinct calendar days of non-null purchase times (one column, ``full_date``)."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(F.to_date("order_purchase_timestamp").alias("full_date"))
        .distinct()
    )


def dim_date(orders: DataFrame, week_mode: str = "monday") -> DataFrame:
    """One row per day with an order, with its calendar attributes.

    Days are made distinct first, so the attributes are computed once per day rather
    than once per order.
    """
    cols = cal.calendar_columns(F.col("full_date"), week_mode)
    return cast_to(order_days(orders).select(*[c.alias(n) for n, c in cols.items()]), DIM_DATE)


def week_numbers(orders: DataFrame) -> DataFrame:
    """Each order day with its week number under the three numbering rules."""
    d = F.col("full_date")
    return order_days(orders).select(
        "full_date",
        cal.week_number(d, "monday").alias("week_monday"),
        cal.week_number(d, "first4").alias("week_first4"),
        cal.week_number(d, "iso").alias("week_iso"),
    )


def customer_rows(customers: DataFrame) -> DataFrame:
    """Buyer records under the dimension's column names (all rows, repeats kept)."""
    return customers.select(
        F.col("customer_id").alias("customer_key"),
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per buyer record id; conflicting rows resolve to the smallest tuple."""
    return cast_to(smallest_row_per_key(customer_rows(customers), ["customer_key"]), DIM_CUSTOMER)


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with its English category name (null when untranslated)."""
    one = smallest_row_per_key(
        products.select(
            "product_id",
            "product_category_name",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        ["product_id"],
    )
    names = bounded_broadcast(
        smallest_row_per_key(
            translation.select("product_category_name", "product_category_name_english"),
            ["product_category_name"],
        ),
        TRANSLATION_MAX_ROWS,
    )
    joined = one.join(names, "product_category_name", "left")
    return cast_to(
        joined.select(
            F.col("product_id").alias("product_key"),
            F.col("product_category_name").alias("category_name"),
            F.col("product_category_name_english").alias("category_name_english"),
            F.col("product_weight_g").alias("weight_g"),
            F.col("product_length_cm").alias("length_cm"),
            F.col("product_height_cm").alias("height_cm"),
            F.col("product_width_cm").alias("width_cm"),
        ),
        DIM_PRODUCT,
    )


def fact_columns(lines: DataFrame, keep_date: bool = False) -> DataFrame:
    """The fact's columns (without ``fact_id``) from sales lines; ``keep_date`` adds the purchase day as a date."""
    return cast_to(
        lines.select(
            cal.date_key("day").alias("date_key"),
            cal.date_key(F.to_date("order_delivered_customer_date")).alias("delivered_date_key"),
            "order_id",
            "order_status",
            F.col("product_id").alias("product_key"),
            F.lit(1).alias("quantity"),
            F.col("price").alias("unit_price"),
            "revenue",
            F.col("customer_id").alias("customer_key"),
            F.col("day").alias(FACT_DATE),
        ),
        T.StructType([*FACT_ROW.fields, T.StructField(FACT_DATE, T.DateType())]) if keep_date else FACT_ROW,
    )


def fact_rows(orders: DataFrame, items: DataFrame, keep_date: bool = False) -> DataFrame:
    """Fact rows, one per sales line, without the surrogate key.

    Reports read this: none of them needs ``fact_id``, and numbering costs a shuffle.
    With ``keep_date``, their day filters also reach the scan of the order table.
    """
    return fact_columns(sales_lines(orders, items), keep_date)


def surrogate_key(fact: DataFrame, order_by=FACT_ID_ORDER, start: int = 1) -> DataFrame:
    """Give fact rows a consecutive ``fact_id`` from ``start`` in ``order_by`` order.

    The result reads a stored copy that is clustered by day.
    """
    return cast_to(consecutive_ids(fact, order_by, "fact_id", start), FACT_SALES)


def fact_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The sales fact with its surrogate key."""
    return surrogate_key(fact_rows(orders, items))


class Warehouse:
    """The four star tables, built on first use.

    ``Warehouse.from_staging`` gives a lazily evaluated star over staging tables (each
    table is planned only when a report asks for it, and its fact has no ``fact_id``);
    ``Warehouse.load`` reads a star stored by ``build_warehouse``.
    """

    def __init__(self, builders: dict):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date")

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product")

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales")

    @classmethod
    def from_staging(
        cls,
        orders: DataFrame,
        items: DataFrame,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
        translation: DataFrame | None = None,
        with_fact_id: bool = False,
    ) -> "Warehouse":
        """A lazily evaluated star over staging tables."""
        return cls(
            {
                "dim_date": lambda: dim_date(orders),
                "dim_customer": lambda: dim_customer(customers),
                "dim_product": lambda: dim_product(products, translation),
                "fact_sales": (lambda: fact_sales(orders, items)) if with_fact_id else (lambda: fact_rows(orders, items)),
            }
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> "Warehouse":
        """A star from given DataFrames."""
        return cls({name: (lambda df=df: df) for name, df in tables.items()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Warehouse":
        """The star stored by ``build_warehouse`` under ``path``.

        Its fact keeps the month partition column, so reports' day filters prune folders.
        """
        base = path.rstrip("/")
        return cls(
            {name: (lambda n=name: read_star_table(spark, base, n, keep_partition=True)) for name in STAR_TABLES}
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in STAR_TABLES}


STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_sales")


FACT_PARTITION = "yyyymm"


def read_star_table(spark: SparkSession, base: str, name: str, keep_partition: bool = False) -> DataFrame:
    """One stored star table with its declared columns.

    With ``keep_partition`` the stored fact keeps its month partition column
    (``yyyymm``, an int) so day filters can also prune month folders.
    """
    from ..schemas import STAR

    raw = spark.read.parquet(f"{base}/{name}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR[name].fields]
    if keep_partition and FACT_PARTITION in raw.columns:
        cols.append(F.col(FACT_PARTITION).cast("int").alias(FACT_PARTITION))
    return raw.select(*cols)


# Reference SQL (DuckDB) for the star tables -------------------------------------------

_DAYS = "days AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)"

DIM_DATE_SQL = with_ctes(_DAYS) + """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key, d AS full_date,
       CAST(year(d) AS INT) AS year, 'Q' || quarter(d) AS quarter, CAST(month(d) AS INT) AS month,
       strftime(d, '%B') AS month_name, CAST(day(d) AS INT) AS day,
       CAST(strftime(d, '%W') AS INT) AS week_no, strftime(d, '%Y%m') AS yyyymm, true AS mtd_flag,
       strftime(d, '%A') AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM days"""

WEEK_NUMBER_SQL = with_ctes(_DAYS) + """
SELECT d AS full_date, CAST(strftime(d, '%W') AS INT) AS week_monday,
       CAST(strftime(d, '%W') AS INT)
         + CASE WHEN isodow(date_trunc('year', d)) BETWEEN 2 AND 4 THEN 1 ELSE 0 END AS week_first4,
       CAST(weekofyear(d) AS INT) AS week_iso
FROM days"""

DIM_CUSTOMER_SQL = with_ctes(DIM_CUSTOMER_CTE) + "SELECT * FROM dim_customer"

DIM_PRODUCT_SQL = with_ctes(DIM_PRODUCT_CTE) + "SELECT * FROM dim_product"

_FACT_COLS = """CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INT) AS date_key,
       CAST(strftime(CAST(order_delivered_customer_date AS DATE), '%Y%m%d') AS INT) AS delivered_date_key,
       order_id, order_status, product_id AS product_key, 1 AS quantity, price AS unit_price,
       revenue, customer_id AS customer_key"""

# fact_sales leaves open which row gets which id, so it is compared without fact_id.
FACT_ROWS_SQL = with_ctes(LINES_CTE) + f"SELECT {_FACT_COLS} FROM lines"

SURROGATE_KEY_SQL = with_ctes(LINES_CTE, f"f AS (SELECT {_FACT_COLS} FROM lines)") + """
SELECT row_number() OVER (ORDER BY date_key NULLS FIRST, order_id NULLS FIRST, product_key NULLS FIRST,
         order_status NULLS FIRST, unit_price NULLS FIRST, revenue NULLS FIRST,
         delivered_date_key NULLS FIRST, customer_key NULLS FIRST) AS fact_id, *
FROM f"""
