"""Load validation: table inventory and preview, column profiles, duplicate keys, order
quarantine and the star's key constraints.

Profiles unpivot each table into (column, value) pairs so that every column's distinct
count comes out of one partial-then-final aggregate, instead of one distinct aggregate
per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import semi_or_anti


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, Spark type and the table's row count."""
    layout = spark.createDataFrame(
        [
            (name, pos, f.name, f.dataType.simpleString())
            for name, df in tables.items()
            for pos, f in enumerate(df.schema.fields)
        ],
        "table_name string, position int, column_name string, data_type string",
    )
    counts = _union(
        [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    )
    return layout.join(F.broadcast(counts), "table_name").orderBy("table_name", "position")


def table_preview(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a top-n, not a sort)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, blank texts and distinct non-null values of every column of one table."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = df.columns
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(c in text_cols).alias("is_text"),
                    )
                    for c in cols
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    blank = F.col("is_text") & F.regexp_like(F.col("value"), F.lit(r"^\s*$"))
    per = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.count(F.when(blank, 1)).alias("blank_count"),
        F.countDistinct("value").alias("distinct_count"),
    )
    return per.select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "blank_count", "distinct_count")


def staging_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of every table."""
    return _union([column_profile(n, df) for n, df in tables.items()])


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, and first-column keys on several rows or on several distinct rows.

    Distinct rows are counted with their multiplicity, then rolled up per key and
    overall, so the table is shuffled once by full row and once by key.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_key = rows.groupBy(key).agg(F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("_distinct") >= 2, 1)).alias("conflicting_keys"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_profile(n, df) for n, df in tables.items()])


MISSING_PURCHASE_TIME = "missing_purchase_time"
UNKNOWN_CUSTOMER = "unknown_customer"


def split_orders(orders: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): order rows the warehouse can use, and the rest with a reason.

    A row is quarantined without a purchase time, or else when its buyer id matches no
    buyer record.  Both parts together are the input, row for row.
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    tagged = orders.join(known, "customer_id", "left").select(*orders.columns, "_known")
    reason = (
        F.when(F.col("order_purchase_timestamp").isNull(), F.lit(MISSING_PURCHASE_TIME))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_CUSTOMER))
    )
    tagged = tagged.withColumn("reason", reason).drop("_known")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def key_constraints(dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations of the star's four primary keys and three foreign keys (one row each)."""

    def pk(name, table, df, col):
        dup = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        v = dup.select(
            (
                F.count(F.when(F.col(col).isNotNull() & (F.col("_n") >= 2), 1))
                + F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0))
            ).alias("violations")
        )
        return v.select(
            F.lit(name).alias("constraint_name"),
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col("violations").cast("long"),
        )

    def fk_total(name, col, dim, dim_col):
        rows = fact.select(col).where(F.col(col).isNotNull())
        orphans = semi_or_anti(rows, dim.select(F.col(dim_col).alias(col)), [col], keep_matches=False)
        return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("constraint_name"),
            F.lit("fact_sales").alias("table_name"),
            F.lit(col).alias("column_name"),
            "violations",
        )

    return _union(
        [
            pk("pk_dim_date", "dim_date", dim_date, "date_key"),
            pk("pk_dim_customer", "dim_customer", dim_customer, "customer_key"),
            pk("pk_dim_product", "dim_product", dim_product, "product_key"),
            pk("pk_fact_sales", "fact_sales", fact, "fact_id"),
            fk_total("fk_fact_date", "date_key", dim_date, "date_key"),
            fk_total("fk_fact_product", "product_key", dim_product, "product_key"),
            fk_total("fk_fact_customer", "customer_key", dim_customer, "customer_key"),
        ]
    )


# Reference SQL (DuckDB) -----------------------------------------------------------------


def _staging_schemas():
    from ..schemas import STAGING

    return STAGING


def _quality_sql() -> str:
    parts = []
    for table, schema in _staging_schemas().items():
        for f in schema.fields:
            text = isinstance(f.dataType, T.StringType)
            blank = f"count(*) FILTER (WHERE regexp_matches({f.name}, '^\\s*$'))" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, {blank} AS blank_count, "
                f"count(DISTINCT {f.name}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


STAGING_QUALITY_REPORT_SQL = _quality_sql()


def _duplicates_sql() -> str:
    parts = []
    for table, schema in _staging_schemas().items():
        key = schema.fields[0].name
        parts.append(
            f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}
     HAVING count(*) >= 2)) AS conflicting_keys"""
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicates_sql()

ORDERS_QUARANTINE_SQL = """
SELECT o.*, CASE WHEN o.order_purchase_timestamp IS NULL THEN 'missing_purchase_time'
                 ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE o.order_purchase_timestamp IS NULL
   OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)"""


def _key_constraints_sql() -> str:
    from .sqlref import DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE, LINES_CTE, with_ctes

    ctes = with_ctes(
        LINES_CTE,
        DIM_CUSTOMER_CTE,
        DIM_PRODUCT_CTE,
        """dim_date AS (SELECT DISTINCT CAST(strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS INT) AS date_key
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
fact AS (SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, product_id AS product_key,
  customer_id AS customer_key FROM lines)""",
    )
    return ctes + """
SELECT 'pk_dim_date' AS constraint_name, 'dim_date' AS table_name, 'date_key' AS column_name,
  (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'pk_dim_customer', 'dim_customer', 'customer_key',
  (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'pk_dim_product', 'dim_product', 'product_key',
  (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'pk_fact_sales', 'fact_sales', 'fact_id', 0
UNION ALL SELECT 'fk_fact_date', 'fact_sales', 'date_key',
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
UNION ALL SELECT 'fk_fact_product', 'fact_sales', 'product_key',
  (SELECT count(*) FROM fact f WHERE f.product_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key))
UNION ALL SELECT 'fk_fact_customer', 'fact_sales', 'customer_key',
  (SELECT count(*) FROM fact f WHERE f.customer_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key))"""


KEY_CONSTRAINTS_SQL = _key_constraints_sql()
