"""Jobs for order follow-up, payments, audits, privacy and reference data, over staging tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import addresses, audit, backlog, drivers, orders, payments, privacy, revenue, sellers, star
from ..session import remove_scratch, scratch_path
from ..sources.parquet import read_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return star.sales_lines(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items"))


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current state with its value and payments, stored as a table."""
    tables = (read_table(spark, folder, t) for t in ("shop_orders", "order_items", "order_payments"))
    return _stored(orders.order_snapshot(*tables), "order-snapshot")


def person_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Address versions of each person, stored as a table."""
    customers = star.dim_customer(read_table(spark, folder, "shoppers"))
    return _stored(addresses.address_history(read_table(spark, folder, "shop_orders"), customers), "address-history")


def city_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Clean name of every spelling of a city."""
    return addresses.city_directory(read_table(spark, folder, "shoppers"), read_table(spark, folder, "merchants"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes by their share of revenue."""
    return revenue.product_classes(_lines(spark, folder))


def revenue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days with unusual revenue."""
    return revenue.revenue_alerts(_lines(spark, folder))


def instalment_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments due per month and payment type."""
    return revenue.receivables(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_payments"))


def payment_reconciliation(spark: SparkSession, folder: str, discrepancies: str | None = None) -> DataFrame:
    """Value and payments of every order; those that don't match are also written to a table, ``discrepancies``."""
    compared = _stored(payments.reconcile(*_tables(spark, folder, "order_items", "order_payments")), "reconciliation")
    compared.where("outcome <> 'matched'").write.parquet(discrepancies or scratch_path(spark, "payment-discrepancies"))
    return compared


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per month and payment type."""
    return payments.payment_mix(*_tables(spark, folder, "shop_orders", "order_payments"))


def instalment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per payment type and number of instalments."""
    return payments.instalment_report(read_table(spark, folder, "order_payments"))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Money received per order line and payment type, stored as a table."""
    return _stored(payments.allocate(*_tables(spark, folder, "order_items", "order_payments")), "payment-allocation")


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures of each seller."""
    return sellers.seller_scorecard(_lines(spark, folder), read_table(spark, folder, "order_reviews"))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores by days of delay."""
    return sellers.review_score_by_delay(*_tables(spark, folder, "shop_orders", "order_reviews"))


def fact_load_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Outcome of the load of every order line; lines that the fact lacks are written to a table, ``quarantine``."""
    lines = audit.line_outcomes(*_tables(spark, folder, "shop_orders", "order_items"))
    missing = lines.where(F.col("outcome").isin(*audit.NOT_LOADED)).drop("copies")
    missing.write.parquet(quarantine or scratch_path(spark, "lines-not-loaded"))
    return audit.fact_load_audit(lines)


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders per day and stage."""
    return backlog.order_backlog(read_table(spark, folder, "shop_orders"))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly changes in revenue per product, seller, category and buyer state."""
    return drivers.revenue_drivers(*_tables(spark, folder, "shop_orders", "order_items", "shoppers", "products"))


def inactive_buyer_erasure(spark: SparkSession, folder: str, before: str = "2017-05-01 00:00:00", target: str | None = None) -> DataFrame:
    """Erase buyers inactive since ``before``; returns their table as it is afterwards.

    The folder ``target`` receives the new ``shoppers``, ``order_reviews`` and ``dim_customer``, and
    ``erasure_report`` with the rows changed in each.  The list of erased persons is removed again.
    """
    shoppers, orders_, reviews = _tables(spark, folder, "shoppers", "shop_orders", "order_reviews")
    target, list_path = target or scratch_path(spark, "erased"), scratch_path(spark, "inactive")
    privacy.inactive_persons(shoppers, orders_, before).write.parquet(f"{list_path}/persons")
    persons = spark.read.parquet(f"{list_path}/persons")
    privacy.erased_orders(shoppers, orders_, persons).write.parquet(f"{list_path}/orders")
    order_ids, dimension = spark.read.parquet(f"{list_path}/orders"), star.dim_customer(shoppers)

    new = {"shoppers": privacy.erase_buyers(shoppers, persons), "order_reviews": privacy.erase_comments(reviews, order_ids), "dim_customer": privacy.erase_buyers(dimension, persons)}
    for name, table in new.items():
        table.write.parquet(f"{target}/{name}.parquet")
    changed = {
        "shoppers": shoppers.join(persons, privacy.PERSON, "left_semi"),
        "order_reviews": reviews.where("review_comment IS NOT NULL").join(order_ids, "order_id", "left_semi"),
        "dim_customer": dimension.join(persons, privacy.PERSON, "left_semi"),
    }
    report = reduce(DataFrame.unionAll, [rows.agg(F.lit(name).alias("table"), F.count("*").alias("rows_changed")) for name, rows in changed.items()])
    report.write.parquet(f"{target}/erasure_report.parquet")
    remove_scratch(spark, list_path)
    return read_table(spark, target, "shoppers")
