"""mercato: a PySpark sales warehouse for marketplace order exports.

The library loads raw exports (orders, order lines, buyers, products, sellers and
category translations), builds a star schema of date, customer and product
dimensions around an order-line fact, and answers OLAP, monitoring and analytics
questions on it.  Every job is a Spark DataFrame plan, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
