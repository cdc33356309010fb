"""Runnable jobs: each takes a SparkSession and the folder holding the staging tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame."""
