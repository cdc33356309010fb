"""Sources: Parquet staging tables and CSV exports."""
