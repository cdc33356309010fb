"""Models on the warehouse: delivery lateness and time, revenue and demand forecasts,
customer segments.  Training and scoring run as Spark ML pipelines."""
