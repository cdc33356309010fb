"""DataFrame plans: the star schema, its reports, the daily monitor and analytics."""
