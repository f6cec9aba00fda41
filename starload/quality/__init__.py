"""Read-only data quality checks on the source data and the warehouse tables."""
