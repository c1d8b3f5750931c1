"""Data quality checks for source data, rejected rows and warehouse tables."""
