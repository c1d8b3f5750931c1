"""Writers for Parquet tables (replace, append and upsert), CSV exports and SQL databases."""
