"""Readers for source data: Parquet tables, CSV files, zipped shapefiles and SQL databases."""
