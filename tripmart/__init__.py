"""Tripmart: a lakehouse for taxi trip records, built from Spark jobs."""

__version__ = "0.1.0"
