"""Batch jobs that move data through the bronze, silver, gold, warehouse and report layers."""
