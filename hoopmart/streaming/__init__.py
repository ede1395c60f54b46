"""Streaming jobs that update tables between refreshes from incoming Parquet files.

Every job produces the same result regardless of arrival order and batch size, never drops late
data, and recovers from a restart without losing or duplicating rows.
"""
