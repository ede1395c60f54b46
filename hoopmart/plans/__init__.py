"""Warehouse jobs: extraction, refresh, data quality checks, audits and report extracts."""
