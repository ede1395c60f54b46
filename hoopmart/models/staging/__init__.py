"""Staging models: drop soft-deleted and null-key rows, rename columns, fill nulls and add labels."""
