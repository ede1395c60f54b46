"""Test helpers for building synthetic league data and comparing Spark results with DuckDB."""
