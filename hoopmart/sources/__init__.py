"""I/O layer: schema definitions, raw data sources and published Parquet tables."""
