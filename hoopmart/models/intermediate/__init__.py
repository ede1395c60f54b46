"""Intermediate tables: staged rows joined across sources, with team names resolved to codes."""
