"""Parquet table definitions, write policies, and commits that update data and cursors atomically."""
