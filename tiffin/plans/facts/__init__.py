"""Queries that load the sales and courier fact tables."""
