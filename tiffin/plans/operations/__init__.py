"""Queries that run, initialize, recover and validate the entire warehouse."""
