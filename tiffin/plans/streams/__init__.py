"""Queries that run the loads as streaming jobs."""
