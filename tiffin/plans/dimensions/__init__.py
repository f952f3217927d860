"""Queries that load dimensions."""
