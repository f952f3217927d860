"""Queries that validate and profile the sources."""
