"""Queries that ingest the sources into the staging layer."""
