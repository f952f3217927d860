"""Queries that read, paginate and reshape source rows without loading them."""
