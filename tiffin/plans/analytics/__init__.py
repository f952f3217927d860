"""Exact and approximate analytics queries on sales, bonuses and deliveries."""
