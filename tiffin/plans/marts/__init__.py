"""Queries that build the payout marts and reports on top of them."""
