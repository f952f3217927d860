"""Column expressions for JSON values, timezone-naive timestamps and payout rules."""
