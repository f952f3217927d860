"""Reports that aggregate typed rows into metrics. They take and return DataFrames and write no warehouse tables."""
