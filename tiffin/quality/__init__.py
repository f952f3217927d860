"""Data quality checks and profiling to run on the sources before their data is used."""
