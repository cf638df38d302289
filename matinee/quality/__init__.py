"""Data quality checks and column profiling."""
