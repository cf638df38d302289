"""Storage for published tables and intermediate results."""
