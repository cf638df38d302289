"""Scheduled incremental table refreshes that recompute only the data affected by new rows."""
