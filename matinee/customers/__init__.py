"""Customer analytics: rental history, preferences, lifecycle and value."""
