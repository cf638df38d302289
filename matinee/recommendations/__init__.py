"""Rule-based film recommendations and their evaluation."""
