"""Models trained on rental history and film descriptions."""
