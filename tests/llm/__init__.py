"""Tests for the text preprocessing operators, using brute-force references, round trips and held-out data."""
