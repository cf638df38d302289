"""Dependency-ordered builds and documentation for the warehouse models."""
