"""Cheaper, approximate versions of the exact jobs, each with a documented error bound."""
