"""Test data quality checks and column profiles."""

import pytest
from matinee.quality.checks import NoDuplicateRows, Relationship, Unique, run_checks
from tests.compare import rows


def test_relationship_duplicate_row_and_composite_key_checks(frame):
    df = frame(
        [(1, 1), (1, 1), (2, None), (2, None), (2, None), (None, 3)],
        "film_id long, actor_id long",
    )
    checks = [
        Relationship("film_id", frame([(1,), (1,)], "film_id long")),
        NoDuplicateRows(),
        Unique("film_id", "actor_id"),
    ]
    assert rows(run_checks(df, checks)) == [
        ("relationship", "film_id", 6, 3),
        ("repeated_rows", "*", 6, 3),
        ("unique", "film_id,actor_id", 6, 1),
    ]
