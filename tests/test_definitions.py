"""Tests that jobs with exact results match their reference SQL definitions."""

import pytest

from matinee.cli import JOBS
from matinee.definitions import PACKAGE_DIR, definition
from tests.compare import rows
from tests.tables import make_edge_case_tables, nullify_optional_columns, write_tables

SQL_DEFINITION_NAMES = {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
EXACT_JOBS = {job.__name__: job for job in JOBS if job.__name__ in SQL_DEFINITION_NAMES}


@pytest.fixture(scope="module")
def source_dirs(tmp_path_factory, awkward_dir, sample_dirs) -> dict[str, str]:
    dataset = make_edge_case_tables()
    variants = {
        "empty": {},
        "nulls": nullify_optional_columns(dataset),
        "repeats": dataset
        | {
            table: dataset[table] + dataset[table][::3]
            for table in ("film_category", "film_actor")
        },
    }
    variant_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in variants.items()
    }
    return {"awkward": awkward_dir, "sample": sample_dirs["tiny"], **variant_dirs}


def test_reports_all_source_checks_for_empty_tables(spark, source_dirs):
    checks_df = EXACT_JOBS["source_checks"](spark, source_dirs["empty"])
    assert rows(checks_df, "rows_checked", "failures") == [(0, 0)] * 41
