"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from matinee.cli import build_parser, main
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("matinee.cli.build_session", lambda: spark)


def test_exposes_job_parameters_as_cli_options(spark, tables, tmp_path):
    source_dir = tables(
        rental=[
            (1, 1, 1, "2010-05-01", "2010-05-01"),
            (2, 1, 1, "2005-05-01", "2005-05-01"),
        ],
        inventory=[(1, 7)],
        film_category=[(7, 3)],
    )
    period_args = ["--start", "2010-01-01", "--end", "2010-12-31 23:59:59"]
    assert (
        main(
            [
                "category_top_films",
                "--source-dir",
                source_dir,
                *period_args,
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [(3, 7, 1, 1)]


def test_parses_boolean_flags_and_list_options():
    parse = build_parser().parse_args
    assert parse(
        [
            "refresh_lifecycle",
            "--source-dir",
            "in",
            "--warehouse-dir",
            "out",
            "--full-refresh",
        ]
    ).full_refresh
    backfill_args = parse(
        [
            "film_rankings_incremental",
            "--source-dir",
            "in",
            "--cutoffs",
            "2006-01-01",
            "2006-02-01",
        ]
    )
    assert backfill_args.cutoffs == [datetime(2006, 1, 1), datetime(2006, 2, 1)]
