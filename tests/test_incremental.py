"""Tests that incremental runs are restartable, are idempotent and update only changed data."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from matinee.incremental.keywords import refresh_film_keywords
from matinee.incremental.rankings import refresh_film_rankings
from matinee.reports.categories import category_top_films_monthly
from tests.compare import rows

CUSTOMERS = [(1, 1), (2, 1), (3, 1), (4, 1)]
FIRST_LOAD = [
    (11, 1, None, "2006-01-10", "2006-01-10"),
    (12, 2, None, "2006-01-05", "2006-01-10"),
]
LATER_LOAD = [
    (13, 3, None, "2006-01-11", "2006-01-11"),
    (14, 2, None, "2006-01-10", "2006-01-11"),
]
LATE_PAYMENT = [(11, 4, "2.50", "2006-01-11")]

STALE_ROWS = [
    (1, None, datetime(2006, 1, 10)),
    (2, None, datetime(2006, 1, 5)),
    (3, None, datetime(2006, 1, 11)),
]
CURRENT_ROWS = [
    (1, Decimal("2.50"), datetime(2006, 1, 10)),
    (2, None, datetime(2006, 1, 10)),
    (3, None, datetime(2006, 1, 11)),
]
COMPARED_COLUMNS = ("customer_id", "total_revenue", "last_rental_date")


@pytest.fixture
def loads(tables) -> tuple[str, str]:
    return (
        tables(store_customer=CUSTOMERS, rental=FIRST_LOAD),
        tables(
            store_customer=CUSTOMERS,
            rental=FIRST_LOAD + LATER_LOAD,
            payment=LATE_PAYMENT,
        ),
    )


def test_reprocessing_month_overwrites_only_its_partition(spark, tables, warehouse):
    def write_rentals(*days):
        rentals = [
            (rental_id, 1, 1, f"2006-{day}", "2006-04-01")
            for rental_id, day in enumerate(days)
        ]
        return tables(rental=rentals, inventory=[(1, 7)], film_category=[(7, 1)])

    def collect_monthly_rows(df):
        return [
            (month.month, *values)
            for month, *values in rows(df, "rental_month", "rentals", "previous_rank")
        ]

    category_top_films_monthly(
        spark, write_rentals("01-31", "02-01", "03-01"), warehouse.path
    )
    partition_dirs = sorted(
        path.name for path in Path(warehouse.path).glob("*/data/*/month=*")
    )
    assert partition_dirs == [
        "month=2006-01-01",
        "month=2006-02-01",
        "month=2006-03-01",
    ]

    corrected_dir = write_rentals("01-30", "01-31", "02-01", "02-28")
    february_rerun_df = category_top_films_monthly(
        spark, corrected_dir, warehouse.path, month=datetime(2006, 2, 14)
    )
    assert collect_monthly_rows(february_rerun_df) == [
        (1, 1, None),
        (2, 2, 1),
        (3, 1, 1),
    ]
    march_rerun_df = category_top_films_monthly(
        spark, corrected_dir, warehouse.path, month=datetime(2006, 3, 1)
    )
    assert collect_monthly_rows(march_rerun_df) == [(1, 1, None), (2, 2, 1)]
