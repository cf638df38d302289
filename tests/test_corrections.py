"""Tests that incremental refreshes match a full rebuild after hourly exports correct rentals. All data is synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from matinee.definitions import definition
from matinee.incremental.rankings import refresh_film_rankings
from matinee.plans.refresh import refresh_models
from matinee.sources.feed import rental_feed_merge
from matinee.sources.history import rental_history, rentals_as_of
from tests.compare import assert_matches_sql, rows
from tests.stops import Stopped, stop_before_commit
from tests.tables import make_edge_case_tables, write_table


def make_change_row(change_id: int, exported_at: str, *values) -> tuple:
    fields = dict(
        zip(("rental_id", "customer_id", "inventory_id", "rental_date"), values)
    )
    return change_id, exported_at, json.dumps(fields, default=str)


def assert_equals_full_build(df, name: str, source_dir: str) -> None:
    merge_query = definition("rental_feed_merge")
    columns = ", ".join(df.columns)
    query = f"WITH rental AS ({merge_query}) SELECT {columns} FROM ({definition(name)})"
    assert assert_matches_sql(df, query, source_dir) > 0


@pytest.fixture
def chain() -> dict[str, list[tuple]]:
    """Return the edge-case tables with rental corrections added to the feed.

    Each correction changes only the customer, inventory item or date. One customer has all rentals reassigned.
    """
    dataset = make_edge_case_tables()
    rentals = [rental[:4] for rental in dataset["rental"]]
    walk_in_id = dataset["store_customer"][0][0]
    old_customer_id = dataset["store_customer"][1][0]
    dataset["rental_feed"] = [
        row
        for row in dataset["rental_feed"]
        if f'"customer_id": {old_customer_id},' not in str(row[2])
    ]
    updates = [
        (id_, walk_in_id, inventory_id, date)
        for id_, customer_id, inventory_id, date in rentals
        if customer_id == old_customer_id
    ]
    updates += [
        (id_, customer_id, dataset["inventory"][5][0], date)
        for id_, customer_id, _, date in rentals[100:140]
    ]
    updates += [
        (id_, customer_id, inventory_id, datetime(2004, 9, 1))
        for id_, customer_id, inventory_id, _ in rentals[140:150]
    ]
    dataset["rental_feed"] += [
        make_change_row(change_id, "2006-10-01", *values)
        for change_id, values in enumerate(updates, 100)
    ]
    return dataset


def test_history_supports_out_of_order_exports_and_as_of_queries(
    spark, tables, warehouse
):
    late_change = make_change_row(1, "2006-10-03", 7, 2)
    repeated_change = make_change_row(2, "2006-10-01", 7, 2)
    revert_change = make_change_row(3, "2006-10-02", 7, 1)
    rentals = [(7, 1, None, None, "2006-01-01"), (8, 1, None, None, "2006-01-01")]
    source_dir = tables(rental=rentals, rental_feed=[revert_change])
    assert rental_history(spark, source_dir, warehouse.path).count() == 2

    write_table(
        Path(source_dir, "rental_feed.parquet"),
        "rental_feed",
        [late_change, repeated_change, make_change_row(4, "2006-10-05", 9, 5)],
    )
    with stop_before_commit("rental_history"), pytest.raises(Stopped):
        rental_history(spark, source_dir, warehouse.path)
    loaded_at = datetime(2006, 1, 1)
    changed_at = datetime(2006, 10, 3)
    for _ in range(2):
        assert rows(
            rental_history(spark, source_dir, warehouse.path).drop(
                "inventory_id", "rental_date"
            )
        ) == [
            (7, 1, 1, None, loaded_at, changed_at),
            (7, 2, 2, 1, changed_at, changed_at),
            (7, 3, 1, 3, changed_at, None),
            (8, 1, 1, None, loaded_at, None),
            (9, 1, 5, 4, datetime(2006, 10, 5), None),
        ]
    assert rows(
        rentals_as_of(spark, warehouse.path, changed_at), "rental_id", "loaded_at"
    ) == [(7, changed_at), (8, loaded_at)]
