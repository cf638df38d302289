"""Tests that lookups and upserts of a few keys avoid a full-table shuffle."""

import pytest

from matinee.operators import lookups
from matinee.storage.table import TableSpec
from tests.compare import rows
from tests.work import measured


def test_read_and_lookup_after_upsert_shuffle_only_candidate_rows(
    spark, warehouse, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_FROM_BYTES", 0)
    table = warehouse.table(TableSpec("numbers", "A value per id.", key=("id",)))
    table.replace(spark.range(20_000).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(0, 20_000, 200).selectExpr("id", "1 AS value"))
    with measured(spark) as metrics:
        assert rows(table.read().groupBy("value").count()) == [(0, 19_900), (1, 100)]
        actual = rows(table.rows_for(spark.range(0, 20_000, 100)))
    assert actual == [(id_, int(id_ % 200 == 0)) for id_ in range(0, 20_000, 100)]
    assert sum(map(sum, metrics.shuffles)) < 4000


@pytest.mark.parametrize("words", [1, 1024], ids=["overfull", "roomy"])
def test_prefilter_preserves_results_for_null_duplicate_and_narrower_type_keys(
    frame, monkeypatch, words
):
    monkeypatch.setattr(lookups, "FILTER_FROM_BYTES", 0)
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    stored_rows = [
        (id_, name) for id_ in (None, *range(-50, 50), 7) for name in (None, "a")
    ]
    keys = [*stored_rows[::3], (7, "a"), (7, "a"), (1000, None)]
    stored_df = frame(stored_rows, "id long, name string")
    keys_df = frame(keys, "id int, name string")
    for filter_fn, keep_matches in (
        (lookups.look_up, True),
        (lookups.leave_out, False),
    ):
        expected = [row for row in stored_rows if (row in keys) == keep_matches]
        assert sorted(
            rows(filter_fn(stored_df, keys_df, ["id", "name"])), key=str
        ) == sorted(expected, key=str)


def test_lookup_after_large_upsert_shuffles_only_requested_keys(
    spark, warehouse, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_FROM_BYTES", 0)
    table = warehouse.table(TableSpec("numbers", "A value per id.", key=("id",)))
    table.replace(spark.range(20_000).selectExpr("id", "0 AS value"))
    table.upsert(
        spark.range(0, 20_000, 2).selectExpr("id", "1 AS value"),
        cleared=spark.range(101, 102),
    )
    with measured(spark) as metrics:
        actual = rows(table.rows_for(spark.range(0, 20_000, 101)))
    assert actual == [
        (id_, int(id_ % 2 == 0)) for id_ in range(0, 20_000, 101) if id_ != 101
    ]
    assert sum(map(sum, metrics.shuffles)) < 3000
