"""Test that stored tables compress well, using synthetic rows."""

from pathlib import Path

from matinee.storage.table import TableSpec


def test_sequential_ids_and_timestamps_compress_below_one_byte_per_row(
    spark, warehouse
):
    rental_date_expr = (
        "timestamp_ntz'2006-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS rental_date"
    )
    rentals_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS rental_id", rental_date_expr
    )
    table = warehouse.table(TableSpec("rentals", "Rentals in the order of their ids."))
    assert rentals_df.exceptAll(table.replace(rentals_df)).isEmpty()
    assert (
        0
        < sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 200_000
    )
