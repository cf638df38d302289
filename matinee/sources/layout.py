"""Storage layout of the raw tables, partitioned by the month of each timestamp column.

Spark does not use Parquet statistics for TIMESTAMP_NTZ columns, so filtering by period or for recent
loads would scan the whole table. Monthly partitions allow partition pruning instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.sources.schemas import SourceTable

MONTH_COLUMNS = {"loaded_at": "loaded_in", "rental_date": "rented_in"}

# Sequence number of the feed merge that last wrote the rental; null if no merge has written it.
MERGE_COLUMN = "merge"

METADATA_COLUMNS = (*MONTH_COLUMNS.values(), MERGE_COLUMN)


def month_partition(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def partition_columns(table: SourceTable) -> tuple[str, ...]:
    return tuple(
        month_col
        for time_col, month_col in MONTH_COLUMNS.items()
        if time_col in table.columns
    )


def partition_by_month(df: DataFrame) -> DataFrame:
    """Add the month partition columns and rebalance so that each partition gets a few evenly sized files."""
    month_exprs = {
        month_col: month_partition(time_col)
        for time_col, month_col in MONTH_COLUMNS.items()
        if time_col in df.columns
    }
    return (
        df.withColumns(month_exprs).hint("rebalance", *month_exprs)
        if month_exprs
        else df
    )
