"""Data quality reports for the raw tables and warehouse models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.joins import union_all
from matinee.quality.checks import (
    WHOLE_ROW,
    Check,
    NoDuplicateRows,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from matinee.sources.schemas import OPERATIONAL_TABLES, SourceTable
from matinee.sources.tables import Sources

# Maps each foreign key column to the table it references.
PARENT_TABLES = {
    "customer_id": "store_customer",
    "rental_id": "rental",
    "inventory_id": "inventory",
    "film_id": "film",
}


def check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``check_name`` (e.g. ``customer_id_unique``), ``rows_checked``, ``failures`` and ``passed`` per check."""
    check_name = F.concat_ws(
        "_", F.nullif(F.col("column_name"), F.lit(WHOLE_ROW)), "check_name"
    )
    passed = F.col("failures") == 0
    return run_checks(df, checks).select(
        check_name.alias("check_name"),
        "rows_checked",
        "failures",
        passed.alias("passed"),
    )


def audit_sources(sources: Sources) -> DataFrame:
    """Count nulls, duplicate first-column values, orphaned foreign keys and duplicate rows in each raw table."""
    results = union_all(
        run_checks(sources.table(table.name), _build_checks(table, sources)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in OPERATIONAL_TABLES
    )
    return results.select(
        "check_name", "table_name", "column_name", "rows_checked", "failures"
    )


def _build_checks(table: SourceTable, sources: Sources) -> list[Check]:
    foreign_key_checks = [
        Relationship(column, sources.table(parent))
        for column, parent in PARENT_TABLES.items()
        if column in table.columns and parent != table.name
    ]
    return [
        *map(NotNull, table.columns),
        Unique(table.first_column),
        *foreign_key_checks,
        NoDuplicateRows(),
    ]


def source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the raw tables for nulls, duplicates and orphaned foreign keys before building models on them."""
    return audit_sources(Sources.read(spark, source_dir))
