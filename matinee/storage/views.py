"""Catalog views that make each stored table's current snapshot queryable by name in SQL."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def define_view(
    spark: SparkSession,
    schema: str,
    name: str,
    warehouse_dir: str,
    columns: Sequence[str],
    key_columns: Sequence[str],
    base_paths: Sequence[str],
    upsert_paths: Sequence[str],
) -> None:
    """Atomically create or replace the view ``schema.name``, merging fully written base data and upserts on read."""
    select_list = ", ".join(map(quoted, columns))
    query = f"SELECT {select_list} FROM ({_build_union_sql(base_paths, select_list)}) AS stored"
    if upsert_paths:
        changes_sql = _build_union_sql(
            upsert_paths, f"{select_list}, _cleared, _version"
        )
        join_condition = " AND ".join(
            f"stored.{column} <=> changed.{column}"
            for column in map(quoted, key_columns)
        )
        latest_version_sql = (
            f"max(_version) OVER (PARTITION BY {', '.join(map(quoted, key_columns))})"
        )
        query = f"""
            {query} LEFT ANTI JOIN ({changes_sql}) AS changed ON {join_condition}
            UNION ALL
            SELECT {select_list} FROM (SELECT *, {latest_version_sql} AS _newest FROM ({changes_sql}))
            WHERE _version = _newest AND NOT _cleared
        """
    location = f"{warehouse_dir}/{schema}.db".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{location}'")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS {query}")


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _build_union_sql(paths: Sequence[str], select_list: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{quoted(path)}" for path in paths
    )
