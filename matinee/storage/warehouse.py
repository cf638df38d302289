"""Access to the stored tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from matinee.storage.scratch import scratch_path
from matinee.storage.table import StoredTable, TableSpec


class Warehouse:
    """The tables under one root path. If no path is given, they last only for the application's lifetime."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "warehouse")

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{spec.name}", spec)

    def open(self, name: str) -> StoredTable:
        """Open an existing table, loading its key and documentation from stored metadata."""
        return StoredTable(self.spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self.table(TableSpec(name, description="")).exists()

    def read(self, name: str) -> DataFrame:
        return self.open(name).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` if the table's checks pass, and return the new snapshot."""
        return self.table(spec).replace(df)

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the streaming query that maintains a table."""
        return f"{self.path}/{spec.name}/checkpoint"


def read_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Read a stored table for inspection or for export as plain Parquet."""
    return Warehouse(spark, warehouse_dir).read(table)


def compact_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Compact a stored table fragmented by repeated appends or upserts, without changing its rows."""
    return Warehouse(spark, warehouse_dir).open(table).compact()
