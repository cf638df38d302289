"""Data catalog and quality reports for the warehouse models, derived from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.joins import union_all
from matinee.plans.build import build_models
from matinee.plans.models import MODELS
from matinee.quality.audits import check_report
from matinee.quality.profiles import profile_columns
from matinee.storage.table import StoredTable
from matinee.storage.warehouse import Warehouse


def describe_table(table: StoredTable) -> DataFrame:
    """Return one row per column with its stored description and owner, and its null and duplicate id counts."""
    df = table.read()
    descriptions = F.lit([table.spec.columns.get(name) for name in df.columns])
    profile = profile_columns(
        df, count_values_of=[name for name in df.columns if name.endswith("_id")]
    )
    return profile.select(
        F.lit(table.spec.name).alias("model"),
        "column_name",
        "position",
        "row_count",
        "null_count",
        F.col("repeated_values").alias("repeated_ids"),
        F.element_at(descriptions, F.col("position")).alias("description"),
        F.lit(table.spec.owner).alias("owner"),
    )


def describe_models(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Document the models that already exist in a warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [warehouse.open(name) for name in MODELS if warehouse.holds(name)]
    if not tables:
        raise FileNotFoundError(f"No model has been built in {warehouse_dir}.")
    return union_all(map(describe_table, tables))


def model_catalog(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the models and report each column's description, owner, null count and duplicate id count."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_models(spark, source_dir, warehouse.path)
    return describe_models(spark, warehouse.path)


def check_table(
    spark: SparkSession, warehouse_dir: str, table: str, as_model: str | None = None
) -> DataFrame:
    """Run a model's declared checks on any stored table."""
    return check_report(
        Warehouse(spark, warehouse_dir).read(table),
        MODELS[as_model or table].spec.checks,
    )
