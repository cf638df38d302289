"""CSV exports of the raw tables.

An export has one directory per table, containing UTF-8 files with a header row and LF line endings.
Quotes inside quoted fields are doubled. An empty field is null and ``""`` is an empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matinee.sources.landing import land_tables
from matinee.sources.schemas import PRICE, TEXT, SourceTable
from matinee.storage.warehouse import Warehouse

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

PRICE_PATTERN = r"\A[-+]?\d{1,10}(\.\d{1,2}0*)?\z"


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the CSV export format."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, table: SourceTable) -> DataFrame:
    """Read a CSV export. A schema mismatch or malformed value fails the job that evaluates the result."""
    # Spark would parse "1,5" as 15 and "1.234" as 1.23, so read prices as strings and validate before casting.
    price_columns = [
        name for name, data_type in table.columns.items() if data_type == PRICE
    ]
    schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in price_columns else field
            for field in table.schema
        ]
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Only string columns can contain line breaks; files of tables without them stay splittable.
        multiLine=TEXT in table.columns.values(),
        # Spark reads any value equal to the null marker as null, so use a random marker that cannot match the data.
        nullValue=uuid4().hex,
    )
    df = reader.csv(path)
    for name in price_columns:
        parse_error = F.raise_error(
            F.concat(F.lit(f"Unreadable {table.name}.{name}: "), name)
        )
        df = df.withColumn(
            name,
            F.when(~F.col(name).rlike(PRICE_PATTERN), parse_error).otherwise(
                F.col(name).cast(PRICE)
            ),
        )
    return df


def load_exports(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports of the seven raw tables and profile each stored column to verify completeness."""
    return land_tables(
        lambda table: read_export(spark, f"{export_dir}/{table.name}", table),
        Warehouse(spark, warehouse_dir),
    )
