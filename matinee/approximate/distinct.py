"""Approximate distinct counts that shuffle HyperLogLog sketches instead of raw ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.films.rankings import film_payments
from matinee.functions.calendar import first_of_month, month_start
from matinee.functions.numbers import money_sum, ratio
from matinee.reports.categories import categorise_rentals
from matinee.sources.tables import Sources
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# 2**14 registers: about 8 KB for a full sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

CATEGORY_MONTH_SKETCHES = TableSpec(
    name="category_month_sketches",
    description="Per category and month, the number of rentals and a fixed-size sketch of the renters.",
    key=("category_id", "rental_month"),
)


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def sketch_category_months(sources: Sources) -> DataFrame:
    """Count ``rentals`` and build an HLL sketch of ``renters`` per category and month."""
    return (
        categorise_rentals(sources)
        .dropna(subset=["customer_id", "rental_date"])
        .groupBy("category_id", month_start("rental_date").alias("rental_month"))
        .agg(F.count("*").alias("rentals"), _sketch("customer_id").alias("renters"))
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per category using only the monthly sketches."""
    cumulative_sketch = F.hll_union_agg("renters").over(
        Window.partitionBy("category_id").orderBy("rental_month")
    )
    return sketches.select(
        "category_id",
        "rental_month",
        "rentals",
        F.hll_sketch_estimate("renters").alias("customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def approx_category_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    from_month: datetime | None = None,
) -> DataFrame:
    """Estimate distinct customers per category from stored monthly sketches.

    Rebuilds all sketches by default. If ``from_month`` is set, upserts only that month and later ones.
    """
    sources = Sources.read(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(CATEGORY_MONTH_SKETCHES)
    if from_month is None:
        return estimate_reach_from_sketches(
            table.replace(sketch_category_months(sources))
        )
    recent_sources = sources.where("rental_date", ">=", first_of_month(from_month))
    return estimate_reach_from_sketches(
        table.upsert(sketch_category_months(recent_sources))
    )


def approx_film_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each film's exact revenue and approximate counts of paid rentals and paying customers."""
    sources = Sources.read(spark, source_dir)
    return (
        film_payments(sources)
        .groupBy("film_id")
        .agg(
            money_sum("amount").alias("amount"),
            F.hll_sketch_estimate(_sketch("rental_id")).alias("rentals"),
            F.hll_sketch_estimate(_sketch("customer_id")).alias("customers"),
        )
        .withColumn("amount_per_customer", ratio("amount", "customers"))
    )
