"""Reports on the most rented films in each category."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import with_films
from matinee.functions.calendar import first_of_month, timestamp_literal, month_start
from matinee.operators.ranking import top_k_per_group
from matinee.sources.layout import month_partition
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# The default reporting period. Both bounds are timestamps, so rentals after 00:00 on the last day are excluded.
PERIOD_START = datetime(2005, 1, 1)
PERIOD_END = datetime(2006, 6, 30)
TOP_FILMS = 10

CATEGORY_TOP_FILMS_MONTHLY = TableSpec(
    name="category_top_films_monthly",
    description="Each month's most rented films per category with their rank a month earlier, one folder per month.",
    key=("month",),
    partition_by=("month",),
)


def categorise_rentals(sources: Sources) -> DataFrame:
    """Return each rental with its ``film_id``, one row per ``category_id`` of that film."""
    return with_films(
        sources.rental,
        sources,
        copies=sources.inventory.join(sources.film_category, "film_id"),
    )


def count_rentals_per_category(sources: Sources, *period_cols: Column) -> DataFrame:
    """Count rentals per category and film, also grouping by ``period_cols`` if given."""
    per_film = with_films(sources.rental, sources).groupBy(*period_cols, "film_id")
    return attribute_counts_to_categories(
        per_film.agg(F.count("*").alias("rentals")), sources.film_category
    )


def attribute_counts_to_categories(
    film_counts: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Attribute each film's ``rentals`` once per ``film_category`` row. Only counts fan out, not rental rows."""
    mapping_counts = film_category.groupBy("film_id", "category_id").count()
    return (
        film_counts.join(mapping_counts, "film_id")
        .withColumn("rentals", F.col("rentals") * F.col("count"))
        .drop("count")
    )


def rank_top_films(
    counts: DataFrame, top: int = TOP_FILMS, period_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ``top`` films in each category by ``rentals``, breaking ties by lowest film id."""
    ranked = top_k_per_group(
        counts, [*period_cols, "category_id"], [F.desc("rentals"), "film_id"], top
    )
    return ranked.select(*period_cols, "category_id", "film_id", "rentals", "ranked")


def rank_monthly_top_films(sources: Sources, top: int = TOP_FILMS) -> DataFrame:
    """Return the top films per month and category, each with its ``previous_rank`` from the prior month.

    The previous rank may fall outside the top list. It is computed by counting the films that ranked
    at least as high, which avoids sorting the whole category.
    """
    counts = materialize(
        count_rentals_per_category(
            sources.dated(), month_start("rental_date").alias("rental_month")
        )
    )
    group_key = ["rental_month", "category_id"]
    previous_month = counts.select(
        F.add_months("rental_month", 1).cast("timestamp_ntz").alias("rental_month"),
        "category_id",
        "film_id",
        F.struct((-F.col("rentals")).alias("fewer_rentals"), "film_id").alias(
            "standing"
        ),
    )
    top_films = materialize(
        rank_top_films(counts, top, ("rental_month",)).join(
            previous_month, [*group_key, "film_id"], "left"
        )
    )
    previous_ranks = (
        previous_month.select(*group_key, F.col("standing").alias("rival_standing"))
        .join(top_films, group_key)
        .where(F.col("rival_standing") <= F.col("standing"))
        .groupBy(*group_key, "film_id")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_films.drop("standing").join(
        previous_ranks, [*group_key, "film_id"], "left"
    )


def category_film_rentals(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Count the rentals of every film in each of its categories in a period."""
    counts = count_rentals_per_category(
        Sources.read(spark, source_dir).rented_between(start, end)
    )
    return counts.select("category_id", "film_id", "rentals")


def category_top_films(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    top: int = TOP_FILMS,
) -> DataFrame:
    """List the most rented films of each category in a period."""
    return rank_top_films(category_film_rentals(spark, source_dir, start, end), top)


@in_scratch_scope
def category_top_films_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: datetime | None = None,
) -> DataFrame:
    """Write the top films per category for every month, or overwrite only the partition containing ``month``."""
    sources = Sources.read(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(CATEGORY_TOP_FILMS_MONTHLY)
    if month is None:
        return table.replace(
            rank_monthly_top_films(sources).withColumn(
                "month", month_partition("rental_month")
            )
        ).drop("month")

    sources_with_lookback = sources.rented_between(
        first_of_month(month, -1), first_of_month(month, 1)
    )
    top_films = rank_monthly_top_films(sources_with_lookback).withColumn(
        "month", month_partition("rental_month")
    )
    target_partition = month_partition(timestamp_literal(month))
    keys_to_clear = spark.range(1).select(target_partition.alias("month"))
    return table.upsert(
        top_films.where(F.col("month") == target_partition), cleared=keys_to_clear
    ).drop("month")
