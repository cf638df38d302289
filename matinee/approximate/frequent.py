"""Approximate top films per category, using frequent-items sketches instead of a counter for every film."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.reports.categories import (
    PERIOD_END,
    PERIOD_START,
    TOP_FILMS,
    categorise_rentals,
    rank_top_films,
)
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

# Gives a sketch of 2**16 slots, with a maximum count error of 3.5 / 2**16 of the sketch's total count.
MAX_TRACKED_FILMS = 49_152

# Pre-merge the per-partition sketches in this many groups so that no single task merges them all.
MERGE_GROUPS = 64

CANDIDATES_PER_RANK = 4


def estimate_top_films(
    sources: Sources, top: int = TOP_FILMS, tracked_films: int = MAX_TRACKED_FILMS
) -> DataFrame:
    """Return the ``top`` films per category by estimated ``rentals``, with the exact category total."""
    rentals = categorise_rentals(sources)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("film_id"), F.lit(tracked_films)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(tracked_films)
    )
    category_stats = materialize(
        rentals.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("category_id", "merge_group")
        .agg(F.count("*").alias("rentals"), sketch.alias("sketch"))
        .groupBy("category_id")
        .agg(
            F.sum("rentals").alias("category_rentals"),
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top)).alias(
                "films"
            ),
        )
    )
    sketch_counts = category_stats.select("category_id", F.inline("films")).toDF(
        "category_id", "film_id", "rentals"
    )

    # A sketch can evict almost every film when many have similarly low counts. As a fallback, always
    # include one rented film per hash bucket with a lower-bound count of 1.
    hash_bucket = F.pmod(F.xxhash64("film_id"), F.lit(CANDIDATES_PER_RANK * top))
    fallback_films = rentals.groupBy("category_id", hash_bucket).agg(
        F.min("film_id").alias("film_id")
    )
    candidates = sketch_counts.union(
        fallback_films.select("category_id", "film_id", F.lit(1))
    )
    estimates = candidates.groupBy("category_id", "film_id").agg(
        F.max("rentals").alias("rentals")
    )
    top_films = rank_top_films(estimates, top).join(category_stats, "category_id")
    return top_films.select(
        "category_id", "ranked", "film_id", "rentals", "category_rentals"
    )


def approx_category_top_films(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    top: int = TOP_FILMS,
) -> DataFrame:
    """Estimate the most rented films per category in a period, with memory use independent of catalogue size."""
    return estimate_top_films(
        Sources.read(spark, source_dir).rented_between(start, end), top
    )
