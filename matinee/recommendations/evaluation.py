"""Evaluate recommendations against inventory levels and held-out rentals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import with_films
from matinee.functions.numbers import ratio
from matinee.recommendations.evidence import Evidence
from matinee.recommendations.lists import (
    FILM_RECOMMENDATIONS,
    kept_offers,
    packed_lists,
    unpack_lists,
)
from matinee.recommendations.recommender import POSITION
from matinee.recommendations.rules import rule_flags
from matinee.sources.tables import Sources
from matinee.storage.warehouse import Warehouse

# Default train/test split: models train on rentals before this timestamp and are tested on the rest.
HOLDOUT_START = datetime(2006, 7, 1)


def get_rented_pairs(sources: Sources) -> DataFrame:
    """Return the distinct ``customer_id`` and ``film_id`` pairs of rentals with a matching inventory record."""
    return (
        with_films(sources.rental, sources).select("customer_id", "film_id").distinct()
    )


def with_hits(offers: DataFrame, holdout: Sources) -> DataFrame:
    """Add ``hit``: whether the customer rented the offered film in the ``holdout`` sources."""
    rented = get_rented_pairs(holdout).withColumn("hit", F.lit(True))
    return offers.join(rented, ["customer_id", "film_id"], "left").fillna(
        {"hit": False}
    )


def compute_exposure(
    recommendations: DataFrame, rankings: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each ranked film's exposure in ``recommendations`` (one list per customer) and its inventory count."""
    exposure = (
        unpack_lists(recommendations, mark_first="is_first_mention")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("slots"),
            F.count_if("is_first_mention").alias("customers"),
            F.count_if(F.col(POSITION) == 1).alias("first_places"),
            F.avg(POSITION).alias("avg_position"),
        )
    )
    inventory_counts = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    return (
        rankings.select("film_id")
        .join(exposure, "film_id", "left")
        .join(inventory_counts, "film_id", "left")
        .fillna(0, ["slots", "customers", "first_places", "copies"])
        .withColumn("customers_per_copy", ratio("customers", "copies"))
    )


def recommendation_exposure(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the recommendations, read them back, and compare each film's exposure with its inventory."""
    evidence = Evidence.gather(Sources.read(spark, source_dir))
    recommendations = Warehouse(spark, warehouse_dir).publish(
        FILM_RECOMMENDATIONS, packed_lists(evidence)
    )
    return compute_exposure(
        recommendations, evidence.rankings, evidence.sources.inventory
    )


def recommendation_backtest(
    spark: SparkSession, source_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Generate recommendations as of ``cutoff`` and measure each rule combination's hit rate on later rentals."""
    train, holdout = Sources.read(spark, source_dir).split_at(cutoff)
    return (
        with_hits(kept_offers(Evidence.gather(train)), holdout)
        .groupBy(*rule_flags())
        .agg(
            F.count("*").alias("offers"),
            F.count_if("hit").alias("hits"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("hit_rate", ratio("hits", "offers"))
    )
