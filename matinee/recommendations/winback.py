"""Win-back offers for lapsed high-value customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.favourites import tastes
from matinee.customers.history import get_watched_films
from matinee.customers.lifecycle import summarise_histories
from matinee.customers.tiers import with_tiers
from matinee.functions.calendar import calendar_days_between, timestamp_literal
from matinee.recommendations.recommender import Recommender
from matinee.session import run_concurrently
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

HIGH_VALUE_TIERS = ("gold", "platinum")


def find_lapsed_customers(
    sources: Sources, as_of: datetime, max_idle_days: int
) -> DataFrame:
    """Return the customers in a high-value tier whose last rental was more than ``max_idle_days`` before ``as_of``."""
    customers = with_tiers(
        sources.store_customer.join(summarise_histories(sources), "customer_id")
    )
    with_recency = customers.withColumn(
        "days_idle", calendar_days_between("last_rental_date", timestamp_literal(as_of))
    )
    return with_recency.where(
        F.col("tier_rank").isin(*HIGH_VALUE_TIERS)
        & (F.col("days_idle") > max_idle_days)
    )


def lapsed_customer_offers(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = datetime(2006, 10, 1),
    max_idle_days: int = 90,
) -> DataFrame:
    """Build a win-back list of inactive gold and platinum customers, each with their top recommendation."""
    sources = Sources.read(spark, source_dir)

    def get_lapsed_and_watched() -> tuple[DataFrame, DataFrame]:
        customers = find_lapsed_customers(sources, as_of, max_idle_days)
        return customers, materialize(
            get_watched_films(sources.of_customers(customers))
        )

    (lapsed, watched), recommender = run_concurrently(
        spark, get_lapsed_and_watched, lambda: Recommender.from_sources(sources)
    )
    top_films = recommender.best_films(
        materialize(tastes(watched, sources)), watched, length=1
    )
    offers = top_films.select("customer_id", "film_id").join(
        sources.film, "film_id", "left"
    )
    return lapsed.join(offers, "customer_id", "left").select(
        "customer_id",
        "store_id",
        "tier_rank",
        "days_idle",
        "total_revenue",
        "last_film",
        "film_id",
        "title",
    )
