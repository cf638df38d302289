"""Chronological rental timeline for each customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import get_known_customer_rentals, with_films
from matinee.customers.lifecycle import mean_days_between
from matinee.functions.calendar import calendar_days_between
from matinee.operators.sequences import with_sequence_number
from matinee.sources.tables import Sources


def rental_timeline(sources: Sources) -> DataFrame:
    """Number each known customer's rentals by date (nulls last) and compute the days between them."""
    rentals = with_sequence_number(
        get_known_customer_rentals(sources).drop("loaded_at"),
        group=["customer_id"],
        order=[F.col("rental_date").isNull(), "rental_date", "rental_id"],
        following="rental_date",
        totals={
            "first_rental_date": (F.min("rental_date"), F.min),
            "latest_rental_date": (F.max("rental_date"), F.max),
            "dated_rentals": (F.count("rental_date"), F.sum),
        },
    )
    inventory_details = sources.inventory.join(sources.film, "film_id", "left")
    return with_films(rentals, sources, "left", inventory_details).select(
        "rental_id",
        "customer_id",
        "sequence_number",
        "rental_date",
        "film_id",
        "title",
        "first_rental_date",
        "next_rental_date",
        calendar_days_between("rental_date", "next_rental_date").alias("days_to_next"),
        mean_days_between(
            "first_rental_date", "latest_rental_date", F.col("dated_rentals")
        ).alias("avg_days_between_rentals"),
    )


def customer_rental_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each customer's rentals by date, with the days until the next rental and the customer's mean gap."""
    return rental_timeline(Sources.read(spark, source_dir))
