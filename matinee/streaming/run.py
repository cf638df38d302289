"""Entry point for running a streaming job by name."""

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.tables import Sources
from matinee.storage.warehouse import Warehouse
from matinee.streaming.categories import CategoryTopFilmsStream
from matinee.streaming.feed import FeedStream
from matinee.streaming.job import StreamJob, read_inbox_stream
from matinee.streaming.lifecycle import LifecycleStream
from matinee.streaming.payments import PaymentMatchingStream
from matinee.streaming.spells import SessionizationStream
from matinee.streaming.stores import HourlyRentalsStream, MonthlyValueStream
from matinee.streaming.tastes import FavouritesStream, RecommendationsStream

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "category_top_films": CategoryTopFilmsStream,
    "customer_favourites": FavouritesStream,
    "customer_lifecycle": LifecycleStream,
    "customer_spells": SessionizationStream,
    "film_recommendations": RecommendationsStream,
    "rental_feed": FeedStream,
    "rental_payments": PaymentMatchingStream,
    "store_hourly_rentals": HourlyRentalsStream,
    "store_monthly_value": MonthlyValueStream,
}


def stream(
    spark: SparkSession,
    name: str,
    source_dir: str,
    inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job on inbox files, at a trigger interval such as "1 hour" or until all are processed."""
    if name not in STREAM_JOBS:
        raise ValueError(
            f"Unknown streaming job {name!r}; choose from {list(STREAM_JOBS)}."
        )
    job = STREAM_JOBS[name](
        Sources.read(spark, source_dir), Warehouse(spark, warehouse_dir)
    )
    return job.run(
        *(
            read_inbox_stream(spark, inbox_dir, table, files_per_batch)
            for table in job.inputs
        ),
        every=every,
    )
