"""Customer segmentation by rental category distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.favourites import count_rentals_per_label
from matinee.customers.history import get_watched_films
from matinee.learning.fitting import count_by_label, with_clusters
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize


def compute_category_shares(sources: Sources) -> DataFrame:
    """Return ``customer_id``, ``top_category`` and ``profile``, each category's share of the customer's rentals."""
    category_ids = F.lit(
        list(count_by_label(sources.film_category, "category_id"))
    ).cast("array<long>")
    customers = (
        count_rentals_per_label(
            get_watched_films(sources), sources.film_category, "category_id"
        )
        .groupBy("customer_id")
        .agg(
            F.min_by("category_id", F.struct(-F.col("rentals"), "category_id")).alias(
                "top_category"
            ),
            F.map_from_entries(
                F.collect_list(F.struct("category_id", "rentals"))
            ).alias("counts"),
            F.sum("rentals").alias("total"),
        )
    )
    profile = F.transform(
        category_ids,
        lambda category: F.zeroifnull(F.col("counts")[category]) / F.col("total"),
    )
    return customers.select("customer_id", "top_category", profile.alias("profile"))


def segment_customers(sources: Sources, segments: int) -> DataFrame:
    """Cluster customers by category profile and compute each one's squared ``distance`` to the segment centroid."""
    profiles = materialize(compute_category_shares(sources))
    customers = with_clusters(
        profiles, F.col("profile"), segments, max_iterations=50, starts=4
    )
    centroids = (
        customers.select("segment", F.posexplode("profile").alias("place", "share"))
        .groupBy("segment", "place")
        .agg(F.avg("share").alias("share"))
        .groupBy("segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias(
                "mean"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one centroid per segment.
    return customers.join(F.broadcast(centroids), "segment").select(
        "customer_id", "top_category", "segment", distance.alias("distance")
    )


def customer_taste_segments(
    spark: SparkSession, source_dir: str, segments: int = 8
) -> DataFrame:
    """Segment customers by the category distribution of their rentals."""
    return segment_customers(Sources.read(spark, source_dir), segments)
