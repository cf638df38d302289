"""Collaborative filtering on rental history, without categories, casts or descriptions.

Customers are embedded by their rented films and clustered by taste. A film's score is the share of
the customer's cluster that rented it, smoothed towards its share among all customers. Films are
ranked once per cluster, which avoids a cross join of customers with the whole catalog.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import get_watched_films
from matinee.learning.embeddings import AXES, embed
from matinee.learning.fitting import count_by_label, with_clusters
from matinee.operators.ranking import top_k_per_group
from matinee.operators.sequences import with_sequence_number, join_list_heads
from matinee.operators.skew import salted_join
from matinee.recommendations.evaluation import HOLDOUT_START, with_hits
from matinee.recommendations.recommender import LIST_LENGTH, POSITION
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

NUM_TASTE_CLUSTERS = 24

# Smoothing pseudo-count of members added to each cluster, who rent each film at the global rate.
SMOOTHING_MEMBERS = 20


def recommend_by_taste(
    watched: DataFrame,
    taste_groups: int = NUM_TASTE_CLUSTERS,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each customer's top-scoring unwatched films as ``customer_id``, position, ``film_id`` and ``score``."""
    embeddings = embed(
        watched.select(
            F.col("customer_id").alias("id"), F.col("film_id").alias("context")
        ),
        passes=1,
    )
    clustered = with_clusters(
        embeddings, F.array(*AXES), taste_groups, max_iterations=10
    )
    candidate_limits = watched.groupBy("customer_id").agg(
        (F.count("*") + list_length).alias("depth")
    )
    customers = materialize(
        clustered.select(F.col("id").alias("customer_id"), "segment").join(
            candidate_limits, "customer_id"
        )
    )

    rankings = with_sequence_number(
        _score_films_by_cluster(watched, customers),
        ["segment"],
        [-F.col("score"), "film_id"],
    )
    unwatched = join_list_heads(customers, rankings, ["segment"]).join(
        watched, ["customer_id", "film_id"], "left_anti"
    )
    top_films = top_k_per_group(
        unwatched, ["customer_id"], ["sequence_number"], list_length, POSITION
    )
    return top_films.select("customer_id", POSITION, "film_id", "score")


def _score_films_by_cluster(watched: DataFrame, customers: DataFrame) -> DataFrame:
    cluster_sizes = count_by_label(customers, "segment") or {0: 1}
    score_structs = [
        F.struct(
            F.lit(cluster_id).alias("segment"),
            (
                (
                    F.count_if(F.col("segment") == cluster_id)
                    + F.count("*") * (SMOOTHING_MEMBERS / sum(cluster_sizes.values()))
                )
                / (size + SMOOTHING_MEMBERS)
            ).alias("score"),
        )
        for cluster_id, size in cluster_sizes.items()
    ]
    watched_with_clusters = salted_join(
        watched, customers, "customer_id", spread_by="film_id"
    )
    film_scores = watched_with_clusters.groupBy("film_id").agg(
        F.array(*score_structs).alias("groups")
    )
    return film_scores.select("film_id", F.inline("groups"))


def learned_film_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = HOLDOUT_START,
    taste_groups: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend ten films per customer from rentals before ``cutoff``, and flag those rented in the holdout period."""
    train_sources, holdout_sources = Sources.read(spark, source_dir).split_at(cutoff)
    recommendations = recommend_by_taste(
        materialize(get_watched_films(train_sources).drop("rentals")), taste_groups
    )
    return with_hits(recommendations, holdout_sources).select(
        *recommendations.columns, "hit"
    )
