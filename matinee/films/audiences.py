"""Film similarity based on shared customers and consecutive rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import (
    get_known_customer_rentals,
    get_watched_films,
    with_films,
)
from matinee.functions.numbers import ratio
from matinee.operators.cooccurrence import find_top_cooccurring_items
from matinee.operators.graphs import page_rank
from matinee.operators.ranking import top_k_per_group
from matinee.operators.sequences import with_sequence_number
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

MIN_SHARED_CUSTOMERS = 6


def find_similar_audiences(
    watched: DataFrame, min_shared_customers: int, top: int
) -> DataFrame:
    """Return each film's ``top`` matches by shared customer count, with the Jaccard similarity of their audiences."""
    top_matches = find_top_cooccurring_items(
        watched, "customer_id", "film_id", min_shared_customers, top
    )
    # Popular films match nearly every film. Materialize the audience sizes so Spark can split the skewed join.
    audience_sizes = materialize(
        watched.groupBy("film_id").agg(F.count("*").alias("audience"))
    )
    union_size = (
        F.col("audience") + F.col("matched_audience") - F.col("shared_customers")
    )
    return (
        top_matches.toDF("film_id", "matched_film_id", "shared_customers", "ranked")
        .join(audience_sizes, "film_id")
        .join(
            audience_sizes.toDF("matched_film_id", "matched_audience"),
            "matched_film_id",
        )
        .withColumn("overlap", ratio("shared_customers", union_size))
        .select("film_id", "matched_film_id", "shared_customers", "overlap", "ranked")
    )


def count_film_transitions(sources: Sources) -> DataFrame:
    """Count ``transitions`` from ``film_id`` to ``next_film_id`` in known customers' consecutive dated rentals.

    ``next_film_id`` is null for a customer's last rental, so every rented film has a row.
    """
    rentals = with_films(get_known_customer_rentals(sources), sources)
    ordered = with_sequence_number(
        rentals.select("customer_id", "rental_date", "rental_id", "film_id").dropna(),
        group=["customer_id"],
        order=["rental_date", "rental_id"],
        following="film_id",
    )
    return materialize(
        ordered.groupBy("film_id", "next_film_id").agg(
            F.count("*").alias("transitions")
        )
    )


def _filter_transition_edges(transitions: DataFrame) -> DataFrame:
    return transitions.where(F.col("film_id") != F.col("next_film_id"))


def film_shared_audience(
    spark: SparkSession,
    source_dir: str,
    min_shared_customers: int = MIN_SHARED_CUSTOMERS,
    top: int = 10,
) -> DataFrame:
    """For each film, list the films that share the most customers with it."""
    watched = materialize(
        get_watched_films(Sources.read(spark, source_dir)).drop("rentals")
    )
    return find_similar_audiences(watched, min_shared_customers, top)


def next_film_transitions(
    spark: SparkSession, source_dir: str, top: int = 3
) -> DataFrame:
    """For each film, list the other films that customers most often rent next."""
    edges = _filter_transition_edges(
        count_film_transitions(Sources.read(spark, source_dir))
    )
    outgoing_totals = edges.groupBy("film_id").agg(
        F.sum("transitions").alias("leaving")
    )
    top_edges = top_k_per_group(
        edges, ["film_id"], [F.desc("transitions"), "next_film_id"], top
    )
    share = ratio("transitions", "leaving").alias("share")
    return top_edges.join(outgoing_totals, "film_id").select(
        "film_id", "next_film_id", "transitions", share, "ranked"
    )


def film_flow_rank(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score films by PageRank on the graph of transitions between consecutive rentals."""
    transitions = count_film_transitions(Sources.read(spark, source_dir))
    nodes = transitions.select(F.col("film_id").alias("node"))
    scores = page_rank(
        nodes,
        _filter_transition_edges(transitions).toDF("source", "target", "weight"),
        damping,
    )
    return scores.toDF("film_id", "score", "steps_in", "steps_out")
