"""Find films similar to a customer's rentals, directly or within a few hops in the similarity graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import join_by_film, get_watched_films
from matinee.films.keywords import (
    get_film_groups,
    extract_film_words,
    match_descriptions,
)
from matinee.operators.graphs import compute_hop_distances
from matinee.operators.overlap import Matches
from matinee.operators.ranking import top_k_per_group
from matinee.operators.skew import salted_join
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize


def find_similar_films(watched: DataFrame, matches: Matches) -> DataFrame:
    """Return the films that match a customer's watched films, each with the watched film it matches most strongly.

    All films in a description group have the same matches, so counts and best matches are computed per
    group. The one exception is a watched film, which is neither counted nor reported as its own source.
    """
    groups = get_film_groups(matches)
    watched_with_groups = join_by_film(watched, groups)
    group_key = ["customer_id", "group_id"]
    counts = watched_with_groups.groupBy(*group_key).agg(F.count("*").alias("films"))
    first_two_films = materialize(
        top_k_per_group(watched_with_groups, group_key, ["film_id"], 2, "place").join(
            counts, group_key
        )
    )
    is_first = F.col("place") == 1
    is_same_group = F.col("group_id") == F.col("matched_group_id")
    sort_key = F.struct((-F.col("shared")).alias("fewer_words"), "film_id")
    group_matches = materialize(
        salted_join(first_two_films, matches.links, "group_id", spread_by="customer_id")
        .groupBy("customer_id", "matched_group_id")
        .agg(
            F.sum(F.when(is_first, F.col("films"))).alias("films"),
            F.max(is_same_group).alias("has_own_group"),
            F.min(sort_key).alias("strongest"),
            F.min(F.when(~(is_first & is_same_group), sort_key)).alias("runner_up"),
        )
    )

    watched_flags = watched.select(
        "customer_id",
        F.col("film_id").alias("matched_film_id"),
        F.lit(True).alias("already_watched"),
    )
    members = groups.toDF("matched_film_id", "matched_group_id")
    is_self_match = F.col("strongest.film_id") == F.col("matched_film_id")
    best_match = F.when(is_self_match, F.col("runner_up")).otherwise(F.col("strongest"))
    return (
        salted_join(group_matches, members, "matched_group_id", spread_by="customer_id")
        .join(watched_flags, ["customer_id", "matched_film_id"], "left")
        .fillna({"already_watched": False})
        .select(
            "customer_id",
            "matched_film_id",
            (
                F.col("films")
                - (F.col("already_watched") & F.col("has_own_group")).cast("long")
            ).alias("source_films"),
            best_match["film_id"].alias("because_film_id"),
            (-best_match["fewer_words"]).alias("word_matches"),
            "already_watched",
        )
        .where(F.col("source_films") > 0)
    )


def find_reachable_films(
    watched: DataFrame, matches: Matches, max_links: int
) -> DataFrame:
    """Return each customer's unwatched films within ``max_links`` hops of a watched film, with the nearest watched film.

    Distances are the same for all customers, so the search runs once on the description groups and
    the far larger rental history is joined to its result.
    """
    groups = get_film_groups(matches)
    distances = compute_hop_distances(
        matches.links.toDF("source", "target", "shared"), max_links
    )
    watched_groups = materialize(
        join_by_film(watched, groups)
        .groupBy("customer_id", F.col("group_id").alias("source"))
        .agg(F.min("film_id").alias("because_film_id"))
    )
    reachable_groups = materialize(
        salted_join(watched_groups, distances, "source", spread_by="customer_id")
        .groupBy("customer_id", F.col("target").alias("group_id"))
        .agg(F.min(F.struct("hops", "because_film_id")).alias("nearest"))
    )
    films = salted_join(reachable_groups, groups, "group_id", spread_by="customer_id")
    unwatched = films.join(watched, ["customer_id", "film_id"], "left_anti")
    return unwatched.select("customer_id", "film_id", "nearest.*")


def _get_watched_and_matches(sources: Sources) -> tuple[DataFrame, Matches]:
    watched = materialize(get_watched_films(sources).drop("rentals"))
    return watched, match_descriptions(extract_film_words(sources.film, watched))


def customer_keyword_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer, list the films with a description similar to one they rented, along with that source film."""
    return find_similar_films(
        *_get_watched_and_matches(Sources.read(spark, source_dir))
    )


def customer_keyword_reach(
    spark: SparkSession, source_dir: str, max_links: int = 3
) -> DataFrame:
    """Expand description-based candidates to unwatched films within ``max_links`` hops of a customer's rentals."""
    return find_reachable_films(
        *_get_watched_and_matches(Sources.read(spark, source_dir)), max_links
    )
