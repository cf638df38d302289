"""Catalogue segments: ranked films grouped by category, actor, description group, or any combination of these.

Many customers share a segment, so properties such as its sort order and size are computed once
per segment rather than per customer-film pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.films.rankings import BLENDED_RANK, OVERALL_RANK
from matinee.operators.joins import union_all
from matinee.operators.skew import salted_join
from matinee.recommendations.rules import TOP_RANKS, Rule
from matinee.sources.tables import Sources

# The composite key of a segment. ``shelf_rules`` is a bitmask of which of the three ids apply.
SEGMENT_COLUMNS = ["shelf_rules", "category_id", "actor_id", "group_id"]


def get_ranked_films(rankings: DataFrame) -> DataFrame:
    """Return each ``film_id`` with its blended rank and the ``rules`` it matches for every customer."""
    rules = Rule.TOP_TEN_OVERALL.when(F.col(OVERALL_RANK) <= TOP_RANKS)
    return rankings.select("film_id", BLENDED_RANK, rules.alias("rules"))


def with_categories_and_actors(films: DataFrame, sources: Sources) -> DataFrame:
    """Add ``categories`` and ``actors`` array columns for each ``film_id``; null where the film has none."""
    categories = sources.film_category.groupBy("film_id").agg(
        F.collect_set("category_id").alias("categories")
    )
    actors = sources.film_actor.groupBy("film_id").agg(
        F.collect_set("actor_id").alias("actors")
    )
    return films.join(categories, "film_id", "left").join(actors, "film_id", "left")


def favourite_rules() -> Column:
    """Return a film's rule bits for ``top_category`` and ``top_actor``. Requires :func:`with_categories_and_actors`."""
    category_bit = Rule.CATEGORY.when(
        F.array_contains("categories", F.col("top_category"))
    )
    return category_bit + Rule.ACTOR.when(
        F.array_contains("actors", F.col("top_actor"))
    )


def assign_segments(
    ranked: DataFrame, sources: Sources, groups: DataFrame | None
) -> DataFrame:
    """Return one row per ``ranked`` film and segment it belongs to. ``groups`` has ``film_id`` and ``group_id``."""
    bridge_tables = [sources.film_category.distinct(), sources.film_actor.distinct()]
    group = None
    if groups is not None:
        bridge_tables = [*bridge_tables, groups]
        group = F.col("group_id")
    memberships = ranked
    for bridge_table in bridge_tables:
        with_wildcards = union_all([bridge_table, ranked.select("film_id")])
        memberships = memberships.join(with_wildcards, "film_id")
    return memberships.select(
        *ranked.columns,
        *build_segment_key(F.col("category_id"), F.col("actor_id"), group)
    )


def build_segment_key(
    category: Column | None = None,
    actor: Column | None = None,
    group: Column | None = None,
) -> list[Column]:
    """Build the ``SEGMENT_COLUMNS`` expressions for the given ids. A missing or null id acts as a wildcard."""
    ids = [F.lit(id_col).cast("long") for id_col in (category, actor, group)]
    rules = sum(
        rule.when(id_col.isNotNull())
        for rule, id_col in zip((Rule.CATEGORY, Rule.ACTOR, Rule.KEYWORD), ids)
    )
    return [
        value.alias(name)
        for name, value in zip(SEGMENT_COLUMNS, [rules, *map(F.zeroifnull, ids)])
    ]


def get_customer_segments(
    preferences: DataFrame, groups: DataFrame | None
) -> DataFrame:
    """Return each customer's segment keys, with and without their favourite category, favourite actor and each of ``groups``.

    ``groups`` has ``customer_id`` and ``group_id``. Any additional columns of both inputs are passed through.
    """
    interests, group = preferences, None
    if groups is not None:
        with_groups = salted_join(
            groups, preferences, "customer_id", spread_by="group_id"
        )
        interests, group = union_all([preferences, with_groups]), F.col("group_id")
    segment_keys = [
        F.struct(*build_segment_key(category, actor, group))
        for category in (None, F.col("top_category"))
        for actor in (None, F.col("top_actor"))
    ]
    passthrough_cols = [
        name
        for name in interests.columns
        if name not in ("top_category", "top_actor", "group_id")
    ]
    return interests.select(
        *passthrough_cols, F.inline(F.array_distinct(F.array(*segment_keys)))
    )
