"""Count the unwatched films that match given rules without enumerating them.

A favourite category alone matches a fixed share of the catalogue, so enumerating every candidate
would be O(customers * films). Applying inclusion-exclusion to the sizes of a customer's segments
gives the same counts; only their watched films are evaluated individually and then subtracted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import join_by_film
from matinee.films.keywords import get_film_groups
from matinee.operators.joins import union_all
from matinee.operators.skew import salted_join
from matinee.recommendations.evidence import Evidence
from matinee.recommendations.rules import WATCHED, Rule
from matinee.recommendations.shelves import (
    SEGMENT_COLUMNS,
    favourite_rules,
    get_ranked_films,
    assign_segments,
    get_customer_segments,
    with_categories_and_actors,
)
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

RULE_COMBINATIONS = [Rule(bits) for bits in range(WATCHED)]
GROUP_COLUMNS = ("group_id", "clique_group_id")

# A description group's segment sizes are packed into one row if it has at most this many.
MAX_PACKED_SEGMENTS = 256


class RuleCoverage:
    """Computes which rules the ranked films match for each customer in an :class:`Evidence`."""

    def __init__(self, evidence: Evidence):
        self._evidence = evidence
        self._ranked = get_ranked_films(evidence.rankings).select("film_id", "rules")
        matches = evidence.matches
        self._layers = [
            get_film_groups(layer) for layer in (matches, matches.in_cliques) if layer
        ]
        self._groups = union_all(self._layers)
        watched_groups = (
            join_by_film(evidence.watched, self._groups)
            .select("customer_id", "group_id")
            .distinct()
        )
        matched = salted_join(
            materialize(watched_groups),
            matches.flattened().links,
            "group_id",
            spread_by="customer_id",
        )
        matched = materialize(
            matched.select(
                "customer_id", F.col("matched_group_id").alias("group_id")
            ).distinct()
        )
        self._matched_groups = (
            _drop_subsumed_groups(matched, *self._layers)
            if matches.in_cliques
            else matched
        )

    def rules_met(self, pairs: DataFrame) -> DataFrame:
        """Return ``customer_id``, ``film_id`` and the ``rules`` bitmask for the ``pairs`` whose film is ranked."""
        watched = self._evidence.watched
        preferences = self._evidence.tastes
        films = with_categories_and_actors(self._ranked, self._evidence.sources)
        group_cols = GROUP_COLUMNS[: len(self._layers)]
        for group_col, layer in zip(group_cols, self._layers):
            # Give ungrouped films synthetic join keys to avoid skew: a shared account's would otherwise land in one task.
            join_key = F.coalesce(group_col, F.xxhash64("film_id", F.lit(group_col)))
            films = films.join(
                layer.toDF("film_id", group_col), "film_id", "left"
            ).withColumn(group_col, join_key)
        pairs = salted_join(
            pairs, preferences, "customer_id", spread_by="film_id", keys_as_in=watched
        )
        pairs = salted_join(
            pairs,
            materialize(films),
            "film_id",
            spread_by="customer_id",
            keys_as_in=watched,
        )
        pairs = pairs.withColumn("rules", F.col("rules") + favourite_rules())
        for group_col in group_cols:
            matched = self._matched_groups.toDF("customer_id", group_col).withColumn(
                "is_met", F.lit(True)
            )
            flagged = pairs.join(matched, ["customer_id", group_col], "left")
            pairs = flagged.withColumn(
                "rules", F.col("rules") + Rule.KEYWORD.when(F.col("is_met"))
            ).drop("is_met")
        return pairs.select("customer_id", "film_id", "rules")

    def terms(self) -> DataFrame:
        """Return the inclusion-exclusion terms (``customer_id``, ``rules``, ``films``) for :func:`count_films`."""
        evidence = self._evidence
        segment_sizes = materialize(
            assign_segments(self._ranked, evidence.sources, self._groups)
            .groupBy(*SEGMENT_COLUMNS, "rules")
            .count()
        )
        customer_segments = get_customer_segments(evidence.tastes, None)
        with_sizes = salted_join(
            customer_segments, segment_sizes, SEGMENT_COLUMNS, spread_by="customer_id"
        )
        segment_terms = with_sizes.select(
            "customer_id", F.col("rules") + F.col("shelf_rules"), "count"
        )
        segment_terms = segment_terms.union(self._on_group_shelves(segment_sizes))
        watched_terms = self.rules_met(evidence.watched).select(
            "customer_id", F.col("rules") + WATCHED, F.lit(1)
        )
        return segment_terms.union(watched_terms).toDF("customer_id", "rules", "films")

    def _on_group_shelves(self, segment_sizes: DataFrame) -> DataFrame:
        """Return the terms for matched groups. Most have few enough segments to fetch all their sizes in one row."""
        segment_sizes = segment_sizes.where(F.col("shelf_rules") >= Rule.KEYWORD.value)
        large_groups = materialize(
            segment_sizes.groupBy("group_id")
            .count()
            .where(F.col("count") > MAX_PACKED_SEGMENTS)
        )
        segments = F.collect_list(
            F.struct("shelf_rules", "category_id", "actor_id", "rules", "count")
        ).alias("shelves")
        packed_sizes = materialize(
            segment_sizes.join(large_groups, "group_id", "left_anti")
            .groupBy("group_id")
            .agg(segments)
        )

        matched = self._matched_groups
        preferences = self._evidence.tastes
        customer_groups = salted_join(
            matched, preferences, "customer_id", spread_by="group_id"
        )
        terms = salted_join(
            customer_groups,
            packed_sizes,
            "group_id",
            spread_by="customer_id",
            keys_as_in=matched,
        )
        terms = terms.select(
            "customer_id", "top_category", "top_actor", F.inline("shelves")
        )
        for rule, dimension in ((Rule.CATEGORY, "category"), (Rule.ACTOR, "actor")):
            is_wildcard = F.col("shelf_rules").bitwiseAND(rule.value) == 0
            terms = terms.where(
                is_wildcard | (F.col(f"{dimension}_id") == F.col(f"top_{dimension}"))
            )
        if not large_groups.isEmpty():
            large_matches = materialize(
                salted_join(
                    matched,
                    large_groups,
                    "group_id",
                    "left_semi",
                    spread_by="customer_id",
                )
            )
            large_terms = salted_join(
                get_customer_segments(preferences, large_matches),
                segment_sizes,
                SEGMENT_COLUMNS,
                spread_by="customer_id",
            )
            terms = union_all([terms, large_terms])
        return terms.select(
            "customer_id", F.col("rules") + F.col("shelf_rules"), "count"
        )


def _drop_subsumed_groups(
    matched: DataFrame, groups: DataFrame, clique_groups: DataFrame
) -> DataFrame:
    """Drop the ``matched`` groups whose films the same customer also matches through a clique."""
    enclosing = (
        groups.join(clique_groups.toDF("film_id", "enclosing_id"), "film_id")
        .drop("film_id")
        .distinct()
    )
    with_enclosing = salted_join(
        matched, enclosing, "group_id", spread_by="customer_id"
    )
    subsumed = with_enclosing.join(
        matched.toDF("customer_id", "enclosing_id"),
        ["customer_id", "enclosing_id"],
        "left_semi",
    )
    return materialize(matched.join(subsumed, ["customer_id", "group_id"], "left_anti"))


def count_films(predicate: Callable[[Rule], bool]) -> Column:
    """Build an aggregate over :meth:`RuleCoverage.terms` counting unwatched ranked films whose rules satisfy ``predicate``."""

    def segment_coefficient(segment_rules: Rule) -> int:
        # A segment also contains films that match additional rules. Only the overall-rank rule is known exactly.
        optional_rules = segment_rules & ~Rule.TOP_TEN_OVERALL
        subsets = [rules for rules in RULE_COMBINATIONS if rules in optional_rules]
        return sum(
            (-1) ** len(rules) * predicate(segment_rules & ~rules) for rules in subsets
        )

    coefficients = [
        *map(segment_coefficient, RULE_COMBINATIONS),
        *(-predicate(rules) for rules in RULE_COMBINATIONS),
    ]
    return F.zeroifnull(F.sum(F.lit(coefficients)[F.col("rules")] * F.col("films")))


def recommendation_candidate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the unwatched films that match each rule for each customer, to identify small candidate pools."""
    terms = RuleCoverage(Evidence.gather(Sources.read(spark, source_dir))).terms()
    return terms.groupBy("customer_id").agg(
        count_films(lambda rules: Rule.CATEGORY in rules).alias("by_category"),
        count_films(lambda rules: Rule.ACTOR in rules).alias("by_actor"),
        count_films(lambda rules: Rule.KEYWORD in rules).alias("by_keyword"),
        count_films(lambda rules: Rule.TOP_TEN_OVERALL in rules).alias("by_top_ten"),
        count_films(bool).alias("candidates"),
    )
