"""Find each customer's top unwatched films without scoring every customer-film pair.

A film is scored by the rules it matches, with ties broken by rank. Consider a film and the segment
for exactly the rules it matches for a customer. Every earlier film in that segment also matches
those rules and has a better rank, so it sorts ahead. The film can therefore be in the customer's
top ten only if it is among the first ten unwatched films in that segment.

It is thus enough to scan each of a customer's segments to a depth of ten plus their watched-film count.
The result is exact, and the cost scales with the number of rentals rather than customers * films.

The favourite category's segment also gives a rank cutoff: ten unwatched films rank at least as well as
the film at that depth. A film ranked worse than the cutoff that matches only the actor rule, or only
the keyword rule, is pruned unless that rule has a higher weight than the category rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.customers.history import join_by_film
from matinee.films.keywords import (
    find_compact_matches,
    get_film_groups,
    extract_rented_film_words,
)
from matinee.films.rankings import BLENDED_RANK, rank_films
from matinee.operators.joins import union_all
from matinee.operators.overlap import Matches
from matinee.operators.ranking import top_k_per_group
from matinee.operators.sequences import (
    with_sequence_number,
    join_list_heads,
    join_list_pages,
)
from matinee.operators.skew import Transform, aggregate_within_key, salted_join
from matinee.recommendations.rules import WATCHED, Rule, RuleWeights
from matinee.recommendations.shelves import (
    SEGMENT_COLUMNS,
    favourite_rules,
    get_ranked_films,
    build_segment_key,
    assign_segments,
    get_customer_segments,
    with_categories_and_actors,
)
from matinee.session import run_concurrently
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

LIST_LENGTH = 10
POSITION = "recommendation_position"

# Most descriptions match only a few films, all of which are scored. A description with more matches
# than this, such as a text shared by many films, gets its own segments.
MAX_NEIGHBOURS = 64

# Columns of a customer's candidate film. When ranking offers, a film has one row per category.
CANDIDATE_COLUMNS = ["film_id", "offered_in", BLENDED_RANK, "rules"]


@dataclass(frozen=True)
class Recommender:
    """Lookup tables over the ranked catalogue, materialized once and reusable for any set of customers.

    Films similar to a watched film are looked up either directly in ``neighbours``, or through its
    group in ``shelved_groups``. The latter is None if no description needs its own segments.
    Every ranked film is also its own neighbour, flagged as watched. ``bars`` holds the rank cutoffs
    at positions 1, 2, 4 and so on of each category segment.
    """

    sources: Sources
    shelves: DataFrame
    neighbours: DataFrame
    shelved_groups: DataFrame | None
    bars: DataFrame

    @classmethod
    def prepare(
        cls, sources: Sources, rankings: DataFrame, matches: Matches
    ) -> Recommender:
        enriched_films = materialize(
            with_categories_and_actors(get_ranked_films(rankings), sources)
        )
        ranked = enriched_films.drop("actors")

        def build_segments_and_cutoffs() -> tuple[DataFrame, DataFrame]:
            base_segments = _index_segments_by_rank(
                assign_segments(ranked, sources, None)
            )
            return base_segments, _compute_rank_cutoffs(base_segments)

        (segments, rank_cutoffs), (neighbours, segmented_groups, segmented_films) = (
            run_concurrently(
                sources.spark,
                build_segments_and_cutoffs,
                lambda: _build_similarity_lookups(enriched_films, matches.flattened()),
            )
        )
        if segmented_groups is not None:
            group_segments = assign_segments(ranked, sources, segmented_films).where(
                F.col("shelf_rules") >= Rule.KEYWORD.value
            )
            segments = segments.unionByName(_index_segments_by_rank(group_segments))
        return cls(sources, segments, neighbours, segmented_groups, rank_cutoffs)

    @classmethod
    def from_sources(cls, sources: Sources) -> Recommender:
        """Rank the films and match their descriptions, then call :meth:`prepare`."""
        rankings, matches = run_concurrently(
            sources.spark,
            lambda: materialize(rank_films(sources)),
            lambda: find_compact_matches(extract_rented_film_words(sources)),
        )
        return cls.prepare(sources, rankings, matches)

    def best_films(
        self,
        preferences: DataFrame,
        watched: DataFrame,
        weights: RuleWeights = RuleWeights(),
        length: int = LIST_LENGTH,
    ) -> DataFrame:
        """Return each customer's top-scoring unwatched films, deduplicated, with ``rules`` and ``overall_score``."""
        return aggregate_within_key(
            self._findings(
                preferences,
                watched,
                weights,
                length,
                offered_in=F.lit(None).cast("long"),
            ),
            "customer_id",
            ["film_id"],
            _candidate_merge_aggregates(),
            keys_as_in=watched,
            unpack=_explode_candidates,
            pick=lambda films: _select_top_candidates(
                films, weights, length, "film_id"
            ),
        )

    def best_offers(
        self,
        preferences: DataFrame,
        watched: DataFrame,
        length: int = LIST_LENGTH,
        finish: Transform = lambda offers: offers,
    ) -> DataFrame:
        """Like :meth:`best_films`, but a film is ranked once per category and can fill several positions.

        Only its offer in the favourite category matches the category rule. ``finish`` post-processes each
        customer's selected offers while they are still in the same partition.
        """
        other_rules = F.col("rules").bitwiseAND(~Rule.CATEGORY.value)
        rules = other_rules + Rule.CATEGORY.when(
            F.col("offered_in") == F.col("top_category")
        )

        def select_top_offers(offers: DataFrame) -> DataFrame:
            top_offers = _select_top_candidates(
                offers.withColumn("rules", rules),
                RuleWeights(),
                length,
                "film_id",
                "offered_in",
            )
            return finish(top_offers.withColumnRenamed("offered_in", "category_id"))

        return aggregate_within_key(
            self._findings(
                preferences,
                watched,
                RuleWeights(),
                length,
                offered_in=F.explode_outer("categories"),
            ),
            "customer_id",
            ["film_id", "offered_in"],
            _candidate_merge_aggregates(),
            keys_as_in=watched,
            unpack=lambda findings: _explode_candidates(findings).dropna(
                subset="offered_in"
            ),
            lookup=preferences.select("customer_id", "top_category", "top_actor"),
            pick=select_top_offers,
        )

    def best_overall(self, requests: DataFrame) -> DataFrame:
        """Join each request to the top ``depth`` films of the overall ranking, in ``sequence_number`` order."""
        overall_ranking = self.shelves.where(F.col("shelf_rules") == 0)
        return join_list_heads(
            requests.select("*", *build_segment_key()), overall_ranking, SEGMENT_COLUMNS
        ).drop(*SEGMENT_COLUMNS, "categories")

    def _findings(
        self,
        preferences: DataFrame,
        watched: DataFrame,
        weights: RuleWeights,
        length: int,
        offered_in: Column,
    ) -> DataFrame:
        """Return rows of ``customer_id`` with either a single candidate or a segment ``page`` (one array per column)."""
        cutoff_position = _next_power_of_two(F.col("film_count") + length).alias(
            "place"
        )
        with_position = preferences.select(
            "customer_id", "top_category", "top_actor", "film_count", cutoff_position
        )
        with_cutoffs = salted_join(
            with_position,
            self.bars,
            ["top_category", "place"],
            "left",
            spread_by="customer_id",
        )
        profiles = materialize(with_cutoffs.drop("place"))
        segment_candidates = self._from_shelves(
            profiles, watched, weights, length, offered_in
        )
        return union_all(
            [
                segment_candidates,
                self._from_neighbours(profiles, watched, weights, offered_in),
            ]
        )

    def _from_shelves(
        self,
        profiles: DataFrame,
        watched: DataFrame,
        weights: RuleWeights,
        length: int,
        offered_in: Column,
    ) -> DataFrame:
        groups, depth = None, F.col("film_count") + length
        if self.shelved_groups is not None:
            watched_groups = join_by_film(watched, self.shelved_groups).select(
                "customer_id", "group_id", "group_matches"
            )
            groups = materialize(watched_groups.distinct())
            depth = F.least(depth, "group_matches")
        offers = self.shelves.withColumn(
            "rules", F.col("rules") + F.col("shelf_rules")
        ).where(weights.score() > 0)
        offers = offers.withColumn("offered_in", offered_in).drop("categories")
        pages = join_list_pages(
            get_customer_segments(profiles, groups).withColumn("depth", depth),
            offers,
            SEGMENT_COLUMNS,
        )

        def is_candidate(entry: Column) -> Column:
            is_within_depth = entry["sequence_number"] <= F.col("depth")
            return is_within_depth & _passes_rank_cutoff(
                entry["rules"], entry[BLENDED_RANK], weights
            )

        page = F.struct(
            *[F.col("entries")[name].alias(name) for name in CANDIDATE_COLUMNS]
        )
        return pages.withColumn("entries", F.filter("entries", is_candidate)).select(
            "customer_id", page.alias("page")
        )

    def _from_neighbours(
        self,
        profiles: DataFrame,
        watched: DataFrame,
        weights: RuleWeights,
        offered_in: Column,
    ) -> DataFrame:
        """Return the neighbours of watched films as candidates. Profiles are joined first to avoid a join after the fan-out."""
        watched_with_profiles = salted_join(
            watched, profiles, "customer_id", spread_by="film_id"
        )
        candidates = salted_join(
            watched_with_profiles,
            self.neighbours,
            "film_id",
            spread_by="customer_id",
            keys_as_in=watched,
        )
        rules = F.col("rules") + favourite_rules()
        # The row that flags a film as watched must pass the cutoff whenever a keyword match for that film would.
        as_keyword_match = rules.bitwiseAND(~WATCHED).bitwiseOR(Rule.KEYWORD.value)
        return candidates.where(
            _passes_rank_cutoff(as_keyword_match, F.col(BLENDED_RANK), weights)
        ).select(
            "customer_id",
            F.col("neighbour_id").alias("film_id"),
            offered_in.alias("offered_in"),
            BLENDED_RANK,
            rules.alias("rules"),
        )


def _index_segments_by_rank(segments: DataFrame) -> DataFrame:
    return materialize(
        with_sequence_number(segments, SEGMENT_COLUMNS, [BLENDED_RANK, "film_id"])
    )


def _next_power_of_two(number: Column) -> Column:
    """Return the smallest power of two greater than or equal to ``number``."""
    exponent = F.when(number > 1, F.length(F.bin(number - 1))).otherwise(0)
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)


def _compute_rank_cutoffs(segments: DataFrame) -> DataFrame:
    position = F.col("sequence_number")
    cutoff_rows = segments.where(
        (F.col("shelf_rules") == Rule.CATEGORY.value)
        & (position == _next_power_of_two(position))
    )
    return materialize(
        cutoff_rows.select("category_id", position, BLENDED_RANK).toDF(
            "top_category", "place", "bar"
        )
    )


def _passes_rank_cutoff(rules: Column, rank: Column, weights: RuleWeights) -> Column:
    """Evaluate to false for a film that sorts behind every favourite-category film within the rank cutoff (``bar``)."""
    weight_by_rule = {Rule.ACTOR: weights.actor, Rule.KEYWORD: weights.keyword}
    is_prunable = rules.isin(
        [
            rule.value
            for rule, weight in weight_by_rule.items()
            if weight <= weights.category
        ]
    )
    return ~is_prunable | F.col("bar").isNull() | (rank <= F.col("bar"))


def _build_similarity_lookups(
    enriched_films: DataFrame, matches: Matches
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return the neighbour lookup, plus the members and matched films of any groups exceeding ``MAX_NEIGHBOURS`` matches."""
    groups = get_film_groups(matches)
    similar = materialize(
        matches.matched_members()
        .withColumnRenamed("id", "film_id")
        .join(enriched_films, "film_id")
    )
    match_counts = similar.groupBy("group_id").agg(F.count("*").alias("group_matches"))
    high_fanout_groups = match_counts.where(F.col("group_matches") > MAX_NEIGHBOURS)

    segmented_groups = segmented_films = None
    if not high_fanout_groups.isEmpty():
        high_fanout_groups = materialize(high_fanout_groups)
        segmented_groups = materialize(
            salted_join(groups, high_fanout_groups, "group_id", spread_by="film_id")
        )
        matched = similar.select("film_id", "group_id")
        segmented_films = salted_join(
            matched, high_fanout_groups, "group_id", "left_semi", spread_by="film_id"
        )
        similar = salted_join(
            similar, high_fanout_groups, "group_id", "left_anti", spread_by="film_id"
        )

    offers = similar.dropna(subset="categories").withColumnRenamed(
        "film_id", "neighbour_id"
    )
    offers = offers.withColumn("rules", F.col("rules") + Rule.KEYWORD.value)
    neighbours = salted_join(groups, offers, "group_id", spread_by="film_id")
    self_links = enriched_films.withColumns(
        {"neighbour_id": F.col("film_id"), "rules": F.col("rules") + WATCHED}
    )
    return (
        materialize(neighbours.drop("group_id", "shared").unionByName(self_links)),
        segmented_groups,
        segmented_films,
    )


def _explode_candidates(findings: DataFrame) -> DataFrame:
    arrays = [
        F.coalesce(F.col("page")[name], F.array(name)).alias(name)
        for name in CANDIDATE_COLUMNS
    ]
    return findings.select("customer_id", F.inline(F.arrays_zip(*arrays)))


def _candidate_merge_aggregates() -> list[Column]:
    return [F.bit_or("rules").alias("rules"), F.max(BLENDED_RANK).alias(BLENDED_RANK)]


def _select_top_candidates(
    candidates: DataFrame, weights: RuleWeights, length: int, *tie_breakers: str
) -> DataFrame:
    unwatched = candidates.where(F.col("rules") < WATCHED)
    scored = unwatched.withColumn("overall_score", weights.score()).where(
        F.col("overall_score") > 0
    )
    order_by = [F.desc("overall_score"), BLENDED_RANK, *tie_breakers]
    return top_k_per_group(scored, ["customer_id"], order_by, length, POSITION)
