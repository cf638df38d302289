"""Test that workloads scale with the requested output and are evenly distributed, using synthetic tables."""

import random
from datetime import datetime, timedelta

import pytest

from matinee.customers.lifecycle import customer_top_actors
from matinee.films.keywords import (
    find_compact_matches,
    film_keyword_families,
    extract_film_words,
)
from matinee.recommendations.coverage import recommendation_candidate_counts
from matinee.recommendations.recommender import Recommender
from tests.compare import rows

START_TIME = datetime(2005, 1, 1)


def make_catalogue(n_films: int, template: str) -> dict[str, list[tuple]]:
    """Generate films with skewed word frequencies, formatting every third description with ``template``."""
    rng, films = random.Random(0), range(n_films)

    def make_description(film: int) -> str:
        words = " ".join(f"w{int(100 * 1000 ** rng.random())}" for _ in range(20))
        return words if film % 3 else template.format(own_words=words)

    return {
        "film": [(film, None, make_description(film)) for film in films],
        "inventory": [(film, film) for film in films],
        "film_category": [(film, film % 16) for film in films],
        "film_actor": [
            (film, actor)
            for film in films
            for actor in rng.sample(range(n_films // 2), 2)
        ],
    }


def make_rental_history(
    customer_ids: list[int], inventory_ids: list[int]
) -> dict[str, list[tuple]]:
    """Generate customer, rental and payment rows with one paid rental per hour."""
    timestamps = [START_TIME + timedelta(hours=i) for i in range(len(customer_ids))]
    return {
        "store_customer": [(customer_id, 1) for customer_id in set(customer_ids)],
        "rental": [
            (i, *rental, timestamps[i])
            for i, rental in enumerate(zip(customer_ids, inventory_ids, timestamps))
        ],
        "payment": [
            (i, customer_id, f"{i % 7}.99", timestamps[i])
            for i, customer_id in enumerate(customer_ids)
        ],
    }


def test_links_and_candidate_lists_scale_linearly_with_shared_boilerplate(sources):
    def count_rows(n_films: int) -> tuple[int, int]:
        catalogue = sources(
            **make_catalogue(
                n_films, "{own_words} brought to you by lantern home video"
            )
        )
        matches = find_compact_matches(
            extract_film_words(catalogue.film, catalogue.film)
        )
        rank_exprs = (
            "film_id AS film_performance_weighted_avg_rank",
            "film_id AS film_overall_performance",
        )
        recommender = Recommender.prepare(
            catalogue, catalogue.film.selectExpr("film_id", *rank_exprs), matches
        )
        return (
            matches.flattened().links.count(),
            recommender.shelves.count() + recommender.neighbours.count(),
        )

    for small_count, large_count in zip(count_rows(600), count_rows(6000)):
        assert large_count <= 15 * small_count
