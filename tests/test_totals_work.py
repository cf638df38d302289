"""Totals over all rentals cost a few shuffled rows per rental. The tables here are generated for the tests."""

import random

import pytest

from matinee.customers.history import customer_watched_films
from matinee.customers.lifecycle import customer_top_actors
from matinee.films.rankings import film_totals
from matinee.storage.scratch import materialize
from tests.compare import assert_matches_definition
from tests.test_scaling import make_rental_history
from tests.work import measured

RENTALS = 4000
CUSTOMERS = 100
FILMS = 100
CAST = 12


@pytest.fixture
def shuffled_per_rental(spark, tables, no_broadcasts):
    """Run a job, compare its result with its definition, and give the rows that it shuffled for each rental."""
    chance, films = random.Random(0), range(FILMS)
    source_dir = tables(
        film=[(film, None, None) for film in films],
        inventory=[(film, film) for film in films],
        film_actor=[
            (film, actor) for film in films for actor in range(film, film + CAST)
        ],
        **make_rental_history(
            chance.choices(range(CUSTOMERS), k=RENTALS),
            chance.choices(films, k=RENTALS),
        ),
    )

    def run(job) -> float:
        with measured(spark) as work:
            result = materialize(job(spark, source_dir))
        assert assert_matches_definition(result, job.__name__, source_dir) > 0
        return sum(map(sum, work.shuffles)) / RENTALS

    return run


def test_a_payment_travels_to_its_film_once(shuffled_per_rental):
    assert shuffled_per_rental(film_totals) < 4.2


@pytest.mark.usefixtures("as_if_large")
def test_a_rental_counts_once_however_many_pay_for_it(spark, tables):
    chain = make_rental_history(
        list(range(30)), [number % 3 * (number % 2) for number in range(30)]
    )
    chain["payment"] += [
        (rental, payer or None, "1.00", "2006-01-01")
        for rental in (1, 2)
        for payer in range(40)
    ]
    chain["payment"] += [(5, payer, None, "2006-01-01") for payer in (None, None, 5, 6)]
    source_dir = tables(inventory=[(0, 7), (1, 8), (2, None)], **chain)
    assert (
        assert_matches_definition(
            film_totals(spark, source_dir), "film_totals", source_dir
        )
        == 3
    )


def test_a_cast_travels_to_its_renter_in_one_row(shuffled_per_rental):
    assert shuffled_per_rental(customer_top_actors) < 2.5
