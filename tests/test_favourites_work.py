"""Tests that computing favourites shuffles only a few rows per watched film. All data is synthetic."""

from matinee.customers.favourites import tastes
from matinee.operators import skew
from tests.compare import rows
from tests.work import measured


def test_many_actors_per_film_do_not_multiply_shuffled_rows(spark, frame, sources):
    source_tables = sources(
        film_category=[(film_id, film_id % 3) for film_id in range(20)],
        film_actor=[
            (film_id, actor_id)
            for film_id in range(20)
            for actor_id in range(film_id, film_id + 30)
        ],
    )
    rental_counts = [
        (customer_id, film_id, 1 + (film_id == 2))
        for customer_id in range(100)
        for film_id in range(20)
    ]
    watched_df = frame(
        [*rental_counts, (100, 99, 4)], "customer_id long, film_id long, rentals long"
    )
    with measured(spark) as metrics:
        actual = rows(tastes(watched_df, source_tables))
    assert actual == [
        *[(customer_id, 0, 19, 21, 20) for customer_id in range(100)],
        (100, None, None, 4, 1),
    ]
    assert sum(map(sum, metrics.shuffles)) < 2 * len(rental_counts)


def test_skewed_customer_does_not_reshuffle_all_counts(spark, sources, monkeypatch):
    for name, limit in {
        "SMALL_INPUT_BYTES": 0,
        "PROBE_FRACTION": 1.0,
        "ROWS_PER_SALT": 50,
    }.items():
        monkeypatch.setattr(skew, name, limit)
    source_tables = sources(film_category=[(0, 7), (1, 8)], film_actor=[(0, 3), (1, 4)])
    unskewed_df = spark.range(4000).selectExpr(
        "1 + id div 2 AS customer_id", "id % 2 AS film_id", "1 + id % 2 AS rentals"
    )
    watched_df = unskewed_df.union(spark.range(100).selectExpr("0L", "id", "1L"))
    favourites_df = tastes(watched_df, source_tables)
    with measured(spark) as metrics:
        actual = rows(favourites_df)
    assert actual == [
        (0, 7, 3, 100, 100),
        *[(customer_id, 8, 4, 3, 2) for customer_id in range(1, 2001)],
    ]
    assert sum(map(sum, metrics.shuffles)) < 1.2 * watched_df.count()
