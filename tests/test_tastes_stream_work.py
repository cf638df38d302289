"""Test that rental micro-batches avoid a full scan of ``film_actor``, using synthetic tables."""

from matinee.streaming.tastes import FavouritesStream
from tests.compare import rows
from tests.test_scaling import make_rental_history
from tests.work import measured


def test_micro_batch_does_not_rescan_film_actor(spark, sources, warehouse):
    film_actors = [
        (film, actor) for film in range(100) for actor in range(film, film + 50)
    ]
    source_tables = sources(
        film=[(3, None, None)],
        inventory=[(1, 3)],
        film_actor=film_actors,
        **make_rental_history([7], [1])
    )
    job = FavouritesStream(source_tables, warehouse)
    with measured(spark) as metrics:
        for batch_id in range(2):
            job.handle_batch(job.transform(source_tables.rental), batch_id)
    assert rows(job.result()) == [(7, None, 3, 2, 1)]
    assert metrics.rows_scanned < len(film_actors)
