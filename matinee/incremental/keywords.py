"""Incremental refresh of description matches for newly rented films."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.films.keywords import (
    FILM_KEYWORDS,
    MIN_SHARED_WORDS,
    to_token_sets,
    expand_to_film_pairs,
    extract_film_words,
    get_rented_films,
)
from matinee.incremental.loads import Loads, backfill_runs, next_run
from matinee.operators.overlap import find_overlapping_sets
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# Films are rented for the first time far less often than hourly, so the backfill uses longer intervals.
BACKFILL_CUTOFFS = (datetime(2006, 1, 1), datetime(2006, 7, 1))

FILM_WORDS = TableSpec(
    "film_words",
    "The words of each film rented so far, and the run that first saw it.",
    key=("film_id",),
)
INCREMENTAL_KEYWORDS = FILM_KEYWORDS.extended(
    "film_keywords_incremental",
    added_in_run="The first run in which both films had been rented.",
)


def add_new_films(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Append matches for films first rented since the last run. Existing pairs are not recomputed.

    The pairs are committed last. A retry reuses the run number, so films already written by a
    failed attempt are still treated as new.
    """
    words_table = warehouse.table(FILM_WORDS)
    pairs_table = warehouse.table(INCREMENTAL_KEYWORDS)
    run = next_run(pairs_table.properties())
    loads = Loads.since(pairs_table.properties(), sources, ["rental"])

    newly_rented = get_rented_films(sources.replacing(rental=loads.new_rows("rental")))
    if words_table.exists():
        newly_rented = newly_rented.join(words_table.read(), "film_id", "left_anti")
    words = words_table.append(
        extract_film_words(sources.film, newly_rented).withColumn("run", F.lit(run))
    )

    matches = find_overlapping_sets(
        to_token_sets(words),
        required=F.lit(MIN_SHARED_WORDS),
        fresh=F.col("run") == run,
    )
    return pairs_table.append(
        expand_to_film_pairs(matches).withColumn("added_in_run", F.lit(run)),
        {**loads.properties, "run": run},
    )


@in_scratch_scope
def refresh_film_keywords(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run one incremental refresh, appending description matches for newly rented films."""
    return add_new_films(
        Sources.read(spark, source_dir), Warehouse(spark, warehouse_dir)
    )


@in_scratch_scope
def film_keywords_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill description matches with one run per load cutoff and a final run with no cutoff."""
    warehouse = Warehouse(spark, warehouse_dir)
    for sources in backfill_runs(Sources.read(spark, source_dir), cutoffs):
        add_new_films(sources, warehouse)
    return warehouse.read(INCREMENTAL_KEYWORDS.name)
