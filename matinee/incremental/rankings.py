"""Incremental refresh of film totals and the overall ranking from new or corrected rentals and payments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.films.rankings import (
    FILM_RANKINGS,
    OVERALL_RANK,
    film_payments,
    rank_totals,
)
from matinee.functions.numbers import money_sum
from matinee.incremental.ledger import Changes, Ledger
from matinee.incremental.loads import BACKFILL_CUTOFFS
from matinee.incremental.totals import add_to_totals
from matinee.operators.joins import union_all
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

PREVIOUS_RANK = "previous_overall_performance"

INCREMENTAL_RANKINGS = FILM_RANKINGS.extended(
    "film_rankings_incremental",
    **{PREVIOUS_RANK: "The overall rank after the run before; null if it had none."},
)


class FilmTotals:
    """Persisted running totals of revenue, paid rentals and payers per film for one ``job``'s ranking."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._totals = warehouse.table(
            TableSpec(f"{job}_totals", "Each film's sums so far.", key=("film_id",))
        )
        self._payers = warehouse.table(
            TableSpec(
                f"{job}_payers",
                "Each payer's payments per film so far.",
                key=("customer_id", "film_id"),
            )
        )

    def advance(self, changes: Changes) -> None:
        """Apply a run's changes to the affected films. A corrected rental's payments are reassigned to its new film."""
        payments = materialize(changes.signed(film_payments).drop("loaded_at"))
        sign = F.col("sign")
        payer_deltas = payments.dropna(subset="customer_id").select(
            "customer_id", "film_id", sign.alias("payments")
        )
        payer_totals = add_to_totals(
            self._payers, payer_deltas, changes.run, changes.is_fresh_start
        )
        customer_count_delta = (
            (F.signum("payments") - F.signum("previous_payments"))
            .cast("long")
            .alias("customers")
        )
        payment_deltas = payments.groupBy("film_id", "sign").agg(
            money_sum(sign * F.col("amount")).alias("amount"),
            (sign * F.count("amount")).alias("amounts"),
            (sign * F.count_distinct("rental_id")).alias("rentals"),
        )
        film_deltas = union_all(
            [
                payment_deltas.drop("sign"),
                payer_totals.select("film_id", customer_count_delta),
            ]
        )
        add_to_totals(self._totals, film_deltas, changes.run, changes.is_fresh_start)

    def read(self) -> DataFrame:
        """Return ``film_id``, ``amount``, ``rentals`` and ``customers`` for every film with a payment."""
        amount = F.when(F.col("amounts") > 0, F.col("amount")).alias("amount")
        return (
            self._totals.read()
            .where(F.col("rentals") > 0)
            .select("film_id", amount, "rentals", "customers")
        )


@in_scratch_scope
def refresh_film_rankings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    cutoff: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Run one incremental refresh: update the totals of films with new rows, then publish the ranking."""
    sources = Sources.read(spark, source_dir).loaded_up_to(cutoff)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(INCREMENTAL_RANKINGS)
    totals = FilmTotals(warehouse, INCREMENTAL_RANKINGS.name)
    for changes in Ledger(sources, warehouse, INCREMENTAL_RANKINGS.name).pending_runs(
        table, cutoff, full_refresh
    ):
        totals.advance(changes)
        ranks = rank_totals(materialize(totals.read()), sources)
        published = table.read() if table.exists() else ranks.limit(0)
        previous_ranks = published.select(
            "film_id", F.col(OVERALL_RANK).alias(PREVIOUS_RANK)
        )
        table.replace(ranks.join(previous_ranks, "film_id", "left"), changes.stamp)
    return table.read()


def film_rankings_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill rankings with one run per load cutoff and one with no cutoff. Return current and previous ranks."""
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in cutoffs:
        refresh_film_rankings(spark, source_dir, warehouse.path, cutoff)
    return refresh_film_rankings(spark, source_dir, warehouse.path)
