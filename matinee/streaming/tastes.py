"""Customer favourites and recommendations, refreshed as new rentals arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.customers.favourites import (
    LABEL_KINDS,
    get_film_labels,
    collect_labels_per_film,
    tastes,
)
from matinee.customers.history import join_by_film, get_watched_films
from matinee.films.keywords import (
    FILM_KEYWORDS,
    expand_to_film_pairs,
    match_descriptions,
    extract_rented_film_words,
    matches_from_stored_pairs,
)
from matinee.films.rankings import FILM_RANKINGS, rank_films
from matinee.incremental.totals import add_to_totals, store_once
from matinee.operators.joins import union_all
from matinee.operators.lookups import look_up, prefilter_by_keys
from matinee.operators.skew import aggregate_within_key, salted_join
from matinee.recommendations.lists import FILM_RECOMMENDATIONS, pack_lists
from matinee.recommendations.recommender import Recommender
from matinee.session import run_concurrently
from matinee.sources.schemas import RENTAL
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize
from matinee.storage.table import Properties, TableSpec
from matinee.storage.warehouse import Warehouse
from matinee.streaming.job import StreamJob

# Extra label kinds: besides category and actor, rentals are counted per film and in total (null label).
FILM, ANY = len(LABEL_KINDS), len(LABEL_KINDS) + 1

# Up to this many prior rentals, recomputing a customer's favourites is cheaper than maintaining incremental counts.
MAX_RECOUNTED_RENTALS = 1000


class PreferencesStream(StreamJob):
    """Records rental counts per customer, film and batch, which are sufficient to derive customer preferences."""

    inputs = (RENTAL,)

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.labels = collect_labels_per_film(sources)

    def transform(self, rentals_df: DataFrame) -> DataFrame:
        return rentals_df.select("rental_id", "customer_id", "inventory_id")

    def record(
        self, batch_df: DataFrame, commit_properties: Properties
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch to the watch history. Return the full history and the known customers in the batch."""
        spec = TableSpec(
            f"{self.spec.name}_films", "Each customer's rentals per film and batch."
        )
        accounts_df = self.sources.store_customer.select("customer_id").distinct()
        batch_id = F.lit(commit_properties["batch_id"])
        watched_df = get_watched_films(
            self.sources.replacing(rental=batch_df, store_customer=accounts_df)
        )
        entries_df = watched_df.withColumn("batch_id", batch_id).sortWithinPartitions(
            "customer_id", "film_id"
        )
        history_df = self.append_once(spec, entries_df, commit_properties)
        return history_df, materialize(
            history_df.where(F.col("batch_id") == batch_id)
            .select("customer_id")
            .distinct()
        )


class FavouritesStream(PreferencesStream):
    """Upserts the favourite category and actor of each customer in a batch.

    Short histories are recomputed in full. Frequent renters instead have incremental counts per film,
    category and actor, so the cost of a batch does not grow with the length of their rental history.
    """

    spec = TableSpec(
        "live_customer_favourites",
        "Each customer's favourite category and actor so far.",
        key=("customer_id",),
    )

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self._counts = warehouse.table(
            TableSpec(
                f"{self.spec.name}_counts",
                "Regulars' rentals per label.",
                key=("customer_id", "kind", "label"),
            )
        )
        self._leaders = warehouse.table(
            TableSpec(
                f"{self.spec.name}_leaders",
                "Regulars' totals and leading labels.",
                key=("customer_id",),
            )
        )

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        history_df, renters_df = self.record(batch_df, commit_properties)
        batch_id = commit_properties["batch_id"]
        incremental_dfs = []
        if self.table.exists():
            long_histories_df = self.table.read().where(
                F.col("rentals") > MAX_RECOUNTED_RENTALS
            )
            frequent_renters_df = materialize(
                renters_df.join(long_histories_df, "customer_id", "left_semi")
            )
            if not frequent_renters_df.isEmpty():
                top_labels_df = store_once(
                    self._leaders,
                    lambda: self._merged(history_df, frequent_renters_df, batch_id),
                    batch_id,
                    False,
                )
                incremental_dfs = [
                    top_labels_df.withColumns(
                        {name: F.col(name)["label"] for name in LABEL_KINDS}
                    )
                ]
                renters_df = materialize(
                    renters_df.join(frequent_renters_df, "customer_id", "left_anti")
                )
        recomputed_df = tastes(
            _get_watched_films(renters_df, history_df), self.sources, self.labels
        )
        self.table.upsert(
            union_all([recomputed_df, *incremental_dfs]), commit_properties
        )

    def _merged(
        self, history_df: DataFrame, frequent_renters_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update totals and top labels. Counts never decrease, so only a label in the batch can replace a top label."""
        previous_dfs = []
        untracked_renters_df = frequent_renters_df
        in_batch = F.col("batch_id") == batch_id
        if self._leaders.exists():
            previous_dfs = [materialize(self._leaders.rows_for(frequent_renters_df))]
            untracked_renters_df = frequent_renters_df.join(
                previous_dfs[0], "customer_id", "left_anti"
            )
        latest_df = salted_join(
            history_df.where(in_batch),
            frequent_renters_df,
            "customer_id",
            "left_semi",
            spread_by="film_id",
        )
        uncounted_df = materialize(
            latest_df.unionByName(
                look_up(
                    history_df.where(~in_batch), untracked_renters_df, ["customer_id"]
                )
            )
        )
        counts_df = add_to_totals(
            self._counts,
            _count_rentals_by_kind_and_label(uncounted_df, self.sources),
            batch_id,
        )

        kind = F.col("kind")
        sort_key = F.struct((-F.col("rentals")).alias("fewer"), "label")
        candidate_columns = [
            F.when(kind == kind_id, sort_key).alias(name)
            for kind_id, name in enumerate(LABEL_KINDS)
        ]
        new_film_count = (
            ((kind == FILM) & (F.col("previous_rentals") == 0))
            .cast("long")
            .alias("film_count")
        )
        combined_df = union_all(
            [
                counts_df.select(
                    "customer_id", *candidate_columns, "rentals", new_film_count
                ),
                *previous_dfs,
            ]
        )
        top_label_aggs = [F.min(name).alias(name) for name in LABEL_KINDS]
        total_aggs = [
            F.max("rentals").alias("rentals"),
            F.sum("film_count").alias("film_count"),
        ]
        return combined_df.groupBy("customer_id").agg(*top_label_aggs, *total_aggs)


class RecommendationsStream(PreferencesStream):
    """Upserts the recommendation list of each customer in a batch, or deletes it if no candidates remain.

    The warehouse's film rankings and description matches are read once, when the job is created.
    """

    spec = replace(FILM_RECOMMENDATIONS, name="live_film_recommendations")

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        matches = matches_from_stored_pairs(
            warehouse.read(FILM_KEYWORDS.name), sources.film
        )
        self.recommender = Recommender.prepare(
            sources, warehouse.read(FILM_RANKINGS.name), matches
        )

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        history_df, renters_df = self.record(batch_df, commit_properties)
        watched_df = _get_watched_films(renters_df, history_df)
        favourites_df = materialize(
            tastes(watched_df, self.sources, self.labels).drop("rentals")
        )
        recommendations_df = self.recommender.best_offers(
            favourites_df, watched_df, finish=pack_lists
        )
        self.table.upsert(recommendations_df, commit_properties, cleared=renters_df)


def _get_watched_films(customers_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the given customers' watched films across all batches. ``customers_df`` must have no duplicates."""
    entries_df = prefilter_by_keys(history_df, customers_df, ["customer_id"])
    total_rentals = F.sum("rentals").alias("rentals")
    watched_df = aggregate_within_key(
        entries_df,
        "customer_id",
        ["film_id"],
        [total_rentals],
        keys_as_in=entries_df,
        lookup=customers_df,
    )
    return materialize(watched_df)


def _count_rentals_by_kind_and_label(
    watched_df: DataFrame, sources: Sources
) -> DataFrame:
    labelled_dfs = [
        join_by_film(watched_df, get_film_labels(sources)),
        watched_df.withColumns({"label": F.col("film_id"), "kind": F.lit(FILM)}),
        watched_df.withColumn("kind", F.lit(ANY)),
    ]
    return (
        union_all(labelled_dfs)
        .groupBy("customer_id", "kind", "label")
        .agg(F.sum("rentals").alias("rentals"))
    )


def publish_film_models(sources: Sources, warehouse: Warehouse) -> None:
    """Rebuild the slowly changing film ranking and keyword tables used by :class:`RecommendationsStream`."""
    run_concurrently(
        sources.spark,
        lambda: warehouse.publish(FILM_RANKINGS, rank_films(sources)),
        lambda: warehouse.publish(
            FILM_KEYWORDS,
            expand_to_film_pairs(
                match_descriptions(extract_rented_film_words(sources))
            ),
        ),
    )
