"""Incremental refresh job: merge the hourly exports, then update the six models, writing only changed rows."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.films.rankings import BLENDED_RANK, rank_totals
from matinee.incremental.ledger import Changes, Ledger
from matinee.incremental.rankings import FilmTotals
from matinee.incremental.summaries import LifecycleSummaries
from matinee.operators.joins import union_all
from matinee.operators.skew import salted_join
from matinee.plans.models import MODELS, Model
from matinee.recommendations.lists import LIST_SCHEMA
from matinee.recommendations.recommender import POSITION
from matinee.session import run_concurrently
from matinee.sources.feed import merge_feed
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import Properties, StoredTable
from matinee.storage.warehouse import Warehouse

# The name under which the job stores its state.
JOB = "model_refresh"

# Default export cutoffs for a backfill, one per run. The first run includes no exports.
BACKFILL_EXPORT_RANGE = (datetime.min, datetime(2006, 10, 31))

CHANGE_TYPES = ("inserted", "updated", "deleted")


def sync_table(
    table: StoredTable,
    df: DataFrame,
    properties: Properties,
    scope: DataFrame | None = None,
) -> None:
    """Sync the table to ``df``, for all keys or just those in ``scope``, writing only the differences.

    The counts of inserted, updated and deleted keys are committed along with ``properties``.
    """
    key = table.spec.key
    record = F.struct(*df.columns)
    if not table.exists():
        staged = table.stage(df, properties)
        staged.with_properties(
            inserted=staged.rows.count(), updated=0, deleted=0
        ).publish()
        return
    existing = table.read() if scope is None else table.rows_for(scope)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("kind")
    )
    joined = existing.select(*key, record.alias("old")).join(
        df.select(*key, record.alias("new")), list(key), "full"
    )
    changes = materialize(
        joined.where(~old.eqNullSafe(new)).select(*key, new, change_type)
    )
    counts = dict.fromkeys(CHANGE_TYPES, 0) | dict(
        changes.groupBy("kind").count().collect()
    )
    upserts = changes.where(new.isNotNull()).select("new.*")
    table.upsert(upserts, {**properties, **counts}, cleared=changes.where(new.isNull()))


class ModelRefresh:
    """Applies one run's changes to the models.

    Per-rental and per-customer models are recomputed only for affected keys. A single rental can change
    ranks, matches and lists globally, so those are fully recomputed from the stored models.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse, changes: Changes):
        self.sources = sources
        self.warehouse = warehouse
        self.changes = changes
        self._shortcuts: dict[
            str, Callable[[Model], tuple[DataFrame, DataFrame | None]]
        ] = {
            "customer_base_information": self._base_information,
            "film_rankings": self._rankings,
            "customer_lifecycle": self._lifecycles,
            "customer_favourites": self._favourites,
        }

    def update(self, models: Sequence[Model]) -> None:
        """Update the models level by level, skipping any completed by an interrupted attempt at this run."""
        for level in sorted({model.level for model in models}):
            updates = [
                partial(self._update, model) for model in models if model.level == level
            ]
            run_concurrently(self.sources.spark, *updates)

    def _update(self, model: Model) -> None:
        table = self.warehouse.table(model.spec)
        properties = self.changes.stamp
        if not table.has_stamp(properties):
            df, scope = self._shortcuts.get(model.name, self._in_full)(model)
            sync_table(
                table, df, properties, None if self.changes.is_fresh_start else scope
            )

    def _in_full(self, model: Model) -> tuple[DataFrame, None]:
        return model.compute(self.sources, *map(self.warehouse.read, model.needs)), None

    def _base_information(self, model: Model) -> tuple[DataFrame, DataFrame]:
        return model.compute(self.changes.after), self.changes.after.rental

    def _rankings(self, model: Model) -> tuple[DataFrame, None]:
        totals = FilmTotals(self.warehouse, JOB)
        totals.advance(self.changes)
        return rank_totals(materialize(totals.read()), self.sources), None

    def _lifecycles(self, model: Model) -> tuple[DataFrame, DataFrame]:
        updated_summaries = (
            LifecycleSummaries(self.warehouse, JOB)
            .advance(self.changes)
            .drop("rentals")
        )
        return updated_summaries, self.changes.renters()

    def _favourites(self, model: Model) -> tuple[DataFrame, DataFrame]:
        rentals = self.warehouse.read(*model.needs)
        affected_customers = materialize(self.changes.renters())
        customer_rentals = salted_join(
            rentals,
            affected_customers,
            "customer_id",
            "left_semi",
            spread_by="rental_id",
        )
        return model.compute(self.sources, customer_rentals), affected_customers


def refresh_report(warehouse: Warehouse) -> DataFrame:
    """Report each model's last ``run``, its change counts, and a ``control_total`` to reconcile with a full build."""

    def summarize_model(model: Model) -> DataFrame:
        table = warehouse.table(model.spec)
        properties = table.properties()
        control_total = F.sum(
            _control_total_columns()[model.name].cast("decimal(38,2)")
        )
        return table.read().agg(
            F.lit(properties["run"]).alias("run"),
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
            *[
                F.lit(properties[change_type]).cast("long").alias(change_type)
                for change_type in CHANGE_TYPES
            ],
            F.zeroifnull(control_total).cast("decimal(38,2)").alias("control_total"),
        )

    return union_all(map(summarize_model, MODELS.values()))


def _control_total_columns() -> dict[str, Column]:
    def add_entry(total: Column, entry: Column) -> Column:
        return (
            total + entry["film_id"].cast("decimal(20,0)") * entry[POSITION].cast("int")
        ).cast("decimal(36,0)")

    entries = F.from_json("recommendations", LIST_SCHEMA)
    return {
        "customer_base_information": F.col("film_id"),
        "film_keywords": F.col("word_matches"),
        "customer_favourites": F.col("film_count"),
        "film_rankings": F.col(BLENDED_RANK),
        "customer_lifecycle": F.col("total_revenue"),
        "film_recommendations": F.aggregate(
            entries, F.lit(0).cast("decimal(36,0)"), add_entry
        ),
    }


@in_scratch_scope
def refresh_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    exported_up_to: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Run one refresh: merge the hourly exports into the stored rentals, then update all six models.

    The stored rentals are seeded from the raw table; later rentals arrive through the exports. The film
    catalogue and the accounts are assumed to be static between runs. Run a full refresh if they change.
    """
    raw = Sources.read(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    merge_feed(
        (
            raw
            if exported_up_to is None
            else raw.where("exported_at", "<=", exported_up_to)
        ),
        warehouse,
    )
    sources = raw.with_rentals_of(Sources.read(spark, warehouse.path))
    models = list(MODELS.values())
    last_table = warehouse.table(models[-1].spec)
    for changes in Ledger(sources, warehouse, JOB).pending_runs(
        last_table, exported_up_to, full_refresh
    ):
        ModelRefresh(sources, warehouse, changes).update(models)
    return refresh_report(warehouse)


def refresh_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_EXPORT_RANGE,
) -> DataFrame:
    """Backfill the models with one run per export cutoff and a final run with no cutoff, and report on every run."""
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        refresh_models(spark, source_dir, warehouse.path, cutoff)
        for cutoff in (*cutoffs, None)
    )
