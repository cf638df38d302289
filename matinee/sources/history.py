"""Rental version history (SCD Type 2) for audits and point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.calendar import timestamp_literal
from matinee.operators.sequences import with_sequence_number
from matinee.quality.checks import NotNull, Unique
from matinee.sources.feed import ingest_and_get_change_history
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("customer_id", "inventory_id", "rental_date")

# Keyed by rental_id alone so that an upsert replaces all versions of a rental.
RENTAL_HISTORY = TableSpec(
    name="rental_history",
    description="One row per rental and state, with the period in which that state was valid.",
    key=("rental_id",),
    columns={
        "rental_id": "The rental.",
        "version": "The number of the state among the rental's, from 1.",
        "customer_id": "The renter in this state.",
        "inventory_id": "The copy in this state.",
        "rental_date": "When the copy was handed out, in this state.",
        "change_id": "The change that brought the state; null for a rental as it was loaded.",
        "valid_from": "When the state was loaded or exported, but not before the previous one.",
        "valid_to": "When the next state took over, exclusive; null for the current one.",
    },
    checks=(
        NotNull("rental_id"),
        NotNull("valid_from"),
        Unique("rental_id", "version"),
    ),
)


def build_initial_versions(rentals: DataFrame) -> DataFrame:
    """Build an open-ended first version of each rental, valid from its load time."""
    version_columns = {
        "version": F.lit(1).cast("long"),
        "change_id": F.lit(None).cast("long"),
        "valid_from": F.col("loaded_at"),
        "valid_to": timestamp_literal(None),
    }
    return rentals.withColumns(version_columns).select(*RENTAL_HISTORY.columns)


def build_version_history(initial_versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each rental's history from all its ``changes`` and its :func:`build_initial_versions` row, if any.

    No-op changes do not create a version. A rental may have any number of changes.
    """
    columns = [
        "rental_id",
        "change_id",
        "valid_from",
        F.struct(*TRACKED_COLUMNS).alias("state"),
    ]
    states = initial_versions.select(*columns).union(
        changes.withColumnRenamed("exported_at", "valid_from").select(*columns)
    )
    is_initial = F.col("change_id").isNull()
    change_id = F.col("change_id")

    newest_first = with_sequence_number(
        states, ["rental_id"], [is_initial, F.bitwise_not(change_id)], following="state"
    )
    changed_states = newest_first.where(
        ~F.col("state").eqNullSafe(F.col("next_state"))
    ).select(*states.columns)
    versions = with_sequence_number(
        changed_states,
        ["rental_id"],
        [change_id],
        following="valid_from",
        highest="valid_from",
    )
    valid_to = F.when(
        F.col("next_valid_from").isNotNull(),
        F.greatest("highest_valid_from", "next_valid_from"),
    )
    history = versions.select(
        "rental_id",
        "sequence_number",
        "state.*",
        change_id,
        "highest_valid_from",
        valid_to,
    )
    return history.toDF(*RENTAL_HISTORY.columns)


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return a snapshot of the rental table as of ``moment``."""
    is_valid = (F.col("valid_from") <= timestamp_literal(moment)) & F.coalesce(
        F.col("valid_to") > timestamp_literal(moment), F.lit(True)
    )
    return history.where(is_valid).select(
        "rental_id", *TRACKED_COLUMNS, F.col("valid_from").alias("loaded_at")
    )


@in_scratch_scope
def rental_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the hourly feed to the rental version history, initializing it from the loaded rentals if needed."""
    sources = Sources.read(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table(RENTAL_HISTORY)
    if not history.exists():
        history.replace(
            build_initial_versions(sources.rental).sortWithinPartitions("rental_id")
        )
    changes = materialize(ingest_and_get_change_history(sources.rental_feed, warehouse))
    return history.upsert(
        build_version_history(
            history.rows_for(changes).where(F.col("change_id").isNull()), changes
        )
    )


def rentals_as_of(
    spark: SparkSession, warehouse_dir: str, moment: datetime
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the rental table from the stored history."""
    return as_of(Warehouse(spark, warehouse_dir).read(RENTAL_HISTORY.name), moment)
