"""Incremental publishing of changed recommendation lists.

One new rental can affect ranks and matches for every customer, so all lists are recomputed.
Publishing only the changes reduces writes and downstream processing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.incremental.loads import BACKFILL_CUTOFFS
from matinee.recommendations.lists import FILM_RECOMMENDATIONS, recommendation_lists
from matinee.session import run_concurrently
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

RECOMMENDATION_CHANGES = TableSpec(
    name="recommendation_changes",
    description="The inserts, updates and deletes of the latest recommendation refresh.",
    key=("customer_id",),
)


def diff_recommendations(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return one row per customer whose list changed, with ``change_type`` and the old and new values."""
    old_value = F.col("old_recommendations")
    new_value = F.col("new_recommendations")
    change_type = (
        F.when(old_value.isNull(), "insert")
        .when(new_value.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_lists.withColumnRenamed("recommendations", "old_recommendations")
        .join(
            new_lists.withColumnRenamed("recommendations", "new_recommendations"),
            "customer_id",
            "full",
        )
        .where(~old_value.eqNullSafe(new_value))
        .select("customer_id", change_type.alias("change_type"), old_value, new_value)
    )


def publish_changes(new_lists: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the diff against the published lists, and apply it if the result passes the table's checks."""
    table = warehouse.table(FILM_RECOMMENDATIONS)
    published = table.read() if table.exists() else new_lists.limit(0)
    changes = warehouse.publish(
        RECOMMENDATION_CHANGES, diff_recommendations(published, new_lists)
    )
    is_delete = F.col("change_type") == "delete"
    upserts = changes.where(~is_delete).select(
        "customer_id", F.col("new_recommendations").alias("recommendations")
    )
    table.upsert(upserts, cleared=changes.where(is_delete))
    return changes


@in_scratch_scope
def refresh_recommendations(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Recompute the recommendations and publish only the lists that changed."""
    return publish_changes(
        recommendation_lists(Sources.read(spark, source_dir)),
        Warehouse(spark, warehouse_dir),
    )


@in_scratch_scope
def recommendation_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_load: datetime = BACKFILL_CUTOFFS[-1],
) -> DataFrame:
    """Publish the recommendations as of ``last_load``, then publish and return the changes from later loads."""
    sources = Sources.read(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _, new_lists = run_concurrently(
        spark,
        lambda: warehouse.publish(
            FILM_RECOMMENDATIONS, recommendation_lists(sources.loaded_up_to(last_load))
        ),
        lambda: recommendation_lists(sources),
    )
    return publish_changes(new_lists, warehouse)
