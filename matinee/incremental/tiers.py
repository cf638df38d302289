"""Incremental refresh of customer value tiers from the stored lifecycle table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.tiers import CUSTOMER_VALUE_TIERS, with_tiers
from matinee.incremental.lifecycle import LIFECYCLE_BY_LOAD, refresh_by_load
from matinee.incremental.loads import BACKFILL_CUTOFFS
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope
from matinee.storage.warehouse import Warehouse

INCREMENTAL_TIERS = CUSTOMER_VALUE_TIERS.extended(
    "value_tiers_incremental",
    previous_tier_rank="Their tier before it last changed; null if it never has.",
    tier_since_run="The run that gave them their tier.",
)


def publish_tiers(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish tiers for all ``customers`` from stored revenues, unless already done for the latest lifecycle run.

    Tier thresholds are percentiles over all customers, so a customer without new rows can also change tier.
    """
    lifecycle_table = warehouse.table(LIFECYCLE_BY_LOAD)
    tiers_table = warehouse.table(INCREMENTAL_TIERS)
    run = lifecycle_table.properties()["run"]
    if tiers_table.has_stamp({"run": run}):
        return tiers_table.read()

    revenues = customers.join(lifecycle_table.read(), "customer_id", "left").select(
        "customer_id", "first_30_day_revenue"
    )
    current_tiers = with_tiers(revenues).withColumns(
        {"previous_tier_rank": F.lit(None).cast("string"), "tier_since_run": F.lit(run)}
    )
    if tiers_table.exists():
        published = tiers_table.read().select("customer_id", F.struct("*").alias("was"))
        previous = F.col("was")
        is_unchanged = F.col("tier_rank") == F.col("was.tier_rank")
        current_tiers = current_tiers.join(
            published, "customer_id", "left"
        ).withColumns(
            {
                "previous_tier_rank": F.when(
                    is_unchanged, previous["previous_tier_rank"]
                ).otherwise(previous["tier_rank"]),
                "tier_since_run": F.when(
                    is_unchanged, previous["tier_since_run"]
                ).otherwise(run),
            }
        )
    return tiers_table.replace(
        current_tiers.select(*INCREMENTAL_TIERS.columns), {"run": run}
    )


@in_scratch_scope
def refresh_value_tiers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    cutoff: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the lifecycle table by load time, then publish the value tiers from its stored revenues."""
    sources = Sources.read(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_by_load(sources, warehouse, cutoff, full_refresh)
    return publish_tiers(sources.store_customer, warehouse)


def value_tiers_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill tiers with one run per load cutoff and one with no cutoff. Return current and previous tiers."""
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in cutoffs:
        refresh_value_tiers(spark, source_dir, warehouse.path, cutoff)
    return refresh_value_tiers(spark, source_dir, warehouse.path)
