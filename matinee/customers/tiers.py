"""Customer value tiers based on first-30-day revenue."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.lifecycle import (
    EARLY_PERIOD,
    build_rental_payment_history,
    sum_revenue_within,
)
from matinee.operators.percentiles import exact_percentiles
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

# Tiers from highest to lowest. The top three use a percentile of early revenue as their lower bound.
TIER_PERCENTILES = {"platinum": 0.9, "gold": 0.6, "silver": 0.3}
LOWEST_TIER = "bronze"
NO_REVENUE_TIER = "did_not_purchase"

CUSTOMER_VALUE_TIERS = TableSpec(
    name="customer_value_tiers",
    description="One row per customer with the value tier that their first 30 days earned them.",
    key=("customer_id",),
    columns={
        "customer_id": "The customer.",
        "first_30_day_revenue": "Paid for the rentals of the 30 days from their first; null without any amount.",
        "tier_rank": "platinum, gold or silver from percentile 90, 60 or 30; else bronze or did_not_purchase.",
    },
).with_key_checks()


def compute_early_revenue(sources: Sources) -> DataFrame:
    """Return ``customer_id`` and ``first_30_day_revenue`` for every known customer."""
    revenue = (
        build_rental_payment_history(sources)
        .groupBy("customer_id")
        .agg(sum_revenue_within(EARLY_PERIOD).alias("first_30_day_revenue"))
    )
    return sources.store_customer.select("customer_id").join(
        revenue, "customer_id", "left"
    )


def assign_tier(revenue: Column, thresholds: Sequence[Decimal | None]) -> Column:
    """Return the highest tier that ``revenue`` qualifies for. ``thresholds`` follow ``TIER_PERCENTILES`` order."""
    tier = F.when(revenue.isNull(), NO_REVENUE_TIER)
    for name, threshold in zip(TIER_PERCENTILES, thresholds):
        tier = tier.when(revenue >= F.lit(threshold), name)
    return tier.otherwise(LOWEST_TIER)


def compute_exact_thresholds(revenues: DataFrame) -> list[Decimal | None]:
    return exact_percentiles(
        revenues, "first_30_day_revenue", list(TIER_PERCENTILES.values())
    )


def with_tiers(customers: DataFrame) -> DataFrame:
    """Add ``tier_rank``. The input must contain the ``first_30_day_revenue`` of all customers."""
    customers = materialize(customers)
    return customers.withColumn(
        "tier_rank",
        assign_tier(F.col("first_30_day_revenue"), compute_exact_thresholds(customers)),
    )


def count_customers_per_tier(
    revenues: DataFrame, thresholds: Sequence[Decimal | None]
) -> DataFrame:
    """Return ``tier_rank``, ``lower_cut`` and ``customers`` for all five tiers, including empty ones."""
    lower_bounds = {
        **dict(zip(TIER_PERCENTILES, thresholds)),
        LOWEST_TIER: None,
        NO_REVENUE_TIER: None,
    }
    tier_aggs = [
        F.struct(
            F.lit(name).alias("tier_rank"),
            F.lit(threshold).cast("decimal(38,10)").alias("lower_cut"),
            F.count_if(F.col("tier") == name).alias("customers"),
        )
        for name, threshold in lower_bounds.items()
    ]
    tiers = revenues.select(
        assign_tier(F.col("first_30_day_revenue"), thresholds).alias("tier")
    )
    return tiers.agg(F.array(*tier_aggs).alias("sizes")).select(F.inline("sizes"))


@in_scratch_scope
def customer_value_tiers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each customer's value tier, based on exact percentiles of first-30-day revenue."""
    tiers = with_tiers(compute_early_revenue(Sources.read(spark, source_dir)))
    return Warehouse(spark, warehouse_dir).publish(CUSTOMER_VALUE_TIERS, tiers)


def value_tier_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the exact revenue threshold and customer count of each value tier."""
    revenues = materialize(compute_early_revenue(Sources.read(spark, source_dir)))
    return count_customers_per_tier(
        revenues, compute_exact_thresholds(revenues)
    ).withColumn("lower_cut", F.col("lower_cut").cast("double"))
