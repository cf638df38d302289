"""Single-pass approximate percentiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.tiers import (
    TIER_PERCENTILES,
    compute_early_revenue,
    count_customers_per_tier,
)
from matinee.functions.numbers import MONEY
from matinee.reports.stores import aggregate_monthly_payments
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

# The rank error is at most n / ACCURACY for n values.
ACCURACY = 1000
SPEND_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_value_tiers(
    spark: SparkSession, source_dir: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Estimate the value tier thresholds and compute the exact customer count of each resulting tier."""
    revenues = materialize(
        compute_early_revenue(Sources.read(spark, source_dir)).drop("customer_id")
    )
    percentiles = list(TIER_PERCENTILES.values())
    thresholds = revenues.agg(
        F.percentile_approx("first_30_day_revenue", percentiles, accuracy)
    ).first()[0]
    tier_counts = count_customers_per_tier(
        revenues, thresholds or [None] * len(TIER_PERCENTILES)
    )
    return tier_counts.withColumn("lower_cut", F.col("lower_cut").cast(MONEY))


def approx_store_spend_percentiles(
    spark: SparkSession, source_dir: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of customer spend per store and month."""
    sources = Sources.read(spark, source_dir)
    monthly_spend = (
        aggregate_monthly_payments(sources)
        .dropna(subset="amount")
        .join(sources.store_customer, "customer_id")
    )
    estimates = F.percentile_approx(
        "amount", list(SPEND_PERCENTILES.values()), accuracy
    )
    return monthly_spend.groupBy("store_id", "rental_month").agg(
        F.count("*").alias("customers"),
        *[estimates[i].alias(name) for i, name in enumerate(SPEND_PERCENTILES)]
    )
