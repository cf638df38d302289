"""Monthly customer value and its average per store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import with_rentals
from matinee.functions.calendar import month_start
from matinee.functions.numbers import money_sum, ratio
from matinee.operators.percentiles import exact_percentiles
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

# Default reporting period. Both bounds are inclusive timestamps, so the period ends at 00:00 on the last day.
PERIOD_START = datetime(2005, 1, 1)
PERIOD_END = datetime(2005, 12, 31)

# Core spenders lie strictly between these percentiles of total spend.
CORE_PERCENTILES = (0.1, 0.9)
CORE_BANDS = ("core",)
OUTLIER_BANDS = ("low", "high", "unknown")


def aggregate_monthly_payments(sources: Sources) -> DataFrame:
    """Sum and count payments by renter and rental month. The renter may differ from the payer."""
    rentals = sources.dated().rental.select(
        "rental_id", F.col("customer_id").alias("renter"), "rental_date"
    )
    return (
        with_rentals(sources.payment, rentals, sources)
        .groupBy(
            F.col("renter").alias("customer_id"),
            month_start("rental_date").alias("rental_month"),
        )
        .agg(money_sum("amount").alias("amount"), F.count("*").alias("payments"))
    )


def assign_spend_bands(monthly_payments: DataFrame) -> DataFrame:
    """Return each renter's ``total_amount`` and spend ``band``, with the two percentile thresholds."""
    totals = materialize(
        monthly_payments.groupBy("customer_id").agg(
            money_sum("amount").alias("total_amount")
        )
    )
    low, high = (
        F.lit(threshold)
        for threshold in exact_percentiles(totals, "total_amount", CORE_PERCENTILES)
    )
    total = F.col("total_amount")
    band = (
        F.when(total.isNull(), "unknown")
        .when(total <= low, "low")
        .when(total >= high, "high")
        .otherwise("core")
    )
    return totals.withColumns(
        {
            "ten_perc": low.cast("double"),
            "ninety_perc": high.cast("double"),
            "band": band,
        }
    )


def compute_store_averages(sources: Sources, bands: Sequence[str]) -> DataFrame:
    """Average the monthly value of known customers in the given spend ``bands`` by home store and month."""
    monthly_payments = materialize(aggregate_monthly_payments(sources).drop("payments"))
    renters_in_bands = assign_spend_bands(monthly_payments).where(
        F.col("band").isin(*bands)
    )
    selected_customers = sources.store_customer.join(
        renters_in_bands, "customer_id", "left_semi"
    )
    return (
        monthly_payments.join(selected_customers, "customer_id")
        .groupBy("store_id", "rental_month")
        .agg(ratio(F.sum("amount"), F.count("amount")).alias("average_amount"))
        .orderBy(F.asc_nulls_last("store_id"), "rental_month")
    )


def customer_monthly_value(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Sum rental revenue by customer and month for a reporting period."""
    return aggregate_monthly_payments(
        Sources.read(spark, source_dir).rented_between(start, end)
    )


def customer_spend_bands(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Classify customers as low, core or high spenders by exact percentiles of their spend in a period."""
    return assign_spend_bands(customer_monthly_value(spark, source_dir, start, end))


def store_value_core(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Report average monthly customer value per store, excluding the lowest and highest spenders."""
    return compute_store_averages(
        Sources.read(spark, source_dir).rented_between(start, end), CORE_BANDS
    )


def store_value_outliers(
    spark: SparkSession,
    source_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Report average monthly customer value per store for the customers excluded from the core report."""
    return compute_store_averages(
        Sources.read(spark, source_dir).rented_between(start, end), OUTLIER_BANDS
    )
