"""Predict a new customer's 180-day revenue from their first 30 days of activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.lifecycle import (
    EARLY_PERIOD,
    build_rental_payment_history,
    sum_revenue_within,
)
from matinee.functions.calendar import (
    calendar_days_between,
    interval_literal,
    timestamp_literal,
)
from matinee.functions.numbers import MONEY
from matinee.learning.fitting import with_predictions
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

HALF_YEAR = timedelta(days=180)
FEATURES = (
    "first_30_day_revenue",
    "rentals",
    "return_rentals",
    "late_rentals",
    "last_day",
)


def build_first_month_features(sources: Sources) -> DataFrame:
    """Compute the 30-day ``FEATURES`` and 180-day revenue for each known customer with a dated rental."""
    is_early = F.col("rental_date") <= F.col("first_rental_date") + interval_literal(
        EARLY_PERIOD
    )
    early_day_offset = F.when(
        is_early, calendar_days_between("first_rental_date", "rental_date")
    )
    return (
        build_rental_payment_history(sources.dated())
        .groupBy("customer_id", "first_rental_date")
        .agg(
            F.zeroifnull(sum_revenue_within(EARLY_PERIOD))
            .cast(MONEY)
            .alias("first_30_day_revenue"),
            F.zeroifnull(sum_revenue_within(HALF_YEAR))
            .cast(MONEY)
            .alias("first_180_day_revenue"),
            F.count(early_day_offset).alias("rentals"),
            F.count_if(early_day_offset > 0).alias("return_rentals"),
            F.count_if(early_day_offset > EARLY_PERIOD.days // 2).alias("late_rentals"),
            F.max(early_day_offset).alias("last_day"),
        )
        .join(sources.store_customer.select("customer_id"), "customer_id")
    )


def predict_values(
    sources: Sources, learn_before: datetime, outcome_known_before: datetime
) -> DataFrame:
    """Train on customers whose first rental is before ``learn_before`` and predict revenue for the rest."""
    customers = materialize(build_first_month_features(sources))
    start_date = F.col("first_rental_date")
    revenue = F.col("first_180_day_revenue")
    # Residuals grow with rental volume. Without sample weights, one shared account would dominate the fit.
    train_df = customers.where(
        start_date < timestamp_literal(learn_before)
    ).withColumns(
        {
            "label": (revenue - F.col("first_30_day_revenue")).cast("double"),
            "weight": (F.col("rentals") + 5) ** -2,
        }
    )
    predictions = with_predictions(
        customers.where(start_date >= timestamp_literal(learn_before)),
        train_df,
        [*map(F.col, FEATURES)],
        "gaussian",
    )
    return predictions.select(
        "customer_id",
        "first_30_day_revenue",
        F.when(start_date < timestamp_literal(outcome_known_before), revenue).alias(
            "first_180_day_revenue"
        ),
        (F.col("first_30_day_revenue") + F.greatest("prediction", F.lit(0.0))).alias(
            "predicted_revenue"
        ),
    )


def predicted_customer_value(
    spark: SparkSession,
    source_dir: str,
    learn_before: datetime = datetime(2005, 10, 1),
    outcome_known_before: datetime = datetime(2006, 4, 1),
) -> DataFrame:
    """Predict each newer customer's 180-day revenue from their first 30 days, with actual revenue where known."""
    return predict_values(
        Sources.read(spark, source_dir), learn_before, outcome_known_before
    )
