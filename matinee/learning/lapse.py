"""Lapse (churn) prediction: the probability that a customer has no rentals in the next 90 days.

The model is trained on features as of 90 days before the cutoff, labeled by whether the customer
lapsed during those 90 days. It then scores customers on their features as of the cutoff.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.calendar import calendar_days_between, timestamp_literal
from matinee.learning.fitting import with_predictions
from matinee.recommendations.evaluation import HOLDOUT_START
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize

HORIZON = timedelta(days=90)
RECENT_DAYS = (30, 90, 180)


def _aggregate_activity(as_of: datetime) -> Column:
    """Aggregate a customer's rentals into point-in-time features at ``as_of`` and the subsequent ``lapsed`` label."""

    def count_rentals_between(start: datetime, end: datetime) -> Column:
        return F.count_if(
            (F.col("rental_date") >= timestamp_literal(start))
            & (F.col("rental_date") < timestamp_literal(end))
        )

    prior_rental_date = F.when(
        F.col("rental_date") < timestamp_literal(as_of), F.col("rental_date")
    )
    return F.struct(
        F.count(prior_rental_date).alias("rentals"),
        calendar_days_between(F.max(prior_rental_date), timestamp_literal(as_of)).alias(
            "days_idle"
        ),
        calendar_days_between(F.min(prior_rental_date), F.max(prior_rental_date)).alias(
            "days_active"
        ),
        *[
            count_rentals_between(as_of - timedelta(days=days), as_of).alias(
                f"last_{days}_days"
            )
            for days in RECENT_DAYS
        ],
        (count_rentals_between(as_of, as_of + HORIZON) == 0).alias("lapsed"),
    )


def _feature_columns() -> list[Column]:
    # Expected number of rentals during the idle period at the customer's historical rental rate.
    missed_rentals = F.col("days_idle") * F.col("rentals") / (F.col("days_active") + 30)
    count_features = [
        "rentals",
        "days_idle",
        "days_active",
        *(f"last_{days}_days" for days in RECENT_DAYS),
        missed_rentals,
    ]
    return [*map(F.log1p, count_features), F.sqrt("days_idle")]


def estimate_lapses(sources: Sources, cutoff: datetime) -> DataFrame:
    """Return ``lapse_probability`` and the actual outcome for each known customer with a rental before ``cutoff``."""
    customer_activity = materialize(
        sources.dated()
        .rental.groupBy("customer_id")
        .agg(
            _aggregate_activity(cutoff - HORIZON).alias("past"),
            _aggregate_activity(cutoff).alias("present"),
        )
        .join(sources.store_customer, "customer_id", "left_semi")
    )
    train_snapshot, scoring_snapshot = (
        customer_activity.select("customer_id", f"{snapshot}.*").where(
            F.col("rentals") > 0
        )
        for snapshot in ("past", "present")
    )
    train_df = train_snapshot.withColumns(
        {"label": F.col("lapsed").cast("double"), "weight": F.lit(1.0)}
    )
    probability = F.coalesce("prediction", F.lit(0.5)).alias("lapse_probability")
    predictions = with_predictions(
        scoring_snapshot, train_df, _feature_columns(), "binomial"
    )
    return predictions.select(
        "customer_id", "rentals", "days_idle", "lapsed", probability
    )


def predicted_customer_lapse(
    spark: SparkSession, source_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each customer's probability of no rentals in the 90 days from ``cutoff``, using earlier rentals."""
    return estimate_lapses(Sources.read(spark, source_dir), cutoff)
