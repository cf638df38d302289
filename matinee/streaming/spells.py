"""Sessionization of rentals. A session ("spell") is a period of customer activity without a long gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.calendar import interval_literal
from matinee.sources.schemas import RENTAL
from matinee.storage.table import Properties, TableSpec
from matinee.streaming.job import StreamJob

# Inclusive: a gap of exactly this length does not start a new session.
MAX_GAP_DAYS = 30


def merge_sessions(
    sessions_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap_days`` apart.

    Sessions that start in the same fixed bucket of ``max_gap_days`` always merge, so they are
    pre-aggregated. That leaves about a dozen rows per customer per year to sort, regardless of how
    many rentals an account has.
    """
    aggregations = [
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("rentals").alias("rentals"),
    ]
    date_bucket = F.floor(F.unix_date(F.to_date("spell_start")) / max_gap_days)
    partial_sessions_df = sessions_df.groupBy("customer_id", date_bucket).agg(
        *aggregations
    )

    customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_gap = F.col("spell_start") > max_previous_end + interval_literal(
        timedelta(days=max_gap_days)
    )
    sessionized_df = partial_sessions_df.withColumn(
        "after_pause", exceeds_max_gap
    ).withColumn("spell", F.count_if("after_pause").over(customer_window))
    return (
        sessionized_df.groupBy("customer_id", "spell").agg(*aggregations).drop("spell")
    )


class SessionizationStream(StreamJob):
    """Merges each rental into the stored sessions as a single-event session, so a late rental can bridge two."""

    spec = TableSpec(
        "live_customer_spells",
        "Each customer's spells of renting, open ones included.",
        key=("customer_id",),
    )
    inputs = (RENTAL,)

    def transform(self, rentals_df: DataFrame) -> DataFrame:
        return rentals_df.dropna(subset=["customer_id", "rental_date"]).select(
            "customer_id",
            F.col("rental_date").alias("spell_start"),
            F.col("rental_date").alias("spell_end"),
            F.lit(1).alias("rentals"),
        )

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        sessions_df = (
            batch_df.unionByName(self.table.rows_for(batch_df))
            if self.table.exists()
            else batch_df
        )
        self.table.upsert(merge_sessions(sessions_df), commit_properties)
