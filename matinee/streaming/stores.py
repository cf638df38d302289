"""Streaming metrics per store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.calendar import (
    calendar_months_between,
    interval_literal,
    hour_start,
)
from matinee.functions.numbers import ratio
from matinee.incremental.totals import add_to_totals
from matinee.operators.joins import union_all
from matinee.operators.lookups import look_up
from matinee.operators.skew import salted_join
from matinee.reports.stores import aggregate_monthly_payments
from matinee.sources.schemas import PAYMENT, RENTAL
from matinee.storage.scratch import materialize
from matinee.storage.table import Properties, TableSpec
from matinee.streaming.job import StreamJob, select_table_rows

LOAD_INTERVAL = timedelta(hours=1)

CUSTOMER_MONTHS = TableSpec(
    "live_store_monthly_value_customers",
    "The batches so far that have brought an amount for a known customer's rentals of a month.",
    # Leading the key with the month number lets lookups scan only the months present in a batch.
    key=("month_number", "rental_month", "store_id", "customer_id"),
)
STORE_MONTHS = TableSpec(
    "live_store_monthly_value_totals",
    "Each store's sums per month so far.",
    key=("store_id", "rental_month"),
)


class HourlyRentalsStream(StreamJob):
    """Counts rentals per home store and hour. There is no watermark, so late rows always update their hour."""

    spec = TableSpec(
        "live_store_hourly_rentals",
        "Rentals per renter's home store and hour, and how many of them missed their hourly load.",
        key=("store_id", "rental_hour"),
    )
    inputs = (RENTAL,)
    output_mode = "update"

    def transform(self, rentals_df: DataFrame) -> DataFrame:
        accounts_df = self.sources.store_customer
        history_df = self.sources.rental
        return (
            salted_join(
                rentals_df,
                accounts_df,
                "customer_id",
                "left",
                spread_by="rental_id",
                keys_as_in=history_df,
            )
            .where(F.col("rental_date").isNotNull())
            .withColumn("rental_hour", hour_start("rental_date"))
            .groupBy("store_id", "rental_hour")
            .agg(
                F.count("*").alias("rentals"),
                F.count_if(
                    F.col("loaded_at")
                    > F.col("rental_hour") + interval_literal(LOAD_INTERVAL)
                ).alias("late_rentals"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        self.table.upsert(batch_df, commit_properties)


class MonthlyValueStream(StreamJob):
    """Adds each batch to monthly store totals. A customer counts in a month once they have a non-null amount for it."""

    spec = TableSpec(
        "live_store_monthly_value",
        "Revenue, paying renters and their average value per home store and month of rental.",
        key=("store_id", "rental_month"),
    )
    inputs = (PAYMENT,)

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        payments_df = select_table_rows(batch_df, PAYMENT)
        batch_id = commit_properties["batch_id"]
        batch_sources = self.sources.replacing(
            rental=look_up(self.sources.rental, payments_df, ["rental_id"]),
            payment=payments_df,
        )
        revenue_df = materialize(
            aggregate_monthly_payments(batch_sources).join(
                self.sources.store_customer, "customer_id"
            )
        )

        keyed_revenue_df = revenue_df.withColumn(
            "month_number",
            calendar_months_between(F.lit("1970-01-01"), "rental_month").cast("long"),
        )
        paying_customers_df = keyed_revenue_df.dropna(subset="amount").select(
            *CUSTOMER_MONTHS.key, F.lit(1).alias("batches")
        )
        customer_months_df = add_to_totals(
            self.warehouse.table(CUSTOMER_MONTHS), paying_customers_df, batch_id
        )
        new_customers_df = customer_months_df.where(
            F.col("previous_batches") == 0
        ).select(*self.spec.key, F.lit(1).alias("customers"))
        increments_df = union_all(
            [revenue_df.select(*self.spec.key, "amount"), new_customers_df]
        )
        totals_df = add_to_totals(
            self.warehouse.table(STORE_MONTHS), increments_df, batch_id
        )

        amount = F.when(F.col("customers") > 0, F.col("amount")).alias("amount")
        average = ratio("amount", "customers").alias("average_amount")
        self.table.upsert(
            totals_df.select(*self.spec.key, amount, "customers", average),
            commit_properties,
        )
