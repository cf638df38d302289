"""Match the payment stream to the rental stream to find rentals that remain unpaid after a week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.calendar import interval_literal, timestamp_literal
from matinee.functions.numbers import money_sum
from matinee.incremental.loads import Loads
from matinee.operators.joins import union_all
from matinee.sources.schemas import PAYMENT, RENTAL
from matinee.storage.scratch import materialize
from matinee.storage.table import Properties, TableSpec
from matinee.streaming.job import StreamJob, select_table_rows

# A payment matches its rental if it is loaded at most this long before or after the rental.
EARLY_PAYMENT_TOLERANCE = timedelta(hours=24)
LATE_PAYMENT_TOLERANCE = timedelta(hours=168)

SETTLED_RENTALS = TableSpec(
    "live_rental_payments",
    "What was paid for each rental whose week is over.",
    key=("rental_id",),
)


class PaymentMatchingStream(StreamJob):
    """Appends each rental's outcome once, after the payment watermark passes its one-week payment window.

    Each stream must arrive in ``loaded_at`` order, but one may run ahead of the other. Open rentals
    are buffered in a table, along with payments whose rental may still arrive. A stream-stream join
    would hide both in Spark's state store; a table keeps the current week queryable at any time.
    """

    spec = TableSpec(
        "live_rental_payments_open",
        "Rentals whose week is not over, and payments still without their rental.",
    )
    inputs = (RENTAL, PAYMENT)

    def apply(self, batch_df: DataFrame, commit_properties: Properties) -> None:
        batch_sources = self.sources.replacing(
            rental=select_table_rows(batch_df, RENTAL),
            payment=select_table_rows(batch_df, PAYMENT),
        )
        loads = Loads.since(self.table.properties(), batch_sources)

        is_rental = F.col("origin") == RENTAL.name
        pending_df = batch_df.drop("inventory_id", "rental_date").withColumn(
            "payments", (~is_rental).cast("long")
        )
        if self.table.exists():
            pending_df = pending_df.unionByName(self.table.read())
        payments_df = _sum_payments(
            pending_df.where(~is_rental).dropna(subset="rental_id"),
            "origin",
            "rental_id",
            "loaded_at",
        )
        rentals_df = materialize(
            _apply_payments(pending_df.where(is_rental), payments_df)
        )

        is_window_closed = _is_expired(
            LATE_PAYMENT_TOLERANCE, loads.current.get("payment")
        )
        self.append_once(
            SETTLED_RENTALS,
            _select_payment_outcomes(rentals_df.where(is_window_closed)),
            commit_properties,
        )

        is_payment_expired = _is_expired(
            EARLY_PAYMENT_TOLERANCE, loads.current.get("rental")
        )
        early_payments_df = payments_df.where(~is_payment_expired).join(
            rentals_df, "rental_id", "left_anti"
        )
        open_df = union_all([rentals_df.where(~is_window_closed), early_payments_df])
        self.table.replace(open_df, {**commit_properties, **loads.properties})

    def result(self) -> DataFrame:
        """Return every rental's payment outcome, which is provisional while its payment window is open."""
        open_rentals_df = self.table.read().where(F.col("origin") == RENTAL.name)
        return self.warehouse.read(SETTLED_RENTALS.name).unionByName(
            _select_payment_outcomes(open_rentals_df)
        )


def _is_expired(tolerance: timedelta, watermark: datetime | None) -> Column:
    """Check whether the other stream's ``watermark`` is past ``loaded_at + tolerance``; false if it has none yet."""
    return F.coalesce(
        F.col("loaded_at") + interval_literal(tolerance) < timestamp_literal(watermark),
        F.lit(False),
    )


def _sum_payments(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("payments").alias("payments"), money_sum("amount").alias("amount")
    )


def _apply_payments(rentals_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add payments loaded within each rental's payment window to its running ``payments`` and ``amount`` totals."""
    rental_columns = ["origin", "rental_id", "customer_id", "loaded_at"]
    loaded_at = F.col("loaded_at")
    matched_payments_df = (
        payments_df.select(
            "rental_id", loaded_at.alias("paid_at"), "payments", "amount"
        )
        .join(rentals_df.select(*rental_columns), "rental_id")
        .where(
            F.col("paid_at").between(
                loaded_at - interval_literal(EARLY_PAYMENT_TOLERANCE),
                loaded_at + interval_literal(LATE_PAYMENT_TOLERANCE),
            )
        )
    )
    return _sum_payments(
        rentals_df.unionByName(matched_payments_df.drop("paid_at")), *rental_columns
    )


def _select_payment_outcomes(rentals_df: DataFrame) -> DataFrame:
    return rentals_df.select(
        "rental_id",
        "customer_id",
        "payments",
        "amount",
        (F.col("payments") == 0).alias("unpaid"),
    )
