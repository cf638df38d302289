"""A single interface for reading and filtering the raw tables."""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.calendar import timestamp_literal
from matinee.operators.skew import salted_join
from matinee.session import SPLIT_SKEWED_JOINS, set_if_unset
from matinee.sources.layout import (
    METADATA_COLUMNS,
    MERGE_COLUMN,
    MONTH_COLUMNS,
    month_partition,
)
from matinee.sources.schemas import TABLES_BY_NAME
from matinee.storage.scratch import materialize
from matinee.storage.warehouse import Warehouse

# Maps each operator to its timestamp comparison and the implied comparison on month partitions.
COMPARISONS = {
    "<": (operator.lt, operator.le),
    "<=": (operator.le, operator.le),
    ">": (operator.gt, operator.ge),
    ">=": (operator.ge, operator.ge),
}


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The {name} table.")


class Sources:
    """Lazily loaded raw tables. Only the tables that a job reads need to exist."""

    store_customer = _table_property("store_customer")
    rental = _table_property("rental")
    payment = _table_property("payment")
    inventory = _table_property("inventory")
    film = _table_property("film")
    film_category = _table_property("film_category")
    film_actor = _table_property("film_actor")
    rental_feed = _table_property("rental_feed")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(load_table)
        self.table = cache(lambda name: self._open(name).drop(*METADATA_COLUMNS))

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read from a directory containing each table as a stored table ``NAME`` or as plain ``NAME.parquet``.

        Rental data is skewed, so this also forces skew join optimization for the session, unless
        that setting is already configured.
        """
        set_if_unset(spark, SPLIT_SKEWED_JOINS, "true")
        warehouse = Warehouse(spark, source_dir)

        def load_table(name: str) -> DataFrame:
            schema = TABLES_BY_NAME[name].schema
            if not warehouse.holds(name):
                return spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")
            df = warehouse.read(name)
            return df.select(
                *schema.names,
                *[column for column in METADATA_COLUMNS if column in df.columns],
            )

        return cls(spark, load_table)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables replaced."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._open(name),
        )

    def with_rentals_of(self, other: Sources) -> Sources:
        """Return a copy that uses the rental table from ``other``, such as a warehouse with the feed merged in."""
        return self.replacing(rental=other._open("rental"))

    def where(self, time_column: str, comparison: str, cutoff: datetime) -> Sources:
        """Filter every table that has ``time_column``, e.g. ``where("loaded_at", ">", cutoff)``.

        Tables partitioned by month also get a partition filter to prune months that cannot match.
        """
        compare_times, compare_months = COMPARISONS[comparison]

        def load_table(name: str) -> DataFrame:
            df = self._open(name)
            if MONTH_COLUMNS.get(time_column) in df.columns:
                df = df.where(
                    compare_months(
                        F.col(MONTH_COLUMNS[time_column]),
                        month_partition(timestamp_literal(cutoff)),
                    )
                )
            if time_column in df.columns:
                df = df.where(
                    compare_times(F.col(time_column), timestamp_literal(cutoff))
                )
            return df

        return Sources(self.spark, load_table)

    def dated(self) -> Sources:
        """Exclude rentals with a null ``rental_date``."""
        return self.replacing(
            rental=self._open("rental").where(F.col("rental_date").isNotNull())
        )

    def rented_between(self, start: datetime, end: datetime) -> Sources:
        """Filter to rentals dated between the ``start`` and ``end`` timestamps, inclusive."""
        return self.where("rental_date", ">=", start).where("rental_date", "<=", end)

    def split_at(self, cutoff: datetime) -> tuple[Sources, Sources]:
        """Split rentals into those dated before ``cutoff`` and those dated at or after it."""
        return self.where("rental_date", "<", cutoff), self.where(
            "rental_date", ">=", cutoff
        )

    def loaded_up_to(self, cutoff: datetime | None) -> Sources:
        """Filter to rentals and payments loaded at or before ``cutoff``. If it is None, apply no filter."""
        return self if cutoff is None else self.where("loaded_at", "<=", cutoff)

    def merged_after(self, merge_number: int) -> DataFrame:
        """Return rentals written by feed merges after ``merge_number``, including their ``merge`` column."""
        rentals = self._open("rental")
        if MERGE_COLUMN not in rentals.columns:
            rentals = rentals.withColumn(MERGE_COLUMN, F.lit(None).cast("int"))
        return rentals.where(F.col(MERGE_COLUMN) > merge_number).drop(
            *MONTH_COLUMNS.values()
        )

    def of_customers(self, customers: DataFrame) -> Sources:
        """Filter to the known customers in ``customers`` and their full rental and payment history."""
        customer_ids = customers.select("customer_id").distinct()
        known_customers = materialize(
            self.store_customer.join(customer_ids, "customer_id", "left_semi")
        )
        rentals = materialize(
            salted_join(
                self.rental,
                known_customers,
                "customer_id",
                "left_semi",
                spread_by="rental_id",
            )
        )
        payments = salted_join(
            self.payment, rentals, "rental_id", "left_semi", spread_by="loaded_at"
        )
        return self.replacing(
            store_customer=known_customers, rental=rentals, payment=payments
        )
