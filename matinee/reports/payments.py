"""Reconciliation of payments received against revenue by store, film and customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import with_films, with_rentals
from matinee.functions.calendar import month_start
from matinee.functions.numbers import money_sum
from matinee.operators.skew import salted_join
from matinee.sources.tables import Sources


def reconcile_payments(sources: Sources) -> DataFrame:
    """Aggregate payments by load month and the first check that fails when matching them to a store and film."""
    customers = sources.store_customer.select(
        "customer_id", F.col("customer_id").alias("known_renter")
    )
    customer_rentals = salted_join(
        sources.rental, customers, "customer_id", "left", spread_by="rental_id"
    )
    rentals = with_films(customer_rentals, sources, "left").select(
        "rental_id", F.col("rental_id").alias("known_rental"), "known_renter", "film_id"
    )
    status = (
        F.when(F.col("known_rental").isNull(), "no_rental")
        .when(F.col("known_renter").isNull(), "unknown_renter")
        .when(F.col("film_id").isNull(), "no_film")
        .when(F.col("customer_id").isNull(), "no_payer")
        .when(F.col("customer_id") != F.col("known_renter"), "other_payer")
        .otherwise("matched")
    )
    distinct_payments = sources.payment.groupBy(*sources.payment.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        with_rentals(distinct_payments, rentals, sources, "left")
        .groupBy(month_start("loaded_at").alias("loaded_month"), status.alias("status"))
        .agg(
            F.sum("copies").alias("payments"),
            F.sum(F.when(F.col("amount").isNull(), F.col("copies")).otherwise(0)).alias(
                "null_amounts"
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            money_sum(F.zeroifnull("amount") * F.col("copies")).alias("amount"),
        )
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize all payments by whether they match a rental, a known renter and a film."""
    return reconcile_payments(Sources.read(spark, source_dir))
