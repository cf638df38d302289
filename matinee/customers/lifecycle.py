"""Customer lifecycle metrics.

No step sorts a customer's rentals. First and last values use min and max, and the mean gap is
derived from the first date, the last date and a count. All of these support partial aggregation
before the shuffle, so a hot key with a third of all rentals costs no more than many small accounts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.customers.history import (
    one_row_per_actor,
    sum_payments_per_rental,
    with_casts,
    with_rentals,
)
from matinee.functions.calendar import calendar_days_between, interval_literal
from matinee.functions.lists import ranked_json
from matinee.functions.numbers import money_sum, ratio
from matinee.operators.joins import union_all
from matinee.operators.ranking import top_k_per_group
from matinee.operators.skew import aggregate_within_key, salted_join
from matinee.sources.tables import Sources
from matinee.storage.scratch import materialize
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

EARLY_PERIOD = timedelta(days=30)
TOP_ACTORS = 3

CUSTOMER_LIFECYCLE = TableSpec(
    name="customer_lifecycle",
    description="One row per customer: early and total revenue, first and last film, rental rhythm and top actors.",
    key=("customer_id",),
    columns={
        "customer_id": "The customer.",
        "first_30_day_revenue": "Paid for the rentals of the 30 days from their first; null without any amount.",
        "total_revenue": "Paid for all of their rentals, by anyone; null without any amount.",
        "first_film": "The title of their first rental.",
        "last_film": "The title of their last rental. An undated rental counts as the latest.",
        "avg_days_between_rentals": "Mean calendar days between dated rentals, each counted once per payment.",
        "last_rental_date": "The date of their last rental; null if that one is undated.",
        "top_3_favourite_actors": "JSON list of rank and actor_id; a null actor stands for films without a cast.",
    },
).with_key_checks()


def build_rental_payment_history(sources: Sources, *customer_aggs: Column) -> DataFrame:
    """Add ``amount``, ``payments`` and the customer's ``first_rental_date`` to each rental with a customer id.

    ``customer_aggs`` are additional per-customer aggregates over rentals, joined back to each rental.
    """
    customer_stats = sources.rental.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental_date"), *customer_aggs
    )
    rental_payments = sources.rental.join(
        sum_payments_per_rental(sources.payment), "rental_id", "left"
    )
    return salted_join(
        rental_payments,
        customer_stats,
        "customer_id",
        spread_by="rental_id",
        keys_as_in=sources.rental,
    )


def sum_revenue_within(period: timedelta) -> Column:
    """Sum the revenue of rentals within ``period`` of the customer's first rental, end inclusive.

    Expects the columns produced by :func:`build_rental_payment_history`.
    """
    return money_sum(
        F.when(
            F.col("rental_date")
            <= F.col("first_rental_date") + interval_literal(period),
            F.col("amount"),
        )
    )


def mean_days_between(
    first_date: Column | str, last_date: Column | str, date_count: Column
) -> Column:
    """Return the mean calendar days between consecutive dates: the total span divided by the number of gaps."""
    return ratio(calendar_days_between(first_date, last_date), date_count - 1)


def rental_sort_key() -> Column:
    """Return a struct that orders rentals by date (nulls last), then by id."""
    return F.struct(
        F.col("rental_date").isNull().alias("undated"),
        "rental_date",
        "rental_id",
        "inventory_id",
    )


def actor_order() -> list[Column]:
    return [F.desc("rentals"), F.asc_nulls_last("actor_id")]


def with_first_and_last_titles(customers: DataFrame, sources: Sources) -> DataFrame:
    """Add ``first_film`` and ``last_film`` by looking up the titles for ``first_copy`` and ``last_copy``."""
    titles = sources.inventory.join(sources.film, "film_id").select(
        "inventory_id", "title"
    )
    with_first_title = customers.join(
        titles.toDF("first_copy", "first_film"), "first_copy", "left"
    )
    return with_first_title.join(
        titles.toDF("last_copy", "last_film"), "last_copy", "left"
    )


def get_top_actors(sources: Sources, k: int = TOP_ACTORS) -> DataFrame:
    """Return the top ``k`` actors by rental count for each known customer.

    Rentals with no matching actor count towards a null actor, which sorts last in ties. Customers
    without rentals get a null actor with a count of 0.
    """
    ranked = sources.store_customer.join(
        _rank_actors(sources, k), "customer_id", "left"
    )
    return ranked.fillna({"actor_ranked": 1, "rentals": 0}).select(
        "customer_id", "actor_ranked", "actor_id", "rentals"
    )


def summarise_histories(sources: Sources, gap_per_payment: bool = True) -> DataFrame:
    """Compute all lifecycle columns except top actors for every customer with a rental, known or not.

    By default the mean gap counts a rental once per payment, so a late fee adds a gap of zero days.
    Pass ``gap_per_payment=False`` to count every rental once.
    """
    has_date = F.col("rental_date").isNotNull()
    sort_key = rental_sort_key()
    history = build_rental_payment_history(
        sources,
        F.min(sort_key)["inventory_id"].alias("first_copy"),
        F.max(sort_key)["inventory_id"].alias("last_copy"),
        F.max(sort_key)["rental_date"].alias("last_rental_date"),
    )
    rental_weight = F.coalesce("payments", F.lit(1)) if gap_per_payment else F.lit(1)
    mean_gap = mean_days_between(
        F.min("rental_date"),
        F.max("rental_date"),
        F.sum(F.when(has_date, rental_weight)),
    )
    customers = history.groupBy(
        "customer_id", "first_copy", "last_copy", "last_rental_date"
    ).agg(
        sum_revenue_within(EARLY_PERIOD).alias("first_30_day_revenue"),
        money_sum("amount").alias("total_revenue"),
        mean_gap.alias("avg_days_between_rentals"),
    )
    return with_first_and_last_titles(customers, sources)


def summarise_lifecycles(
    sources: Sources, gap_per_payment: bool = True, renters_only: bool = False
) -> DataFrame:
    """Return one lifecycle row per known customer. ``renters_only`` excludes customers without rentals."""
    actors_json = ranked_json(
        "actor_ranked", F.struct(F.col("actor_ranked").alias("rank"), "actor_id")
    )
    top_actors = (
        get_top_actors(sources)
        .groupBy("customer_id")
        .agg(actors_json.alias("top_3_favourite_actors"))
    )
    histories = summarise_histories(sources, gap_per_payment)
    lifecycles = top_actors.join(
        histories, "customer_id", "inner" if renters_only else "left"
    )
    return lifecycles.select(*CUSTOMER_LIFECYCLE.columns)


def _rank_actors(sources: Sources, k: int) -> DataFrame:
    return aggregate_within_key(
        with_casts(sources),
        "customer_id",
        ["actor_id"],
        [F.count("*").alias("rentals")],
        keys_as_in=sources.rental,
        unpack=one_row_per_actor,
        pick=lambda counts: top_k_per_group(
            counts, ["customer_id"], actor_order(), k, "actor_ranked"
        ),
    )


def customer_lifecycle(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    gap_per_payment: bool = True,
) -> DataFrame:
    """Fully recompute and publish the lifecycle summary of every customer."""
    lifecycles = summarise_lifecycles(Sources.read(spark, source_dir), gap_per_payment)
    return Warehouse(spark, warehouse_dir).publish(CUSTOMER_LIFECYCLE, lifecycles)


def customer_payment_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the lifecycle revenue line items for known customers' rentals: one row per payment or unpaid rental."""
    sources = Sources.read(spark, source_dir)
    first_rental_dates = sources.rental.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental_date")
    )
    known_customers = first_rental_dates.join(
        sources.store_customer, "customer_id", "left_semi"
    )
    rentals = materialize(
        salted_join(
            sources.rental, known_customers, "customer_id", spread_by="rental_id"
        ).drop("loaded_at")
    )
    payments = sources.payment.select(
        "rental_id", "amount", F.col("customer_id").alias("payer_id"), "loaded_at"
    )
    unpaid_rentals = rentals.join(
        payments.select("rental_id").distinct(), "rental_id", "left_anti"
    )
    return union_all([with_rentals(payments, rentals, sources), unpaid_rentals]).select(
        "customer_id",
        "rental_id",
        "inventory_id",
        "rental_date",
        "first_rental_date",
        "payer_id",
        "amount",
    )


def customer_top_actors(
    spark: SparkSession, source_dir: str, top: int = TOP_ACTORS
) -> DataFrame:
    """List each customer's most rented actors with rental counts, one row per customer and actor."""
    return get_top_actors(Sources.read(spark, source_dir), top)
