"""Base joins between rentals, customers, films and payments, shared by most other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import money_sum
from matinee.operators.skew import aggregate_within_key, salted_join
from matinee.sources.tables import Sources
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import Warehouse

CUSTOMER_BASE_INFORMATION = TableSpec(
    name="customer_base_information",
    description="One row per rental whose customer, copy and film are all known, with the film's text.",
    key=("rental_id",),
    columns={
        "customer_id": "The customer who rented the film.",
        "rental_id": "The rental.",
        "inventory_id": "The copy that was handed out.",
        "film_id": "The film on that copy.",
        "title": "The film's title, exactly as in the catalogue.",
        "description": "The film's description, exactly as in the catalogue.",
    },
).with_key_checks()


def get_known_customer_rentals(sources: Sources) -> DataFrame:
    """Return the rentals whose customer exists in ``store_customer``."""
    return salted_join(
        sources.rental,
        sources.store_customer,
        "customer_id",
        "left_semi",
        spread_by="rental_id",
    )


def with_films(
    rentals: DataFrame,
    sources: Sources,
    how: str = "inner",
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add the inventory's ``film_id`` to ``rentals``, which must be ``sources.rental`` or a subset of it.

    To add or filter on other film attributes, join them to the much smaller inventory and pass that as ``copies``.
    """
    copies = sources.inventory if copies is None else copies
    return salted_join(
        rentals,
        copies,
        "inventory_id",
        how,
        spread_by="rental_id",
        keys_as_in=sources.rental,
    )


def with_casts(sources: Sources) -> DataFrame:
    """Return the rentals with their film's ``actors`` array, which is null when no actors match."""
    casts = sources.film_actor.groupBy("film_id").agg(
        F.sort_array(F.collect_set(F.struct("actor_id")))["actor_id"].alias("actors")
    )
    return with_films(
        sources.rental,
        sources,
        "left",
        copies=sources.inventory.join(casts, "film_id", "left"),
    )


def one_row_per_actor(rentals: DataFrame) -> DataFrame:
    """Explode the ``actors`` array from :func:`with_casts`. Rentals without actors get a null ``actor_id``."""
    return rentals.withColumn("actor_id", F.explode_outer("actors")).drop("actors")


def with_rentals(
    payments: DataFrame, rentals: DataFrame, sources: Sources, how: str = "inner"
) -> DataFrame:
    """Join ``rentals`` to ``payments``, which must be ``sources.payment`` or a subset of it."""
    non_key_columns = F.struct(
        *[name for name in payments.columns if name != "rental_id"]
    )
    return salted_join(
        payments,
        rentals,
        "rental_id",
        how,
        spread_by=non_key_columns,
        keys_as_in=sources.payment,
    )


def sum_payments_per_rental(payments: DataFrame) -> DataFrame:
    """Sum ``amount`` and count ``payments`` per ``rental_id``, so that the join to rentals is one-to-one."""
    return payments.groupBy("rental_id").agg(
        money_sum("amount").alias("amount"), F.count("*").alias("payments")
    )


def build_rental_details(sources: Sources) -> DataFrame:
    """Return the details of each rental with a known customer, inventory item and film.

    The wide text columns are joined last to avoid shuffling a copy of them for every rental.
    """
    inventory_details = sources.inventory.join(sources.film, "film_id")
    rentals = with_films(
        get_known_customer_rentals(sources), sources, copies=inventory_details
    )
    return rentals.select(*CUSTOMER_BASE_INFORMATION.columns)


def count_customer_film_rentals(rentals: DataFrame) -> DataFrame:
    """Count ``rentals`` per ``customer_id`` and ``film_id``, collapsing repeat rentals into one row."""
    return rentals.groupBy("customer_id", "film_id").agg(F.count("*").alias("rentals"))


def get_watched_films(sources: Sources) -> DataFrame:
    """Count rentals like :func:`count_customer_film_rentals`, for known customers, inventory items and films."""
    valid_inventory = sources.inventory.join(sources.film, "film_id", "left_semi")
    return aggregate_within_key(
        with_films(sources.rental, sources, copies=valid_inventory),
        "customer_id",
        ["film_id"],
        [F.count("*").alias("rentals")],
        keys_as_in=sources.rental,
        lookup=sources.store_customer.select("customer_id"),
    )


def join_by_film(
    watched: DataFrame, film_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``film_attributes``, which has a few rows per film, to the output of :func:`get_watched_films`.

    The join is salted because ``film_id`` is skewed: a popular film has a row for nearly every customer.
    """
    return salted_join(
        watched, film_attributes, "film_id", how, spread_by="customer_id"
    )


def customer_base_information(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the rental details table that the recommendation models depend on."""
    details = build_rental_details(Sources.read(spark, source_dir))
    return Warehouse(spark, warehouse_dir).publish(CUSTOMER_BASE_INFORMATION, details)


def customer_watched_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each customer's rented films with rental counts, for exclusion from their recommendations."""
    return get_watched_films(Sources.read(spark, source_dir))
